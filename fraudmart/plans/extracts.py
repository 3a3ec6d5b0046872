"""The five extracts that load source data into staging. They denormalize rows without filtering them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, count, min_by, struct

from fraudmart.operators.fan_out import join_all
from fraudmart.operators.grouping import count_table_rows
from fraudmart.operators.joins import lookup
from fraudmart.session import run_concurrently
from fraudmart.sources.shop import Source, read_table, read_tables
from fraudmart.storage.folder import TableFolder

CUSTOMER_COLUMNS = (
    "customer_id",
    "full_name",
    "city",
    "province",
    "account_type",
    "registered_at",
)
DEVICE_COLUMNS = (
    "device_fingerprint",
    "device_type",
    "os",
    "browser",
    "ip_address",
    "is_flagged",
)

# The transaction extract's columns, in output order and grouped by source table.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "total_amount",
    "discount_amount",
    "shipping_cost",
    "net_amount",
    "promo_id",
    "shipping_city",
    "shipping_province",
    "shipping_lat",
    "shipping_lng",
    "shipping_method",
    "device_fingerprint",
    "order_ip",
    "is_flagged",
)
ITEM_COLUMNS = (
    "order_item_id",
    "product_id",
    "quantity",
    "unit_price",
    "subtotal",
    "discount_per_item",
)
BUYER_COLUMNS = (
    "full_name",
    "customer_city",
    "customer_province",
    "account_type",
    "registered_at",
)
PRODUCT_COLUMNS = (
    "product_name",
    "base_price",
    "cost_price",
    "category_name",
    "parent_category",
)
PAYMENT_COLUMNS = (
    "payment_method",
    "payment_provider",
    "payment_amount",
    "source_account",
)
SHIPMENT_COLUMNS = ("courier", "shipping_status", "recipient_name")

# These IDs distinguish an order's payments and shipments. They are staged for loads but not in the published extract.
_LINE_IDS = ("payment_id", "shipment_id")


def join_product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name`` and ``parent_category``, which falls back to the category name if there is no parent."""
    parents = categories.selectExpr(
        "category_id AS parent_category_id", "category_name AS parent_name"
    )
    category_names = lookup(categories, parents, "parent_category_id").select(
        "category_id",
        "category_name",
        coalesce("parent_name", "category_name").alias("parent_category"),
    )
    return lookup(products, category_names, "category_id")


def filter_to_existing_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the rows of ``df``, such as items or payments, whose ``order_id`` exists in ``orders``."""
    return df.join(orders.select("order_id"), "order_id", "left_semi").select(
        *df.columns
    )


def build_order_lines(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    goods: DataFrame | None = None,
) -> DataFrame:
    """Return one row per combination of an order's items, payments and shipments, with nulls for a missing side.

    If ``goods`` is provided, it is joined to the items on ``product_id``.
    """
    enriched_items = items if goods is None else items.join(goods, "product_id", "left")
    child_tables = (
        payments.withColumnRenamed("amount", "payment_amount").select(
            "payment_id", "order_id", *PAYMENT_COLUMNS
        ),
        shipments.select("shipment_id", "order_id", *SHIPMENT_COLUMNS),
        enriched_items.select(
            "order_item_id", *enriched_items.drop("order_item_id").columns
        ),
    )
    # Orders are unique on the join key, so only the child tables need counting.
    tables_to_count = (orders.limit(0), payments, shipments, items)
    return join_all(
        orders.withColumnRenamed("ip_address", "order_ip"),
        child_tables,
        "order_id",
        counted=tables_to_count,
    )


def with_first_payment_and_row_count(
    refunds: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add the method and provider of the order's first payment, and ``copies``, the refund's extract row count.

    This summarizes the refund extract without the fan-out of joining each of an order's refunds to every payment.
    """
    first_channel = min_by(struct("payment_method", "payment_provider"), "payment_id")
    payment_summary = payments.groupBy("order_id").agg(
        first_channel.alias("channel"), count("*").alias("copies")
    )
    matched = payment_summary.join(orders, "order_id", "left_semi").select(
        "order_id", "channel.*", "copies"
    )
    return lookup(refunds, matched, "order_id").fillna({"copies": 1})


def with_customer_bank_account(refunds: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_bank_account`` for the customer claiming the refund, who may differ from the buyer."""
    accounts = customers.selectExpr(
        "customer_id", "bank_account AS customer_bank_account"
    )
    return refunds.join(accounts, "customer_id", "left").select(
        *refunds.columns, "customer_bank_account"
    )


def _build_customers_extract(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "customers").select(*CUSTOMER_COLUMNS)


def _build_devices_extract(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "customer_devices")
        .orderBy("device_id")
        .select(*DEVICE_COLUMNS)
    )


def _build_reviews_extract(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "product_reviews").orderBy(
        asc_nulls_last("reviewed_at"), "review_id"
    )


def _build_transaction_lines(spark: SparkSession, source: Source) -> DataFrame:
    orders, *child_tables = read_tables(
        spark, source, "shop_orders", "order_items", "payments", "shipments"
    )
    customers, products, categories = read_tables(
        spark, source, "customers", "products", "categories"
    )
    buyers = customers.withColumnsRenamed(
        {"city": "customer_city", "province": "customer_province"}
    )
    product_details = join_product_categories(products, categories).select(
        "product_id", *PRODUCT_COLUMNS
    )

    # Join master data before the fan-out, so the widest rows are never shuffled for a lookup.
    enriched_orders = orders.join(
        buyers.select("customer_id", *BUYER_COLUMNS), "customer_id", "left"
    )
    return build_order_lines(enriched_orders, *child_tables, product_details).select(
        *ORDER_COLUMNS,
        *ITEM_COLUMNS,
        *BUYER_COLUMNS,
        *PRODUCT_COLUMNS,
        *PAYMENT_COLUMNS,
        *SHIPMENT_COLUMNS,
        *_LINE_IDS,
    )


def _build_transactions_extract(spark: SparkSession, source: Source) -> DataFrame:
    # Sorting by the IDs too lets range partitioning split a skewed timestamp or a very large order.
    sorted_lines = _build_transaction_lines(spark, source).orderBy(
        "order_date", "order_id", "order_item_id", *_LINE_IDS
    )
    return sorted_lines.drop(*_LINE_IDS)


def _build_refunds_extract(spark: SparkSession, source: Source) -> DataFrame:
    refunds, orders, payments, customers = read_tables(
        spark, source, "refund_records", "shop_orders", "payments", "customers"
    )
    order_payments = filter_to_existing_orders(
        payments.select("payment_id", "order_id", "payment_method", "payment_provider"),
        orders,
    )
    joined = join_all(
        with_customer_bank_account(refunds, customers),
        [order_payments],
        "order_id",
        counted=[refunds, payments],
    )
    return joined.orderBy(
        asc_nulls_last("processed_at"), "refund_id", "payment_id"
    ).select(
        *refunds.columns, "payment_method", "payment_provider", "customer_bank_account"
    )


EXTRACTS = {
    "transactions": _build_transactions_extract,
    "refunds": _build_refunds_extract,
    "reviews": _build_reviews_extract,
    "devices": _build_devices_extract,
    "all_customers": _build_customers_extract,
}


def stage_extract(
    staging: TableFolder, source: Source, name: str, for_load: bool = False
) -> DataFrame:
    """Overwrite one extract in staging and return the staged data.

    With ``for_load``, transactions keep their payment and shipment IDs and are left unsorted, because the load
    sorts them anyway after pruning columns.
    """
    build_extract = (
        _build_transaction_lines
        if for_load and name == "transactions"
        else EXTRACTS[name]
    )
    return staging.replace_sorted(name, build_extract(staging.spark, source))


def stage_extracts(
    staging: TableFolder, source: Source, for_load: bool = False
) -> None:
    run_concurrently(
        staging.spark,
        (partial(stage_extract, staging, source, name, for_load) for name in EXTRACTS),
    )


def build_manifest(
    folder: TableFolder, table_names: Sequence[str], **attributes: Sequence
) -> DataFrame:
    """Return ``table_name``, ``row_count``, ``column_count``, ``path`` and any ``attributes`` for each stored table."""
    tables = {name: folder.read(name) for name in table_names}
    return count_table_rows(
        tables,
        column_count=[len(df.columns) for df in tables.values()],
        path=[folder.path(name) for name in table_names],
        **attributes,
    )


def stage_source_extracts(
    spark: SparkSession, source: Source, staging: str | None = None
) -> DataFrame:
    """Stage all five extracts, then write and return a manifest built by reading them back."""
    folder = TableFolder(spark, staging)
    stage_extracts(folder, source)
    manifest = build_manifest(folder, list(EXTRACTS)).withColumnRenamed(
        "table_name", "extract_name"
    )
    return folder.replace("extract_manifest", manifest)


def extract_transactions(
    spark: SparkSession, source: Source, staging: str | None = None
) -> DataFrame:
    """Stage every order with its items, customer, products, payments and shipments, oldest first."""
    return stage_extract(TableFolder(spark, staging), source, "transactions")


def extract_refunds(
    spark: SparkSession, source: Source, staging: str | None = None
) -> DataFrame:
    """Stage every refund with its payment channel and the claimant's bank account, oldest first, pending last."""
    return stage_extract(TableFolder(spark, staging), source, "refunds")


def extract_reviews(
    spark: SparkSession, source: Source, staging: str | None = None
) -> DataFrame:
    """Stage all reviews, oldest first and undated last, and return them with their ``export_position``."""
    folder = TableFolder(spark, staging)
    stage_extract(folder, source, "reviews")
    return folder.read_numbered("reviews", "export_position")


def extract_customers(
    spark: SparkSession, source: Source, staging: str | None = None
) -> DataFrame:
    """Stage every customer profile, excluding contact and bank details."""
    return stage_extract(TableFolder(spark, staging), source, "all_customers")


def extract_devices(
    spark: SparkSession, source: Source, staging: str | None = None
) -> DataFrame:
    """Stage the device registry without owners, in registration order, which is the downstream tiebreaker."""
    return stage_extract(TableFolder(spark, staging), source, "devices")
