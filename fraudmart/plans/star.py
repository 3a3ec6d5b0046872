"""Inputs and validation rules for the dimension and fact table builders."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, isnull, lit, split

from fraudmart.functions.nulls import all_not_null
from fraudmart.operators.ordering import with_global_row_number
from fraudmart.operators.validation import broken_rules, build_field_rules
from fraudmart.plans import dimensions, extracts, facts
from fraudmart.plans.calendar import Calendar
from fraudmart.schemas import Table
from fraudmart.schemas.star import DIMENSIONS, FACT_REFUNDS, FACT_TRANSACTIONS, FACTS
from fraudmart.session import run_concurrently
from fraudmart.sources.shop import Source, read_table, read_tables, with_table_overrides
from fraudmart.storage.folder import TableFolder
from fraudmart.storage.scratch import Scratch

# Maximum row count for broadcasting the payment dimension. It typically has a few dozen rows.
_MAX_BROADCAST_CHANNELS = 10_000


class StarInputs(ABC):
    """Input datasets for the star schema. Each is read only when a requested table needs it."""

    def rows_of(
        self, table: Table, keyed_dimensions: facts.Dimensions | None = None
    ) -> DataFrame:
        """Build the unvalidated rows of ``table``. Fact tables require ``keyed_dimensions``."""
        match table.name:
            case "dim_customer":
                return dimensions.build_customer_dimension(self.customers())
            case "dim_product":
                return dimensions.build_product_dimension(self.ordered_products())
            case "dim_location":
                return dimensions.build_location_dimension(self.orders())
            case "dim_payment_method":
                return dimensions.build_payment_method_dimension(self.payments())
            case "dim_device":
                return dimensions.build_device_dimension(
                    self.registry(), self.orders(), self.reviews()
                )
            case "fact_transactions":
                return facts.build_transaction_facts(self.keyed_lines(keyed_dimensions))
            case "fact_reviews":
                return facts.build_review_facts(self.reviews(), keyed_dimensions)
            case "fact_refunds":
                return facts.build_refund_facts(self.refunds(), keyed_dimensions)
        raise ValueError(f"{table.name} is not built from the shop's data")

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return one row per customer account."""

    @abstractmethod
    def ordered_products(self) -> DataFrame:
        """Return one row per product on an existing order, with its category and parent category."""

    @abstractmethod
    def orders(self) -> DataFrame:
        """Return all orders, possibly with duplicates."""

    @abstractmethod
    def payments(self) -> DataFrame:
        """Return the method and provider of every payment for an existing order, possibly with duplicates."""

    @abstractmethod
    def registry(self) -> DataFrame:
        """Return all device registrations, with ``device_id`` increasing in registration order."""

    @abstractmethod
    def keyed_lines(self, keyed_dimensions: facts.Dimensions) -> DataFrame:
        """Return one row per combination of an order's items, payments and shipments, with all five surrogate keys."""

    @abstractmethod
    def reviews(self) -> DataFrame:
        """Return one row per review."""

    @abstractmethod
    def refunds(self) -> DataFrame:
        """Return refunds with their payment channel and the customer's bank account.

        ``copies`` is the number of extract rows that each row represents.
        """


class SourceInputs(StarInputs):
    """Inputs read directly from the narrow source tables, which is cheaper when rebuilding a single table."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source

    @classmethod
    def of_orders(
        cls, spark: SparkSession, source: Source, orders_df: DataFrame
    ) -> SourceInputs:
        """Create inputs limited to ``orders_df``. If it is small, items, payments and shipments only need a scan."""
        child_tables = ("order_items", "payments", "shipments")
        overrides = {
            name: extracts.filter_to_existing_orders(
                read_table(spark, source, name), orders_df
            )
            for name in child_tables
        }
        return cls(
            spark,
            with_table_overrides(spark, source, shop_orders=orders_df, **overrides),
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._source, name)

    def customers(self) -> DataFrame:
        return self._table("customers")

    def ordered_products(self) -> DataFrame:
        product_ids_df = extracts.filter_to_existing_orders(
            self._table("order_items"), self.orders()
        ).select("product_id")
        products_df = self._table("products").join(
            product_ids_df.distinct(), "product_id", "left_semi"
        )
        return extracts.join_product_categories(products_df, self._table("categories"))

    def orders(self) -> DataFrame:
        return self._table("shop_orders")

    def payments(self) -> DataFrame:
        return extracts.filter_to_existing_orders(
            self._table("payments"), self.orders()
        )

    def registry(self) -> DataFrame:
        return self._table("customer_devices")

    def keyed_lines(self, keyed_dimensions: facts.Dimensions) -> DataFrame:
        # Join the large dimensions to orders and items before they fan out into order lines.
        lines_df = extracts.build_order_lines(
            facts.with_surrogate_keys(
                self.orders(),
                keyed_dimensions,
                "location_key",
                "device_key",
                "customer_key",
            ),
            *read_tables(
                self._spark, self._source, "order_items", "payments", "shipments"
            ),
            goods=facts.build_key_lookup(keyed_dimensions, "product_key"),
        )
        return facts.with_surrogate_keys(lines_df, keyed_dimensions, "payment_key")

    def reviews(self) -> DataFrame:
        return self._table("product_reviews")

    def refunds(self) -> DataFrame:
        refunds_df = extracts.with_customer_bank_account(
            self._table("refund_records"), self.customers()
        )
        return extracts.with_first_payment_and_row_count(
            refunds_df, self.orders(), self._table("payments")
        )


class StagedInputs(StarInputs):
    """Inputs read only from the five staged extracts, so every table uses the same source snapshot.

    Order-level values are computed from a narrow header table (one row per order), which is staged on first use.
    """

    def __init__(self, staging: TableFolder):
        self._staging = staging
        self._orders: DataFrame | None = None
        self._staging_orders = threading.Lock()

    def _lines(self) -> DataFrame:
        return self._staging.read("transactions")

    def customers(self) -> DataFrame:
        return self._staging.read("all_customers")

    def ordered_products(self) -> DataFrame:
        # Every product has a name, so a null name means the line references a nonexistent product.
        matched_df = self._lines().filter(all_not_null("product_name"))
        return (
            matched_df.select("product_id", *extracts.PRODUCT_COLUMNS)
            .drop("cost_price")
            .distinct()
        )

    def orders(self) -> DataFrame:
        with self._staging_orders:
            if self._orders is None:
                location_columns = (
                    "shipping_city",
                    "shipping_province",
                    "shipping_lat",
                    "shipping_lng",
                )
                headers_df = self._lines().selectExpr(
                    "order_id",
                    "order_date",
                    "customer_id",
                    *location_columns,
                    "device_fingerprint",
                    "order_ip AS ip_address",
                )
                self._orders = self._staging.replace(
                    "order_headers", headers_df.distinct()
                )
        return self._orders

    def payments(self) -> DataFrame:
        return self._lines()

    def registry(self) -> DataFrame:
        return self._staging.read_numbered("devices", "device_id")

    def keyed_lines(self, keyed_dimensions: facts.Dimensions) -> DataFrame:
        header_keys = ("location_key", "device_key", "customer_key")
        orders_df = facts.with_surrogate_keys(
            self.orders(), keyed_dimensions, *header_keys
        ).select("order_id", *header_keys)
        payment_methods_df = keyed_dimensions["dim_payment_method"]
        if payment_methods_df.count() <= _MAX_BROADCAST_CHANNELS:
            keyed_dimensions = {
                **keyed_dimensions,
                "dim_payment_method": broadcast(payment_methods_df),
            }
        # Regardless of dimension size, order lines are shuffled at most twice: by product and by order.
        lines_df = facts.with_surrogate_keys(
            self._lines(), keyed_dimensions, "payment_key", "product_key"
        )
        return lines_df.join(orders_df, "order_id")

    def reviews(self) -> DataFrame:
        return self._staging.read("reviews")

    def refunds(self) -> DataFrame:
        return self._staging.read("refunds").withColumn("copies", lit(1))


def validated(df: DataFrame, table: Table, calendar: Calendar) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of the ``table`` constraints that each row violates."""
    rules = build_field_rules(
        field for field in table.fields if field.name in df.columns
    )
    if table in FACTS:
        rules[
            "unmatched:date_key"
        ] += f" OR date_key NOT BETWEEN {calendar.first_key} AND {calendar.last_key}"
    if table is FACT_REFUNDS:
        # With multiple payments, the refunded one is ambiguous. Deduplicate so the refund is quarantined once.
        df = df.groupBy(*df.drop("payment_key", "copies").columns).agg(
            F.min("payment_key").alias("payment_key"), F.sum("copies").alias("copies")
        )
        rules["repeated:refund_id"] = "copies > 1"
    return df.withColumn("broken_rules", broken_rules(rules))


def filter_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("broken_rules = ''")


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with ``broken_rules`` as an array."""
    return validated_df.filter("broken_rules != ''").withColumn(
        "broken_rules", split("broken_rules", ",")
    )


def assign_next_surrogate_keys(
    new_df: DataFrame, table: Table, existing_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign surrogate keys to ``new_df``, starting after the maximum in ``existing_df``, if ``table`` uses them."""
    if not get_surrogate_key_order(table):
        return new_df
    max_key = existing_df.agg(F.max(table.id_column)).first()[0] or 0
    numbered_df = with_global_row_number(
        new_df, get_surrogate_key_order(table), table.id_column, scratch
    )
    return numbered_df.withColumn(table.id_column, col(table.id_column) + max_key)


def get_surrogate_key_order(table: Table) -> list[Column | str]:
    """Return the sort order for assigning surrogate keys, or an empty list if the table uses source IDs.

    The order breaks all ties, so keys are deterministic regardless of input order.
    """
    if table is FACT_TRANSACTIONS:
        tiebreakers = (
            "order_id",
            "order_item_id",
            "payment_key",
            "payment_id",
            "shipment_id",
        )
        return [isnull("order_item_id"), "order_date", *tiebreakers]
    return (
        [asc_nulls_last(name) for name in table.natural_key]
        if table in DIMENSIONS
        else []
    )


def stage_star_schema(
    spark: SparkSession, source: Source, staging: str | None = None
) -> DataFrame:
    """Stage the extracts and transform them into five dimensions and three fact tables with consistent keys.

    No rows are validated or quarantined, so the output is useful for inspecting the input to a load.
    Writes and returns a manifest of the eight tables.
    """
    folder = TableFolder(spark, staging)
    extracts.stage_extracts(folder, source, for_load=True)
    inputs = StagedInputs(folder)
    staged_dfs: dict[str, DataFrame] = {}

    def stage_table(table: Table) -> None:
        df = inputs.rows_of(table, staged_dfs)
        if table in DIMENSIONS:
            df = with_global_row_number(
                df, get_surrogate_key_order(table), table.id_column
            )
        columns = [name for name in table.columns if name in df.columns]
        staged_dfs[table.name] = folder.replace(table.name, df.select(*columns))

    for tables in (DIMENSIONS, FACTS):
        run_concurrently(spark, (partial(stage_table, table) for table in tables))

    staged_tables = (*DIMENSIONS, *FACTS)
    manifest_df = extracts.build_manifest(
        folder,
        [table.name for table in staged_tables],
        kind=[
            "dimension" if table in DIMENSIONS else "fact" for table in staged_tables
        ],
        natural_key=[
            ",".join(table.natural_key) if table in DIMENSIONS else None
            for table in staged_tables
        ],
    )
    return folder.replace("star_manifest", manifest_df).select(
        "kind", "table_name", "row_count", "path"
    )
