"""Reports of orders that the warehouse would reject or double-count, so that they can be fixed at the source."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    lit,
    nullif,
    sha2,
    split,
    to_json,
    unhex,
)

from fraudmart.functions.nulls import all_not_null
from fraudmart.functions.signals import payment_category
from fraudmart.operators.joins import lookup, union_all
from fraudmart.operators.validation import (
    broken_rules,
    conform_types,
    does_not_fit,
    misfits,
)
from fraudmart.plans.calendar import Calendar
from fraudmart.schemas.shop import SHOP_ORDERS
from fraudmart.schemas.star import DIM_DEVICE, DIM_LOCATION, FACT_TRANSACTIONS
from fraudmart.sources.shop import Source, read_table, read_tables
from fraudmart.storage.folder import TableFolder

_AMOUNT_FIELDS = tuple(
    map(
        FACT_TRANSACTIONS.field,
        ("total_amount", "discount_amount", "shipping_cost", "net_amount"),
    )
)

# The order id, followed by the order columns that map to a narrower warehouse type.
NARROWED_ORDER_FIELDS = (
    FACT_TRANSACTIONS.field("order_id"),
    *_AMOUNT_FIELDS,
    replace(DIM_LOCATION.field("latitude"), name="shipping_lat"),
    replace(DIM_LOCATION.field("longitude"), name="shipping_lng"),
    DIM_DEVICE.field("device_fingerprint"),
    DIM_DEVICE.field("ip_address"),
)

# Orders that differ only in system-assigned columns are duplicate submissions of the same purchase.
_SYSTEM_ASSIGNED_COLUMNS = (
    "order_id",
    "order_uuid",
    "status",
    "is_flagged",
    "created_at",
)
_DUPLICATE_MATCH_COLUMNS = [
    name for name in SHOP_ORDERS.columns if name not in _SYSTEM_ASSIGNED_COLUMNS
]


def conform_order_types(
    spark: SparkSession, source: Source, findings: str | None = None
) -> DataFrame:
    """Cast orders to the warehouse types, nulling values that do not fit and listing their columns in ``misfits``.

    The affected orders are also written, with their original values, to the ``misfit_orders`` table.
    """
    orders = read_table(spark, source, "shop_orders").select(
        [field.name for field in NARROWED_ORDER_FIELDS]
    )
    invalid_orders = orders.withColumn(
        "misfits", misfits(NARROWED_ORDER_FIELDS)
    ).filter("misfits != ''")
    TableFolder(spark, findings).replace("misfit_orders", invalid_orders)
    return conform_types(orders, NARROWED_ORDER_FIELDS)


def quarantined_orders(
    spark: SparkSession,
    source: Source,
    findings: str | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Write and return one row per order and violated rule that would quarantine some or all of its line items."""
    orders, customers, payments, items = read_tables(
        spark, source, "shop_orders", "customers", "payments", "order_items"
    )
    valid_customers = customers.filter(
        all_not_null("account_type", "registered_at")
    ).selectExpr("customer_id", "1 AS loadable")
    payment_and_item_flags = union_all(
        [
            payments.select(
                "order_id",
                payment_category("payment_method").isNotNull().alias("listed"),
            ),
            items.filter(
                does_not_fit(FACT_TRANSACTIONS.field("unit_price"))
            ).selectExpr("order_id", "true AS huge"),
        ]
    )
    order_flags = payment_and_item_flags.groupBy("order_id").agg(
        bool_and("listed").alias("methods_listed"),
        bool_or("huge").alias("price_overflows"),
    )
    rules = {
        "customer": "loadable IS NULL",
        "date": f"to_date(order_date) NOT BETWEEN DATE '{calendar.first_day}' AND DATE '{calendar.last_day}'",
        "location": "shipping_city IS NULL",
        "payment": "methods_listed IS NOT TRUE",
        "required": "discount_amount IS NULL OR shipping_cost IS NULL OR is_flagged IS NULL",
        "overflow": " OR ".join(
            ["price_overflows", *map(does_not_fit, _AMOUNT_FIELDS)]
        ),
    }
    enriched_orders = lookup(orders, valid_customers, "customer_id").join(
        order_flags, "order_id", "left"
    )
    rule_name = explode(split(nullif(broken_rules(rules), lit("")), ",")).alias(
        "rule_name"
    )
    violations = enriched_orders.select(
        "order_id", rule_name, "order_date", "net_amount", "is_flagged"
    )
    return TableFolder(spark, findings).replace("quarantined_orders", violations)


def find_duplicate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders duplicated under a new id, which overstate revenue, along with the original order's id.

    All buyer-submitted columns must match. They are compared by hash to avoid shuffling addresses.
    """
    order_json = to_json(
        array(*(col(name).cast("string") for name in _DUPLICATE_MATCH_COLUMNS))
    )
    orders = read_table(spark, source, "shop_orders").withColumn(
        "purchase", unhex(sha2(order_json, 256))
    )
    purchases = orders.groupBy("purchase").agg(
        F.min("order_id").alias("original_order_id"), count("*").alias("copies")
    )
    return (
        lookup(orders, purchases.filter("copies > 1"), "purchase", "inner")
        .filter("order_id != original_order_id")
        .select(
            "order_id",
            "original_order_id",
            "customer_id",
            "order_date",
            "net_amount",
            "is_flagged",
        )
    )
