"""Build the three fact tables with surrogate keys from the given dimensions, before validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fraudmart.functions.dates import date_key
from fraudmart.functions.nulls import non_null_and_unequal, all_not_null
from fraudmart.operators.joins import lookup
from fraudmart.schemas import Table, star

Dimensions = Mapping[str, DataFrame]

# The source IDs that define the grain of the transaction fact table.
LINE_KEY = ("order_id", "order_item_id", "payment_id", "shipment_id")

# Maps each surrogate key to its dimension and the source columns that hold the natural key.
_SURROGATE_KEY_LOOKUPS = {
    "customer_key": (star.DIM_CUSTOMER, ["customer_id"]),
    "product_key": (star.DIM_PRODUCT, ["product_id"]),
    "device_key": (star.DIM_DEVICE, ["device_fingerprint"]),
    "location_key": (star.DIM_LOCATION, ["shipping_city", "shipping_province"]),
    "payment_key": (star.DIM_PAYMENT_METHOD, ["payment_method", "payment_provider"]),
}


def build_transaction_facts(keyed_lines: DataFrame) -> DataFrame:
    """Return one row per order line. An order without items gets quantity 1 and the order total as its unit price.

    ``order_date`` and the item, payment and shipment IDs are not loaded; they only identify and number the rows.
    """
    return keyed_lines.withColumn("date_key", date_key("order_date")).selectExpr(
        *LINE_KEY,
        "order_date",
        "date_key",
        *_SURROGATE_KEY_LOOKUPS,
        "IF(order_item_id IS NULL, 1, quantity) AS quantity",
        "IF(order_item_id IS NULL, total_amount, unit_price) AS unit_price",
        "total_amount",
        "discount_amount",
        "shipping_cost",
        "net_amount",
        "promo_id IS NOT NULL AS has_promo",
        "promo_id",
        "is_flagged",
    )


def build_review_facts(reviews: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per review, dropping those whose customer or product is missing from the dimensions."""
    keyed_reviews = with_surrogate_keys(
        reviews, dimensions, "device_key", "product_key", "customer_key"
    )
    return keyed_reviews.filter(all_not_null("customer_key", "product_key")).select(
        "review_id",
        "product_key",
        "customer_key",
        date_key("reviewed_at").alias("date_key"),
        "device_key",
        "rating",
        "review_source",
        "is_verified",
        "is_flagged",
    )


def build_refund_facts(refunds: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return only the refunds whose customer is in the dimension. ``copies`` is retained for validation."""
    keyed_refunds = with_surrogate_keys(
        refunds, dimensions, "payment_key", "customer_key"
    )
    return keyed_refunds.filter(all_not_null("customer_key")).select(
        "refund_id",
        "order_id",
        "customer_key",
        date_key("processed_at").alias("date_key"),
        "payment_key",
        "refund_amount",
        "refund_category",
        "refund_reason",
        non_null_and_unequal("refund_to_account", "customer_bank_account").alias(
            "refund_to_different_account"
        ),
        "is_flagged",
        "copies",
    )


def get_source_key_columns(dimension: Table) -> list[str]:
    """Return the source columns that hold a dimension's natural key."""
    return dict(_SURROGATE_KEY_LOOKUPS.values())[dimension]


def build_key_lookup(dimensions: Dimensions, key: str) -> DataFrame:
    """Build a lookup table from natural keys to the surrogate ``key``, using the source column names."""
    dimension, source_columns = _SURROGATE_KEY_LOOKUPS[key]
    return (
        dimensions[dimension.name]
        .select(dimension.id_column, *dimension.natural_key)
        .toDF(key, *source_columns)
    )


def with_surrogate_keys(df: DataFrame, dimensions: Dimensions, *keys: str) -> DataFrame:
    """Add surrogate ``keys`` to source rows, with null where the dimension has no match.

    List the keys that replace string columns first, so that later shuffles move narrower rows.
    """
    for key in keys:
        (_, join_keys), key_lookup = _SURROGATE_KEY_LOOKUPS[key], build_key_lookup(
            dimensions, key
        )
        # Only the second part of a composite key may be null.
        df = (
            lookup(df, key_lookup, join_keys)
            if len(join_keys) > 1
            else df.join(key_lookup, join_keys, "left")
        )
    return df


def with_natural_keys(
    df: DataFrame, fact: Table, dimensions: Dimensions, *extra_columns: str
) -> DataFrame:
    """Replace each surrogate key in a loaded fact table with its dimension's natural key.

    Any ``extra_columns`` of ``df`` are selected after the fact table's own columns.
    """
    natural_keys = {
        key: dimension.natural_key
        for key, (dimension, _) in _SURROGATE_KEY_LOOKUPS.items()
        if key in fact.columns
    }
    for key, natural_key in natural_keys.items():
        df = df.join(
            build_key_lookup(dimensions, key).toDF(key, *natural_key), key, "left"
        )
    return df.select(
        [
            column
            for name in (*fact.columns, *extra_columns)
            for column in natural_keys.get(name, [name])
        ]
    )
