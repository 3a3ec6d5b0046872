"""Build the five derived dimensions, before validation and surrogate key assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from fraudmart.functions.nulls import all_not_null
from fraudmart.functions.signals import ip_prefix, payment_category, valid_coordinates
from fraudmart.operators.grouping import first_row_per_key
from fraudmart.operators.joins import union_all


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per account. ``is_active`` marks the current dimension row and is not the source flag."""
    return customers.selectExpr(
        "customer_id AS source_customer_id",
        "full_name",
        "city",
        "province",
        "account_type",
        "true AS is_active",
        "to_date(registered_at) AS registered_date",
    )


def build_product_dimension(ordered_products: DataFrame) -> DataFrame:
    """Return one row per ordered product. Dashboards expect the parent category in ``subcategory_name``."""
    return ordered_products.selectExpr(
        "product_id AS source_product_id",
        "product_name",
        "category_name",
        "parent_category AS subcategory_name",
        "base_price",
        "true AS is_active",
    )


def build_location_dimension(orders: DataFrame) -> DataFrame:
    """Return each shipping city and province with its earliest order's coordinates, validated before rounding."""
    locations = orders.filter(all_not_null("shipping_city")).selectExpr(
        "shipping_city AS city",
        "shipping_province AS province",
        "shipping_lat AS latitude",
        "shipping_lng AS longitude",
        "order_date",
        "order_id",
    )
    return first_row_per_key(
        locations, ["city", "province"], ["order_date", "order_id"]
    ).select(
        "city",
        "province",
        lit(None).cast("string").alias("postal_code"),
        "latitude",
        "longitude",
        valid_coordinates("latitude", "longitude").alias("is_valid_coordinates"),
    )


def build_payment_method_dimension(payments: DataFrame) -> DataFrame:
    """Return the distinct payment method and provider pairs, with the method's category."""
    methods = (
        payments.filter(all_not_null("payment_method"))
        .select("payment_method", "payment_provider")
        .distinct()
    )
    return methods.withColumn(
        "payment_type_category", payment_category("payment_method")
    )


def best_registrations(registry: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate registrations by fingerprint, preferring a non-null device type, then the lowest ID.

    Returns the fingerprint with its ``device_id``, ``device_type`` and any ``extra_columns``.
    """
    projected = registry.select(
        "device_fingerprint", "device_id", "device_type", *extra_columns
    )
    return first_row_per_key(
        projected, ["device_fingerprint"], [isnull("device_type"), "device_id"]
    )


def get_flagged_fingerprints(registry: DataFrame) -> DataFrame:
    """Return the fingerprints whose top-ranked registration is flagged."""
    return (
        best_registrations(registry, "is_flagged")
        .filter("is_flagged")
        .select("device_fingerprint")
    )


def build_device_dimension(
    registry: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per fingerprint, preferring its top-ranked registration, then its earliest order, then a review.

    Orders supply only the IP address, and IP addresses from reviews are not trusted. All attributes come from a
    single record, so a flag on a lower-ranked registration is not carried over.
    """
    candidates = union_all(
        [
            registry.selectExpr(
                "device_fingerprint",
                "device_type",
                "os",
                "browser",
                "ip_address",
                "is_flagged",
                "1 AS trust",
                "device_id AS id",
            ),
            orders.selectExpr(
                "device_fingerprint",
                "ip_address",
                "false AS is_flagged",
                "2 AS trust",
                "order_date AS seen_at",
                "order_id AS id",
            ),
            reviews.selectExpr(
                "device_fingerprint", "false AS is_flagged", "3 AS trust"
            ),
        ]
    ).filter(all_not_null("device_fingerprint"))
    deduplicated = first_row_per_key(
        candidates,
        ["device_fingerprint"],
        ["trust", isnull("device_type"), "seen_at", "id"],
    )
    return deduplicated.select(
        "device_fingerprint",
        "device_type",
        "os",
        "browser",
        "ip_address",
        ip_prefix("ip_address").alias("ip_prefix"),
        "is_flagged",
    )
