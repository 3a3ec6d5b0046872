"""Customer risk profiles and rule-based order risk signals for fraud investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
)

from fraudmart.analytics.refunds import with_diversion_flag
from fraudmart.functions.dates import days_between
from fraudmart.functions.measures import money_total, rate
from fraudmart.functions.nulls import is_true, non_null_and_unequal, all_not_null
from fraudmart.functions.signals import valid_coordinates
from fraudmart.operators.joins import lookup
from fraudmart.sources.shop import Source, read_tables

SIGNALS = (
    "ghost",
    "bad_coordinates",
    "city_mismatch",
    "new_account",
    "shared_device",
    "has_promo",
)


def customer_risk_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return order, device, promotion, review and refund metrics per customer. Counts and amounts default to 0.

    Each table is pre-aggregated by customer, so the joins are one-to-one and co-partitioned.
    """
    customers, orders, reviews, refunds = read_tables(
        spark, source, "customers", "shop_orders", "product_reviews", "refund_records"
    )
    customer_aggregates = [
        orders.groupBy("customer_id").agg(
            count("*").alias("order_count"),
            count_if("is_flagged").alias("flagged_orders"),
            count("promo_id").alias("promo_orders"),
            count_distinct("device_fingerprint").alias("device_count"),
            money_total("net_amount").alias("order_amount"),
            F.max("order_date").alias("last_order_date"),
        ),
        reviews.groupBy("customer_id").agg(
            count("*").alias("review_count"),
            count_if("is_flagged").alias("flagged_reviews"),
        ),
        with_diversion_flag(refunds, customers)
        .groupBy("customer_id")
        .agg(
            count("*").alias("refund_count"),
            count_if("is_flagged").alias("flagged_refunds"),
            count_if("is_diverted").alias("diverted_refunds"),
            money_total("refund_amount").alias("refund_amount"),
        ),
    ]
    profile = customers.select("customer_id")
    for aggregate in customer_aggregates:
        profile = profile.join(aggregate, "customer_id", "left")
    return profile.fillna(0)


def order_risk_signals(
    spark: SparkSession, source: Source, new_account_days: int = 7
) -> DataFrame:
    """Return six boolean risk signals per order and the number that are true. No signal uses the fraud label.

    Signals are never null: one that cannot be evaluated due to a missing value or unknown customer is false.
    """
    signal_count = sum(col(name).cast("int") for name in SIGNALS).alias("signal_count")
    return _build_order_signals(spark, source, new_account_days).select(
        "order_id", *SIGNALS, signal_count
    )


def signal_precision_recall(
    spark: SparkSession, source: Source, new_account_days: int = 7
) -> DataFrame:
    """Return each signal's hit count, precision and recall against the fraud label."""
    count_exprs = [
        f"struct('{name}' AS signal_name, count_if({name}) AS hits, count_if({name} AND is_flagged) AS flagged_hits)"
        for name in SIGNALS
    ]
    signal_counts = _build_order_signals(spark, source, new_account_days).selectExpr(
        f"array({', '.join(count_exprs)}) AS tallies",
        "count_if(is_flagged) AS all_flagged",
    )
    rates = {
        "precision_rate": rate("flagged_hits", "hits"),
        "recall_rate": rate("flagged_hits", "all_flagged"),
    }
    return (
        signal_counts.select(inline("tallies"), "all_flagged")
        .withColumns(rates)
        .drop("all_flagged")
    )


def _build_order_signals(
    spark: SparkSession, source: Source, new_account_days: int
) -> DataFrame:
    orders, items, customers = read_tables(
        spark, source, "shop_orders", "order_items", "customers"
    )
    is_shared = (F.min("customer_id") < F.max("customer_id")).alias("is_shared")
    devices = (
        orders.filter(all_not_null("device_fingerprint"))
        .groupBy("device_fingerprint")
        .agg(is_shared)
    )
    orders_with_items = (
        items.select("order_id").distinct().withColumn("has_items", lit(True))
    )

    enriched = lookup(orders, devices.filter("is_shared"), "device_fingerprint")
    enriched = lookup(
        enriched,
        customers.select("customer_id", "city", "registered_at"),
        "customer_id",
    )
    enriched = enriched.join(orders_with_items, "order_id", "left")
    signals = {
        "ghost": isnull("has_items"),
        "bad_coordinates": ~valid_coordinates("shipping_lat", "shipping_lng"),
        "city_mismatch": non_null_and_unequal("shipping_city", "city"),
        "new_account": is_true(
            days_between("registered_at", "order_date") < new_account_days
        ),
        "shared_device": is_true("is_shared"),
        "has_promo": isnotnull("promo_id"),
    }
    return enriched.withColumns(signals)
