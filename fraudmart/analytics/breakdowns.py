"""Order fraud statistics by customer, time, location, payment and device. Each order is counted once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from fraudmart.functions.dates import HOLIDAYS, days_between, is_holiday, is_weekend
from fraudmart.functions.measures import combined_fraud_totals, fraud_totals
from fraudmart.functions.signals import payment_category
from fraudmart.operators.grouping import (
    first_row_per_key,
    fraud_rollup,
    with_fraud_rate,
)
from fraudmart.operators.joins import lookup
from fraudmart.plans.dimensions import best_registrations
from fraudmart.sources.shop import Source, read_table, read_tables


def fraud_by_customer_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up order fraud by account type, home province and home city. These are null for unknown customers."""
    orders, customers = read_tables(spark, source, "shop_orders", "customers")
    levels = ["account_type", "province", "city"]
    totals = _aggregate_fraud_totals(orders, "customer_id").join(
        customers.select("customer_id", *levels), "customer_id", "left"
    )
    return fraud_rollup(totals.groupBy(*levels).agg(*combined_fraud_totals()), levels)


def fraud_by_account_age(
    spark: SparkSession, source: Source, bands: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Aggregate order fraud by account age in days at order time: ``under_<band>``, ``older`` or ``unknown``.

    An order placed before its account was registered falls in the lowest age band.
    """
    orders, customers = read_tables(spark, source, "shop_orders", "customers")
    enriched_orders = lookup(
        orders, customers.select("customer_id", "registered_at"), "customer_id"
    )
    age_days = days_between("registered_at", "order_date")
    band = when(age_days.isNull(), "unknown")
    for days in sorted(bands):
        band = band.when(age_days < days, f"under_{days}")
    return with_fraud_rate(
        _aggregate_fraud_totals(
            enriched_orders, band.otherwise("older").alias("age_band")
        )
    )


def calendar_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate order fraud by day, week (starting Monday), month, quarter and year, keyed by period start date."""
    periods = [struct(lit("day").alias("grain"), col("day").alias("period_start"))] + [
        struct(lit(grain).alias("grain"), trunc("day", grain).alias("period_start"))
        for grain in ("week", "month", "quarter", "year")
    ]
    by_period = _get_daily_totals(spark, source).select(inline(array(*periods)), "*")
    return with_fraud_rate(
        by_period.groupBy("grain", "period_start").agg(*combined_fraud_totals())
    )


def weekend_holiday_fraud(
    spark: SparkSession, source: Source, holidays: Sequence[date] = HOLIDAYS
) -> DataFrame:
    """Aggregate order fraud by weekend and holiday, when monitoring is reduced. Null keys mark cube subtotals."""
    daily_totals = _get_daily_totals(spark, source).withColumns(
        {"is_weekend": is_weekend("day"), "is_holiday": is_holiday("day", holidays)}
    )
    return with_fraud_rate(
        daily_totals.cube("is_weekend", "is_holiday").agg(*combined_fraud_totals())
    )


def fraud_by_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up order fraud by shipping province and city."""
    orders = read_table(spark, source, "shop_orders")
    renamed_orders = orders.withColumnsRenamed(
        {"shipping_province": "province", "shipping_city": "city"}
    )
    return fraud_rollup(
        _aggregate_fraud_totals(renamed_orders, "province", "city"),
        ["province", "city"],
    )


def fraud_by_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up order fraud by the category, method and provider of each order's first payment attempt."""
    orders, payments = read_tables(spark, source, "shop_orders", "payments")
    channel_cols = ["payment_method", "payment_provider"]
    first_attempts = first_row_per_key(
        payments.select("order_id", "payment_id", *channel_cols),
        ["order_id"],
        ["payment_id"],
    )
    totals = _aggregate_fraud_totals(
        orders.join(first_attempts, "order_id", "left"), *channel_cols
    )
    categorized = totals.withColumn(
        "payment_type_category", payment_category("payment_method")
    )
    return fraud_rollup(categorized, ["payment_type_category", *channel_cols])


def flagged_device_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate order fraud by device flag and type, taken from each device's top-ranked registration.

    Unregistered devices count as unflagged. Orders without a fingerprint have a null flag and type.
    """
    orders, registrations = read_tables(
        spark, source, "shop_orders", "customer_devices"
    )
    devices = best_registrations(registrations, "is_flagged")
    device_totals = _aggregate_fraud_totals(orders, "device_fingerprint").join(
        devices, "device_fingerprint", "left"
    )
    is_unregistered = isnotnull("device_fingerprint") & isnull("device_id")
    device_flagged = (
        when(is_unregistered, False)
        .otherwise(col("is_flagged"))
        .alias("device_flagged")
    )
    return with_fraud_rate(
        device_totals.groupBy(device_flagged, "device_type").agg(
            *combined_fraud_totals()
        )
    )


def _aggregate_fraud_totals(orders: DataFrame, *keys: Column | str) -> DataFrame:
    return orders.groupBy(*keys).agg(*fraud_totals("net_amount"))


def _get_daily_totals(spark: SparkSession, source: Source) -> DataFrame:
    return _aggregate_fraud_totals(
        read_table(spark, source, "shop_orders"), to_date("order_date").alias("day")
    )
