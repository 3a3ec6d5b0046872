"""Devices, locations and subnets shared by multiple accounts, found by aggregation rather than pairwise joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from fraudmart.functions.measures import money_total
from fraudmart.functions.nulls import all_not_null
from fraudmart.functions.signals import ip_prefix
from fraudmart.sources.shop import Source, read_table


def shared_devices(
    spark: SparkSession, source: Source, min_customers: int = 2
) -> DataFrame:
    """Return device fingerprints with orders from at least ``min_customers`` accounts."""
    orders = read_table(spark, source, "shop_orders").filter(
        all_not_null("device_fingerprint")
    )
    device_stats = orders.groupBy("device_fingerprint").agg(
        _customer_count_agg(),
        *_order_aggs(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return device_stats.filter(col("customer_count") >= min_customers)


def location_rings(
    spark: SparkSession, source: Source, min_customers: int = 2
) -> DataFrame:
    """Return devices used by at least ``min_customers`` accounts shipping to the same city and province."""
    orders = read_table(spark, source, "shop_orders").filter(
        all_not_null("shipping_city", "device_fingerprint")
    )
    grouped_orders = orders.groupBy(
        "shipping_city", "shipping_province", "device_fingerprint"
    )
    return grouped_orders.agg(_customer_count_agg(), *_order_aggs()).filter(
        col("customer_count") >= min_customers
    )


def subnet_rings(
    spark: SparkSession,
    source: Source,
    min_customers: int = 3,
    min_devices: int = 2,
    min_flagged: int = 1,
) -> DataFrame:
    """Return subnets that meet the account, device and flagged order thresholds, using each order's IP address."""
    orders = read_table(spark, source, "shop_orders").withColumn(
        "ip_prefix", ip_prefix("ip_address")
    )
    subnet_stats = (
        orders.filter(all_not_null("ip_prefix"))
        .groupBy("ip_prefix")
        .agg(
            _customer_count_agg(),
            count_distinct("device_fingerprint").alias("device_count"),
            *_order_aggs(),
        )
    )
    return subnet_stats.filter(
        (col("customer_count") >= min_customers)
        & (col("device_count") >= min_devices)
        & (col("flagged_orders") >= min_flagged)
    )


def _customer_count_agg() -> Column:
    return count_distinct("customer_id").alias("customer_count")


def _order_aggs() -> list[Column]:
    return [
        count("*").alias("order_count"),
        count_if("is_flagged").alias("flagged_orders"),
        money_total("net_amount").alias("amount"),
    ]
