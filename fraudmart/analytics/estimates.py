"""Approximate aggregations. Tasks exchange small sketches, so no raw rows are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    to_date,
    trunc,
    when,
    xxhash64,
)

from fraudmart.functions.signals import ip_prefix
from fraudmart.operators.grouping import group_level
from fraudmart.operators.joins import union_all
from fraudmart.operators.skew import find_frequent_values
from fraudmart.sources.shop import Source, read_table, read_tables


def approx_distinct_buyers(
    spark: SparkSession, source: Source, precision: int = 14
) -> DataFrame:
    """Estimate distinct accounts, devices and IP addresses by month and shipping province, with subtotals.

    Each count comes from a HyperLogLog sketch of ``2 ** precision`` buckets, with a standard error of 0.8% by
    default. Subtotals merge the sketches, so a buyer who appears in multiple groups is counted once.
    """
    distinct_cols = {
        "customer_count": "customer_id",
        "device_count": "device_fingerprint",
        "ip_count": "ip_address",
    }
    levels = ["month_start", "shipping_province"]
    orders = read_table(spark, source, "shop_orders")
    sketches = (
        orders.withColumn("month_start", trunc(to_date("order_date"), "month"))
        .groupBy(*levels)
        .agg(
            count("*").alias("order_count"),
            *(
                hll_sketch_agg(_hash_for_sketch(column), precision).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    totals = sketches.rollup(*levels).agg(
        group_level(levels),
        F.sum("order_count").alias("order_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    )
    return totals.select("group_level", *sketches.columns)


def approx_amount_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate p50, p90 and p99 of order and refund amounts by fraud flag, for use as alert thresholds.

    Each estimate is an observed amount whose rank is within ``rank_error`` times the group size of the exact rank.
    """
    orders, refunds = read_tables(spark, source, "shop_orders", "refund_records")
    amounts = union_all(
        [
            orders.selectExpr(
                "'order' AS kind",
                "is_flagged IS TRUE AS flagged",
                "net_amount AS amount",
            ),
            refunds.selectExpr(
                "'refund' AS kind",
                "is_flagged IS TRUE AS flagged",
                "refund_amount AS amount",
            ),
        ]
    )
    quantiles = percentile_approx("amount", [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    group_stats = amounts.groupBy("kind", "flagged").agg(
        count("*").alias("n"), quantiles.alias("q")
    )
    return group_stats.selectExpr(
        "kind", "flagged", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def approx_busy_subnets(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Return subnets accounting for at least ``min_share`` of all orders, reviews and redemptions with an IP address.

    There are no false negatives, and any false positive has a share of at least ``0.8 * min_share``.
    """
    tables = read_tables(spark, source, "shop_orders", "product_reviews", "promo_usage")
    events = union_all(table.select("ip_address") for table in tables)
    heavy_hitters = find_frequent_values(events, ip_prefix("ip_address"), min_share)
    return heavy_hitters.toDF("ip_prefix", "event_count", "total_events")


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values so that the sketch counts empty strings, which it would otherwise ignore."""
    return when(isnotnull(column), xxhash64(column))
