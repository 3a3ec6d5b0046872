"""Graph analysis of accounts linked, directly or transitively, by shared devices and bank accounts.

Null and empty values do not create links. All other values do, regardless of how many accounts share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from fraudmart.functions.nulls import all_not_null
from fraudmart.operators.graph import (
    connected_components,
    compute_hop_distances,
    smooth_over_links,
)
from fraudmart.operators.joins import lookup, union_all
from fraudmart.plans.dimensions import get_flagged_fingerprints
from fraudmart.sources.shop import Source, read_table, read_tables
from fraudmart.storage.scratch import materialize


def fraud_ring_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return accounts in rings of two or more, with each ring's lowest id, size and flagged order count.

    A ring is a connected component of accounts linked by a device fingerprint (from registrations, orders or
    reviews) or by a refund's destination account.
    """
    registrations, orders, reviews, refunds = read_tables(
        spark,
        source,
        "customer_devices",
        "shop_orders",
        "product_reviews",
        "refund_records",
    )
    # Prefix the keys to avoid collisions between fingerprints and bank accounts with the same value.
    device_edges = _build_memberships(
        "device_fingerprint", registrations, orders, reviews
    ).selectExpr("member", "'d' || link AS link")
    bank_edges = _build_memberships("refund_to_account", refunds).selectExpr(
        "member", "'a' || link AS link"
    )
    members = connected_components(
        device_edges.unionByName(bank_edges)
    ).withColumnRenamed("member", "customer_id")

    flagged_counts = (
        orders.filter("is_flagged")
        .groupBy("customer_id")
        .agg(count("*").alias("flagged"))
    )
    ring_stats = (
        members.join(flagged_counts, "customer_id", "left")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("ring_id"),
            count("*").alias("ring_size"),
            zeroifnull(F.sum("flagged")).alias("ring_flagged_orders"),
        )
    )
    return lookup(members, ring_stats, "component", "inner").drop("component")


def flagged_device_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's hop distance, via shared devices, to the nearest account using a flagged device.

    Unreachable accounts are excluded. Ties between source accounts are broken by lowest id.
    """
    registrations, orders = read_tables(
        spark, source, "customer_devices", "shop_orders"
    )
    edges = _build_memberships("device_fingerprint", registrations, orders)
    seeds = lookup(
        edges, get_flagged_fingerprints(registrations).toDF("link"), "link", "left_semi"
    )
    return compute_hop_distances(edges, seeds).selectExpr(
        "member AS customer_id", "hops", "source AS nearest_source_id"
    )


def device_risk_propagation(
    spark: SparkSession, source: Source, iterations: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Compute each buyer's flagged order rate and a ``risk`` score smoothed over accounts that share devices."""
    orders = read_table(spark, source, "shop_orders").filter(
        all_not_null("customer_id")
    )
    usage = materialize(
        orders.groupBy("customer_id", "device_fingerprint").agg(
            count("*").alias("n"), count_if("is_flagged").alias("flagged")
        )
    )
    fraud_rates = usage.groupBy(col("customer_id").alias("member")).agg(
        (F.sum("flagged") / F.sum("n")).alias("own")
    )
    risk_scores = smooth_over_links(
        _build_memberships("device_fingerprint", usage),
        fraud_rates,
        iterations,
        own_weight,
    )
    return risk_scores.selectExpr(
        "member AS customer_id", "own AS own_rate", "smoothed AS risk"
    )


def _build_memberships(link_col: str, *tables: DataFrame) -> DataFrame:
    edges = union_all(
        table.selectExpr("customer_id AS member", f"{link_col} AS link")
        for table in tables
    )
    return edges.filter("member IS NOT NULL AND link != ''")
