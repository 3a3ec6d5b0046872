"""Refund abuse patterns. Refunds are attributed to the claimant, who may differ from the buyer."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull

from fraudmart.functions.dates import week_start
from fraudmart.functions.measures import fraud_totals, money_total
from fraudmart.functions.nulls import non_null_and_unequal, all_not_null
from fraudmart.functions.signals import city_or_unknown
from fraudmart.operators.grouping import fraud_stats, with_fraud_rate
from fraudmart.operators.joins import lookup
from fraudmart.operators.ordering import join_as_of
from fraudmart.plans.extracts import with_customer_bank_account
from fraudmart.sources.shop import Source, read_table, read_tables


def with_diversion_flag(refunds: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_bank_account`` and ``is_diverted``, true if the refund account differs and both are non-null."""
    is_diverted = non_null_and_unequal("refund_to_account", "customer_bank_account")
    return with_customer_bank_account(refunds, customers).withColumn(
        "is_diverted", is_diverted
    )


def refund_diversion(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate diverted refunds by destination bank account. A high customer count suggests a money mule."""
    refunds, customers = read_tables(spark, source, "refund_records", "customers")
    return (
        with_diversion_flag(refunds, customers)
        .filter("is_diverted")
        .groupBy("refund_to_account")
        .agg(*_refund_aggs())
    )


def high_value_refund_clusters(
    spark: SparkSession,
    source: Source,
    min_amount: Decimal = Decimal(400_000),
    min_refunds: int = 2,
) -> DataFrame:
    """Return clusters of high-value refunds by customer home city and processing week (starting Monday)."""
    refunds, customers = read_tables(spark, source, "refund_records", "customers")
    high_value_refunds = refunds.filter(
        isnotnull("processed_at") & (col("refund_amount") >= min_amount)
    )
    by_city_week = lookup(
        high_value_refunds, customers.select("customer_id", "city"), "customer_id"
    ).groupBy(
        city_or_unknown("city").alias("city"),
        week_start("processed_at").alias("week_start"),
    )
    return by_city_week.agg(*_refund_aggs()).filter(col("refund_count") >= min_refunds)


def serial_refunders(
    spark: SparkSession, source: Source, min_refunds: int = 3
) -> DataFrame:
    """Compute refund fraud statistics for each customer with at least ``min_refunds`` claims."""
    refunds = read_table(spark, source, "refund_records").filter(
        all_not_null("customer_id")
    )
    return fraud_stats(refunds, ["customer_id"], "refund_amount").filter(
        col("n") >= min_refunds
    )


def refunds_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute fraud statistics and the number of ``diverted`` refunds per refund category."""
    refunds, customers = read_tables(spark, source, "refund_records", "customers")
    by_category = with_diversion_flag(refunds, customers).groupBy("refund_category")
    totals = by_category.agg(
        *fraud_totals("refund_amount"), count_if("is_diverted").alias("diverted")
    )
    return with_fraud_rate(totals).select(
        *totals.drop("diverted").columns, "fraud_rate", "diverted"
    )


def false_non_delivery_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``not_received`` claims on orders that already had a delivery, with the latest one as of the claim."""
    refunds, shipments = read_tables(spark, source, "refund_records", "shipments")
    columns = ["refund_id", "order_id", "customer_id", "refund_amount", "created_at"]
    claims = refunds.filter("refund_category = 'not_received'").select(*columns)
    deliveries = shipments.filter("shipping_status = 'delivered'").selectExpr(
        "shipment_id",
        "order_id",
        "delivered_at",
        "delivery_proof IS NOT NULL AS has_proof",
    )
    return join_as_of(claims, deliveries, "order_id", "created_at", "delivered_at")


def _refund_aggs() -> list[Column]:
    return [
        count("*").alias("refund_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_if("is_flagged").alias("flagged_refunds"),
        money_total("refund_amount").alias("amount"),
    ]
