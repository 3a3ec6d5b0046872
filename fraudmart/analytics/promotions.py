"""Promotion rule violations. A null limit, cap or minimum means no restriction."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    least,
    to_date,
    when,
)

from fraudmart.functions.nulls import is_true, all_not_null
from fraudmart.operators.joins import lookup
from fraudmart.operators.ordering import Running, with_running_aggregates
from fraudmart.schemas.table import MONEY_TOTAL_TYPE
from fraudmart.sources.shop import Source, read_table, read_tables


def promo_user_limit(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose logged redemptions exceed a promotion's per-user limit."""
    usage, promos = read_tables(spark, source, "promo_usage", "promo_codes")
    counts = (
        usage.filter(all_not_null("customer_id"))
        .groupBy("promo_id", "customer_id")
        .agg(count("*").alias("uses"))
    )
    return (
        _join_promo_rules(counts, promos, "promo_code", "usage_limit_per_user")
        .withColumn("excess_uses", col("uses") - col("usage_limit_per_user"))
        .filter("excess_uses > 0")
        .select(
            "promo_id",
            "customer_id",
            "promo_code",
            "uses",
            "usage_limit_per_user",
            "excess_uses",
        )
    )


def promo_total_limit(spark: SparkSession, source: Source) -> DataFrame:
    """Return redemptions beyond a promotion's total usage limit, numbered by ``used_at`` with nulls last."""
    usage, promos = read_tables(spark, source, "promo_usage", "promo_codes")
    columns = ["usage_id", "promo_id", "customer_id", "used_at"]
    with_limits = _join_promo_rules(
        usage.selectExpr(*columns, "1 AS one"),
        promos.filter(all_not_null("usage_limit_total")),
        "usage_limit_total",
    )
    numbered = with_running_aggregates(
        with_limits,
        ["promo_id"],
        [asc_nulls_last("used_at"), "usage_id"],
        {"use_number": Running.sum("one")},
    )
    return numbered.filter("use_number > usage_limit_total").select(
        *columns, "use_number", "usage_limit_total"
    )


def promo_ineligible(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that used a promotion outside its valid date range or below its minimum purchase amount."""
    orders, promos = read_tables(spark, source, "shop_orders", "promo_codes")
    eligibility_checks = _join_promo_rules(
        orders, promos, "valid_from", "valid_until", "min_purchase"
    ).select(
        "order_id",
        "promo_id",
        "order_date",
        "total_amount",
        (to_date("order_date") < to_date("valid_from")).alias("too_early"),
        (to_date("order_date") > to_date("valid_until")).alias("too_late"),
        is_true(col("total_amount") < col("min_purchase")).alias("below_minimum"),
    )
    return eligibility_checks.filter("too_early OR too_late OR below_minimum")


def promo_excess_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose discount exceeds the minimum of the promotion's value, its cap and the order total.

    Only ``percentage`` and ``fixed`` promotions have a value that can be calculated; others are skipped.
    """
    orders, promos = read_tables(spark, source, "shop_orders", "promo_codes")
    supported_promos = promos.filter(col("discount_type").isin("percentage", "fixed"))
    percentage_discount = F.round(
        col("total_amount") * col("discount_value") * Decimal("0.01"), 2
    )
    discount = when(
        col("discount_type") == "percentage", percentage_discount
    ).otherwise(col("discount_value"))
    allowed_discount = least(discount, "max_discount", "total_amount")
    return (
        _join_promo_rules(
            orders, supported_promos, "discount_type", "discount_value", "max_discount"
        )
        .filter(col("discount_amount") > allowed_discount)
        .select(
            "order_id",
            "promo_id",
            "total_amount",
            "discount_amount",
            allowed_discount.cast(MONEY_TOTAL_TYPE).alias("allowed_discount"),
            (col("discount_amount") - allowed_discount)
            .cast(MONEY_TOTAL_TYPE)
            .alias("excess_discount"),
        )
    )


def promo_multi_account_devices(
    spark: SparkSession, source: Source, min_customers: int = 2
) -> DataFrame:
    """Return devices that redeemed the same promotion from multiple accounts, bypassing its per-user limit."""
    keys = ["promo_id", "device_fingerprint"]
    usage = read_table(spark, source, "promo_usage").filter(all_not_null(*keys))
    device_stats = usage.groupBy(*keys).agg(
        count_distinct("customer_id").alias("customer_count"),
        count("*").alias("uses"),
        count_if("is_flagged").alias("flagged_uses"),
        count_distinct("order_id").alias("order_count"),
    )
    return device_stats.filter(col("customer_count") >= min_customers)


def promo_stacking(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that redeemed multiple promotions, at least one of which is not stackable."""
    usage, promos = read_tables(spark, source, "promo_usage", "promo_codes")
    order_promos = (
        usage.filter(all_not_null("order_id")).select("order_id", "promo_id").distinct()
    )
    by_order = _join_promo_rules(order_promos, promos, "can_stack").groupBy("order_id")
    counts = by_order.agg(
        count("*").alias("promo_count"),
        count_if(~col("can_stack")).alias("exclusive_promos"),
    )
    return counts.filter("promo_count > 1 AND exclusive_promos > 0")


def _join_promo_rules(df: DataFrame, promos: DataFrame, *rule_cols: str) -> DataFrame:
    """Inner join ``df`` to ``promos`` on ``promo_id``, adding the promotion's ``rule_cols``."""
    return lookup(
        df.filter(all_not_null("promo_id")),
        promos.select("promo_id", *rule_cols),
        "promo_id",
        "inner",
    )
