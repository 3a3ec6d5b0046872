"""Aggregate expressions for counts, amounts and rates. Amounts are decimals, so sums are exact in any order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from fraudmart.schemas.table import MONEY_TOTAL_TYPE, RATE_TYPE

FRAUD_STATS_SCHEMA = f"n bigint, flagged bigint, amount {MONEY_TOTAL_TYPE}, fraud_amount {MONEY_TOTAL_TYPE}, fraud_rate {RATE_TYPE}"


def rate(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts, rounded half up to four decimal places, or 0 if ``denominator`` is 0."""
    ratio = try_divide(
        col(numerator).cast("decimal(19,0)"), col(denominator).cast("decimal(19,0)")
    )
    return coalesce(F.round(ratio, 4), lit(0)).cast(RATE_TYPE)


def money_total(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def fraud_totals(amount: str) -> list[Column]:
    """Build the ``n``, ``flagged``, ``amount`` and ``fraud_amount`` aggregates. Null ``is_flagged`` counts as false."""
    return [
        count("*").alias("n"),
        count_if("is_flagged").alias("flagged"),
        money_total(amount).alias("amount"),
        money_total(when(col("is_flagged"), col(amount))).alias("fraud_amount"),
    ]


def combined_fraud_totals() -> list[Column]:
    """Build the aggregates that roll up existing ``fraud_totals`` columns to a coarser grain."""
    return [
        F.sum("n").alias("n"),
        F.sum("flagged").alias("flagged"),
        money_total("amount").alias("amount"),
        money_total("fraud_amount").alias("fraud_amount"),
    ]
