"""Dashboard views of the daily fraud summary.

``compute_rolling_fraud_rates`` and ``rank_cities_by_fraud_rate`` take the summary table of any loaded warehouse.
The two jobs read that table from ``target`` and load it from the source only if it does not exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, unix_date

from fraudmart.functions.dates import date_from_key
from fraudmart.functions.measures import money_total, rate
from fraudmart.operators.grouping import with_fraud_rate
from fraudmart.plans.loads import daily_fraud_summary
from fraudmart.plans.refresh import finished_warehouse
from fraudmart.schemas.star import DAILY_SUMMARY
from fraudmart.sources.shop import Source


def compute_rolling_fraud_rates(summary: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily and rolling fraud rates per fraud type.

    The window spans ``days`` calendar days, ending with the current day, and holds one row per day.
    Rates are computed from summed counts, never by averaging other rates.
    """
    daily = with_fraud_rate(
        summary.groupBy("fraud_type", "date_key").agg(*_count_aggs())
    )
    window = (
        Window.partitionBy("fraud_type")
        .orderBy(unix_date(date_from_key("date_key")))
        .rangeBetween(1 - days, 0)
    )
    total_col = f"n_{days}d"
    flagged_col = f"flagged_{days}d"
    rolling_counts = daily.withColumns(
        {total_col: F.sum("n").over(window), flagged_col: F.sum("flagged").over(window)}
    )
    return rolling_counts.withColumn(
        f"fraud_rate_{days}d", rate(flagged_col, total_col)
    )


def rank_cities_by_fraud_rate(summary: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` cities per fraud type by overall fraud rate, regardless of volume. Break ties by name."""
    cities = summary.groupBy("fraud_type", "city").agg(
        *_count_aggs(), money_total("fraud_amount").alias("fraud_amount")
    )
    window = Window.partitionBy("fraud_type").orderBy(desc("fraud_rate"), "city")
    ranked = with_fraud_rate(cities).withColumn("city_rank", row_number().over(window))
    return ranked.filter(col("city_rank") <= top_n).select(
        "fraud_type", "city_rank", "city", "n", "flagged", "fraud_amount", "fraud_rate"
    )


def fraud_trend(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return daily and rolling seven-day fraud rates per fraud type."""
    return compute_rolling_fraud_rates(_read_daily_summary(spark, source, target))


def top_fraud_cities(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return the five cities with the highest fraud rate per fraud type."""
    return rank_cities_by_fraud_rate(_read_daily_summary(spark, source, target))


def _read_daily_summary(
    spark: SparkSession, source: Source, target: str | None
) -> DataFrame:
    if target is None:
        return daily_fraud_summary(spark, source)
    return finished_warehouse(spark, source, target).read(DAILY_SUMMARY)


def _count_aggs() -> list[Column]:
    return [
        F.sum("total_transactions").alias("n"),
        F.sum("flagged_transactions").alias("flagged"),
    ]
