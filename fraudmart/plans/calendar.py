"""The date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    year,
)

from fraudmart.functions.dates import (
    HOLIDAYS,
    date_key,
    day_name,
    is_holiday,
    is_weekend,
    month_name,
)
from fraudmart.operators.joins import union_all
from fraudmart.sources.shop import Source, read_tables


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range that the warehouse accepts. Facts dated outside it are quarantined."""

    first_day: date = date(2025, 1, 1)
    last_day: date = date(2026, 12, 31)
    holidays: tuple[date, ...] = HOLIDAYS

    @property
    def first_key(self) -> int:
        return int(f"{self.first_day:%Y%m%d}")

    @property
    def last_key(self) -> int:
        return int(f"{self.last_day:%Y%m%d}")


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build the date dimension with one row per day of ``calendar``."""
    days = explode(sequence(lit(calendar.first_day), lit(calendar.last_day)))
    return _with_date_attributes(
        spark.range(1, numPartitions=1).select(days.alias("full_date")),
        calendar.holidays,
    )


def activity_calendar(
    spark: SparkSession, source: Source, holidays: tuple[date, ...] = HOLIDAYS
) -> DataFrame:
    """Build a date dimension over the source's date range, with daily order, review and refund counts.

    It shows which ``Calendar`` would accept every fact, and days with zero counts reveal gaps in an export.
    """
    orders, reviews, refunds = read_tables(
        spark, source, "shop_orders", "product_reviews", "refund_records"
    )
    count_columns = ("order_count", "review_count", "refund_count")
    events = union_all(
        [
            orders.selectExpr("to_date(order_date) AS full_date", "1 AS order_count"),
            reviews.selectExpr(
                "to_date(reviewed_at) AS full_date", "1 AS review_count"
            ),
            refunds.selectExpr(
                "to_date(processed_at) AS full_date", "1 AS refund_count"
            ),
        ]
    )
    daily_counts = events.groupBy("full_date").agg(
        *(count(name).alias(name) for name in count_columns)
    )
    date_spine = events.select(
        explode(sequence(F.min("full_date"), F.max("full_date"))).alias("full_date")
    )
    return _with_date_attributes(
        date_spine.join(daily_counts, "full_date", "left").fillna(0), holidays
    )


def _with_date_attributes(df: DataFrame, holidays: tuple[date, ...]) -> DataFrame:
    return df.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        (weekday("full_date") + 1).alias("day_of_week"),
        day_name("full_date").alias("day_name"),
        month("full_date").alias("month"),
        month_name("full_date").alias("month_name"),
        quarter("full_date").alias("quarter"),
        year("full_date").alias("year"),
        is_weekend("full_date").alias("is_weekend"),
        is_holiday("full_date", holidays).alias("is_holiday"),
        *df.drop("full_date").columns,
    )
