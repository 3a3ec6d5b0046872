"""Daily fraud statistics by city and type, updated incrementally from the order, review and refund streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from fraudmart.functions.dates import date_key
from fraudmart.functions.measures import FRAUD_STATS_SCHEMA
from fraudmart.functions.nulls import all_not_null
from fraudmart.functions.signals import city_or_unknown
from fraudmart.operators.grouping import fraud_stats
from fraudmart.operators.joins import lookup, union_all
from fraudmart.operators.upserts import KeyedTable
from fraudmart.plans.summary import (
    ALL_CITIES,
    FAKE_REVIEW,
    REFUND_ABUSE,
    TRANSACTION_FRAUD,
)
from fraudmart.storage.folder import TableFolder
from fraudmart.streaming.writer import build_checkpointed_writer

_TABLE = "live_fraud_summary"
_SUMMARY_KEY = ("date_key", "city", "fraud_type")


def start_fraud_summary(
    orders: DataFrame,
    reviews: DataFrame,
    refunds: DataFrame,
    customers: DataFrame,
    target: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count each order, review and refund with a non-null timestamp once, by event date. ``customers`` is static.

    Spark keeps the running totals in state and emits those updated by each batch, which are then upserted.
    """
    refunds_with_city = lookup(
        refunds, customers.select("customer_id", "city"), "customer_id"
    )
    events = union_all(
        [
            _to_fraud_events(
                orders,
                TRANSACTION_FRAUD,
                "order_date",
                city_or_unknown("shipping_city"),
                col("net_amount"),
            ),
            _to_fraud_events(
                reviews, FAKE_REVIEW, "reviewed_at", lit(ALL_CITIES), lit(0)
            ),
            _to_fraud_events(
                refunds_with_city,
                REFUND_ABUSE,
                "processed_at",
                city_or_unknown("city"),
                col("refund_amount"),
            ),
        ]
    )
    table = _table(orders.sparkSession, target)
    writer = build_checkpointed_writer(
        fraud_stats(events, _SUMMARY_KEY, "value"), target, _TABLE, interval
    )
    return (
        writer.outputMode("update")
        .foreachBatch(lambda batch_df, _: table.upsert(batch_df))
        .start()
    )


def read_fraud_summary(spark: SparkSession, target: str) -> DataFrame:
    """Read the fraud statistics per ``date_key``, ``city`` and ``fraud_type``."""
    return _table(spark, target).read()


def _to_fraud_events(
    df: DataFrame, fraud_type: str, timestamp_column: str, city: Column, value: Column
) -> DataFrame:
    return df.filter(all_not_null(timestamp_column)).select(
        date_key(timestamp_column).alias("date_key"),
        city.alias("city"),
        lit(fraud_type).alias("fraud_type"),
        value.alias("value"),
        "is_flagged",
    )


def _table(spark: SparkSession, target: str) -> KeyedTable:
    schema = f"date_key int, city string, fraud_type string, {FRAUD_STATS_SCHEMA}"
    return KeyedTable(
        TableFolder(spark, target),
        _TABLE,
        schema,
        _SUMMARY_KEY,
        partition="date_key DIV 100",
    )
