"""Consistency audit of a loaded warehouse, without reading the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fraudmart.plans.warehouse import Warehouse
from fraudmart.schemas.star import DAILY_SUMMARY

# Maps each compared metric to its column in the summary.
_SUMMARY_METRIC_COLUMNS = {
    "rows": "total_transactions",
    "flagged": "flagged_transactions",
    "amount": "total_amount",
    "fraud_amount": "fraud_amount",
}


def audit_stored_warehouse(spark: SparkSession, target: str) -> DataFrame:
    """Return the (day, city, fraud type) groups where the ``stored_`` summary differs from the ``actual_`` facts.

    If a group is missing from one side, that side's metrics are null. Also recomputes and overwrites the quality
    report, without modifying any of the ten tables. Raises if a table is missing.
    """
    warehouse = Warehouse(spark, target)
    join_key = DAILY_SUMMARY.natural_key
    warehouse.write_report()
    summaries = {"stored": warehouse.read(DAILY_SUMMARY), "actual": warehouse.summary()}
    stored, actual = (
        rows.select(*join_key, struct(*_SUMMARY_METRIC_COLUMNS.values()).alias(side))
        for side, rows in summaries.items()
    )
    metric_columns = (
        col(side)[column].alias(f"{side}_{metric}")
        for metric, column in _SUMMARY_METRIC_COLUMNS.items()
        for side in summaries
    )
    return (
        stored.join(actual, join_key, "full")
        .filter("NOT (stored <=> actual)")
        .select(*join_key, *metric_columns)
    )
