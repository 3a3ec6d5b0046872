"""Aggregation helpers. All use partial aggregation before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    grouping_id,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from fraudmart.functions.measures import combined_fraud_totals, fraud_totals, rate
from fraudmart.operators.joins import union_all


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. ``order_by`` sorts ascending with nulls first and must break all ties."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, using the same ordering as ``first_row_per_key``."""
    return _select_row_per_key(df, keys, order_by, max_by)


def fraud_stats(
    df: DataFrame, keys: Sequence[Column | str], amount_column: str = "net_amount"
) -> DataFrame:
    """Compute ``n``, ``flagged``, ``amount``, ``fraud_amount`` and ``fraud_rate`` per group."""
    return with_fraud_rate(df.groupBy(*keys).agg(*fraud_totals(amount_column)))


def fraud_rollup(totals: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Roll up fraud statistics; ``group_level`` counts the leading ``levels`` that a row is grouped by.

    ``totals`` holds ``fraud_totals`` at the finest grain, so raw rows are never replicated per level.
    """
    subtotals = totals.rollup(*levels).agg(
        *combined_fraud_totals(), group_level(levels)
    )
    return with_fraud_rate(subtotals.select("group_level", *subtotals.columns[:-1]))


def group_level(levels: Sequence[str]) -> Column:
    """Return the number of ``levels`` that a rollup row is grouped by; 0 for the grand total."""
    return (len(levels) - bit_count(grouping_id())).alias("group_level")


def with_fraud_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("fraud_rate", rate("flagged", "n"))


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date, as literals for scan pruning."""
    return [value for (value,) in df.select(column).distinct().collect()]


def count_table_rows(
    tables: Mapping[str, DataFrame], **attributes: Sequence
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table, including empty ones, in a single job.

    Each entry in ``attributes`` becomes an extra column and lists one value per table.
    """
    tagged = union_all(
        df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(tables.values())
    )
    counts = ", ".join(f"count_if(tag = {tag})" for tag in range(len(tables)))
    metadata_columns = {
        name: lit(list(values))
        for name, values in {"table_name": tables, **attributes}.items()
    }
    arrays = tagged.selectExpr(f"array({counts}) AS row_count").withColumns(
        metadata_columns
    )
    return arrays.select(inline(arrays_zip("table_name", "row_count", *attributes)))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(agg_func(struct(*value_columns), struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )
