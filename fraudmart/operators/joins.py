"""Joins that stay balanced under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` with few rows per key, using null-safe equality.

    Spark broadcasts ``table`` if it is small enough, and otherwise splits the skewed partitions of ``rows``.
    Skew join optimization needs a dedicated shuffle on both sides, which a plain equi-join loses when an
    aggregation on the same key precedes or follows it. A null-safe join is partitioned by derived expressions,
    so it never shares a shuffle with such an aggregation.

    Prefer a plain join when there is no such aggregation and nulls need not match: it can reuse an existing
    partitioning, and it lets Spark filter null keys in the scan.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_wanted_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
