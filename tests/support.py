"""Helpers for comparing Spark results with reference SQL and expected rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from fraudmart.schemas.shop import EXPORTED_TABLES

# Exercise large-scale code paths on small inputs: no broadcast joins, multi-file tables and hot-key handling.
# The session time zone observes daylight saving time, which must not affect results either.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.fraudmart.hotKey.minRows": "15",
    "spark.fraudmart.hotKey.minShare": "0.001",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EXPORTED_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')"
            )
        return connection.sql(query).to_arrow_table()


def fetch_sorted_sql_rows(source_dir: str, query: str) -> list[tuple]:
    return _to_sorted_rows(run_sql(source_dir, query))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the query result, with a small relative tolerance for floats."""
    actual = df.toArrow()
    expected = run_sql(source_dir, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _to_sorted_rows(expected)
    ]
    assert _to_sorted_rows(actual) == expected_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }
    assert mtimes
    return mtimes


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))
