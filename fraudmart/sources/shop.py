"""Read the shop's tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fraudmart.operators.validation import apply_defaults
from fraudmart.schemas.shop import EXPORTED_TABLES

# A folder containing ``<table>.parquet`` for each table, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]


def get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a shop table with its declared schema. Raises if the table is missing.

    A DataFrame source may omit optional columns; they are filled with the defaults of the shop's database.
    """
    table = EXPORTED_TABLES[name]
    if isinstance(source, Mapping):
        return apply_defaults(source[name], table.fields)
    return spark.read.schema(table.ddl).parquet(get_table_path(source, name))


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, name) for name in names]


def with_table_overrides(
    spark: SparkSession, source: Source, **overrides: DataFrame
) -> Source:
    """Return ``source`` with the given tables overridden. Other tables are still read lazily, on access."""

    class SourceOverlay(dict):
        def __missing__(self, name: str) -> DataFrame:
            return read_table(spark, source, name)

    return SourceOverlay(overrides)


def read_stream(
    spark: SparkSession,
    landing_path: str,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_path``, using the schema of table ``name``."""
    reader = spark.readStream.schema(EXPORTED_TABLES[name].ddl).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)
