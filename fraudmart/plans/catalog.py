"""Register the source and warehouse tables in the Spark catalog for SQL users and dashboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudmart.operators.grouping import count_table_rows
from fraudmart.plans.warehouse import Warehouse
from fraudmart.schemas import Table
from fraudmart.schemas.shop import SHOP_TABLES
from fraudmart.schemas.star import STAR_TABLES
from fraudmart.session import run_concurrently
from fraudmart.sources.shop import get_table_path
from fraudmart.storage.files import StoragePath


def register_tables(source: str, warehouse: Warehouse, namespace: str) -> None:
    """Drop and recreate the twelve source and ten warehouse tables in the database ``namespace``.

    All are external tables, so nothing is copied and dropping them removes no files. The warehouse tables are
    empty until a refresh writes to the same folder; register them again after each refresh.
    """
    spark = warehouse.spark
    db_uri = warehouse.tables.file("catalog").uri()
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :home",
        {"name": namespace, "home": db_uri},
    )

    def register_source_table(table: Table) -> None:
        location = StoragePath(spark, get_table_path(source, table.name))
        if not location.exists():
            raise FileNotFoundError(location.uri())
        _recreate_table(spark, namespace, table, location)

    def register_warehouse_table(table: Table) -> None:
        location = warehouse.tables.file(table.name)
        location.make_folder()
        _recreate_table(
            spark,
            namespace,
            table,
            location,
            by_day=bool(warehouse.partition_column(table)),
        )

    run_concurrently(
        spark, (partial(register_source_table, table) for table in SHOP_TABLES.values())
    )
    run_concurrently(
        spark,
        (partial(register_warehouse_table, table) for table in STAR_TABLES.values()),
    )


def describe_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the layer, column count, row count and comment of each of the 22 catalog tables."""
    layers = {
        **dict.fromkeys(SHOP_TABLES, "source"),
        **dict.fromkeys(STAR_TABLES, "warehouse"),
    }
    tables = {name: spark.table(f"{namespace}.{name}") for name in layers}
    comments = [
        spark.catalog.getTable(f"{namespace}.{name}").description for name in layers
    ]
    summary = count_table_rows(
        tables,
        layer=list(layers.values()),
        column_count=[len(df.columns) for df in tables.values()],
        table_comment=comments,
    )
    return summary.select(
        "layer", "table_name", "column_count", "row_count", "table_comment"
    )


def create_catalog_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str = "fraudmart",
) -> DataFrame:
    """Register the ``source`` and ``target`` tables, replacing existing catalog entries, and return a summary."""
    register_tables(source, Warehouse(spark, target), namespace)
    return describe_tables(spark, namespace)


def _recreate_table(
    spark: SparkSession,
    namespace: str,
    table: Table,
    location: StoragePath,
    by_day: bool = False,
) -> None:
    qualified_name = f"{namespace}.{table.name}"
    partition_clause = "PARTITIONED BY (date_key)" if by_day else ""
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(
        f"CREATE TABLE {qualified_name} ({table.ddl}) USING parquet {partition_clause} COMMENT :comment LOCATION :location",
        {"comment": table.comment, "location": location.uri()},
    )
    if by_day:
        spark.catalog.recoverPartitions(qualified_name)
