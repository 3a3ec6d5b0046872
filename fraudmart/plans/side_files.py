"""Stage the side files delivered with the database export: optional CSV files and text extracts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from fraudmart.functions.dates import date_key
from fraudmart.functions.parsing import parse_or_null
from fraudmart.operators.joins import union_all
from fraudmart.schemas.shop import SHOP_ORDERS
from fraudmart.session import run_concurrently
from fraudmart.sources.csv_files import (
    PROMO_FILE_FIELDS,
    CsvFile,
    header_column,
    read_declared,
)
from fraudmart.storage.files import StoragePath
from fraudmart.storage.folder import TableFolder

# Names of the optional side files, without the .csv extension.
SIDE_FILES = ("customer_complaints", "ip_device_log", "promo_codes")

_PROFILE_SCHEMA = "file_name string, column_name string, column_position int, row_count bigint, null_count bigint"


def get_side_file_paths(input_dir: str | None) -> dict[str, str]:
    return {name: f"{input_dir}/{name}.csv" for name in SIDE_FILES} if input_dir else {}


def stage_csv(
    staging: TableFolder, name: str, file: CsvFile, strict: bool = False
) -> DataFrame:
    """Stage well-formed records as a typed table, and write raw malformed records to ``quarantine/<name>``.

    With ``strict``, a malformed record fails the job before anything is staged.
    """
    if strict:
        file.checked()
    staging.subfolder("quarantine").replace(name, file.malformed())
    return staging.replace(name, file.typed())


def stage_side_files(
    staging: TableFolder, input_dir: str | None, strict: bool = False
) -> dict[str, DataFrame]:
    """Stage each side file in ``input_dir``, clearing previously staged rows for missing or headerless files."""
    spark = staging.spark
    paths = {
        name: path
        for name, path in get_side_file_paths(input_dir).items()
        if StoragePath(spark, path).exists()
    }
    parsed_files = run_concurrently(
        spark, (partial(CsvFile, spark, path) for path in paths.values())
    )
    files = {
        name: file.checked() if strict else file
        for name, file in zip(paths, parsed_files)
        if file.columns
    }

    for name, folder in product(
        set(SIDE_FILES) - set(files), (staging, staging.subfolder("quarantine"))
    ):
        if folder.file(name).exists():
            folder.replace(
                name, spark.sql("SELECT CAST(NULL AS STRING) AS record WHERE false")
            )
    staged_dfs = run_concurrently(
        spark, (partial(stage_csv, staging, name, file) for name, file in files.items())
    )
    return dict(zip(files, staged_dfs))


def ingest_side_files(
    spark: SparkSession, folder: str, staging: str | None = None, strict: bool = False
) -> DataFrame:
    """Stage the available side files, and return each column's position, row count and null count."""
    return _profile_tables(
        spark, stage_side_files(TableFolder(spark, staging), folder, strict)
    )


def read_promo_file(
    spark: SparkSession, path: str, staging: str | None = None
) -> DataFrame:
    """Stage the promotions file as a typed table. A blank cap or limit stays null, meaning unlimited."""
    return TableFolder(spark, staging).replace(
        "promo_rules", read_declared(spark, path, PROMO_FILE_FIELDS)
    )


def parse_order_text(raw_df: DataFrame) -> DataFrame:
    """Cast the string columns of an order extract, including ``order_id``, to their source schema types.

    Adds ``created_date_key`` after ``created_at``, and ``unreadable``, the number of null values after parsing.
    """
    columns = [name for name in raw_df.columns if name != "order_id"]
    parsed_df = raw_df.withColumns(
        {
            name: parse_or_null(raw_df[name], SHOP_ORDERS.field(name).type)
            for name in columns
        }
    )
    return parsed_df.select(
        col("order_id").cast("bigint"),
        "created_at",
        date_key("created_at").alias("created_date_key"),
        *(name for name in columns if name != "created_at"),
        sum(isnull(name).cast("int") for name in columns).alias("unreadable"),
    )


def _profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    if not tables:
        return spark.createDataFrame([], _PROFILE_SCHEMA)
    return union_all(_profile_columns(name, df) for name, df in tables.items())


def _profile_columns(file_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count_if(header_column(name).isNull()).alias("null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    profile_df = df.agg(array(*column_stats).alias("columns"))
    return profile_df.select(lit(file_name).alias("file_name"), inline("columns"))
