"""A folder of named Parquet tables, used for staging, the warehouse and job outputs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, collect_set, count
from pyspark.sql.types import StructType

from fraudmart.storage.files import StoragePath
from fraudmart.storage.scratch import new_scratch_path

# Spark names each file after the task that wrote it: part-00017-<job id>.parquet.
_FILE_NUMBER_EXPR = "CAST(substring_index(substring_index(_metadata.file_name, '-', 2), '-', -1) AS INT)"

# Parquet dictionary encoding costs a lookup per value written. Rely on Zstandard to compress repeated values instead.
_PLAIN_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class TableFolder:
    """Tables stored as ``<root>/<name>``. Nothing else under ``root`` is modified."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, plain: bool = False
    ):
        """If ``root`` is omitted, tables are written to a new folder in the cluster's shared scratch storage.

        ``plain`` disables dictionary encoding for faster overwrites, here and in subfolders. Use it for
        intermediate tables that only feed the next step and are never filtered by value.
        """
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "tables")
        self._plain = plain
        self._replaced: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def subfolder(self, name: str, plain: bool = False) -> TableFolder:
        return TableFolder(self.spark, self.path(name), plain or self._plain)

    def file(self, name: str) -> StoragePath:
        return StoragePath(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table; raises if it is missing. Reuses the file listing of a table this instance just replaced."""
        if name in self._replaced:
            return self._replaced[name]
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path(name)
        )

    def read_or_create(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an incrementally loaded table, creating an empty one on first use."""
        self.file(name).make_folder()
        return self.read(name, schema)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite an entire table and return the written data."""
        if not partition_by:
            return self._replace(name, df.write, df.schema)
        # Rebalancing avoids small files while still splitting partitions that are too large for one task.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        return self._replace(
            name, writer.option("partitionOverwriteMode", "static"), df.schema
        )

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        self._replaced.pop(name, None)
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        output_df.write.parquet(
            self.path(name), mode="append", partitionBy=partition_by
        )

    def replace_sorted(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with the sorted ``df``, writing one file per range partition to preserve the order."""
        return self._replace(name, df.write.option("maxRecordsPerFile", 0), df.schema)

    def partitions(self, name: str, column: str) -> set[int]:
        """Return the existing partition values of a table partitioned by the integer ``column``."""
        entries = (entry.partition("=") for entry in self.file(name).children())
        return {int(value) for key, _, value in entries if key == column}

    def read_partitions(
        self, name: str, schema: str, column: str, values: Collection[int]
    ) -> DataFrame:
        """Read the given partitions, which must exist, without listing the files of other partitions."""
        parsed_schema = StructType.fromDDL(schema)
        reader = (
            self.spark.read.option("basePath", self.path(name))
            if values
            else self.spark.read
        )
        df = reader.schema(parsed_schema).parquet(
            *(f"{self.path(name)}/{column}={value}" for value in values)
        )
        return df.select(*parsed_schema.names)

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Collection[int]
    ) -> None:
        """Overwrite only the partitions in ``values`` with ``df``, truncating those that have no rows in ``df``."""
        stale_partitions = self.partitions(name, column).intersection(values)
        if stale_partitions:
            stale_partitions -= set(df.agg(collect_set(column)).first()[0])
        writer = df.hint("rebalance", column).write.partitionBy(column)
        self._overwrite(name, writer.option("partitionOverwriteMode", "dynamic"))
        for value in stale_partitions:
            df.drop(column).limit(0).write.parquet(
                f"{self.path(name)}/{column}={value}", mode="overwrite"
            )

    def read_numbered(self, name: str, row_number_col: str) -> DataFrame:
        """Read a table written by ``replace_sorted``, adding a 1-based row number as the first column.

        The row number is the row's index within its file plus the row count of all preceding files. This needs
        only one count per file, whereas ``row_number`` would shuffle the whole table into a single partition,
        and it is deterministic across task retries.
        """
        df = self.read(name)
        if len(df.inputFiles()) <= 1:
            return df.selectExpr(f"_metadata.row_index + 1 AS {row_number_col}", "*")
        indexed_df = df.selectExpr(
            "*", f"{_FILE_NUMBER_EXPR} AS _file", "_metadata.row_index AS _index"
        )
        row_counts = indexed_df.groupBy("_file").agg(count("*").alias("size"))
        # Small enough to broadcast: one row per file, and the table has one file per shuffle partition.
        offsets = broadcast(
            row_counts.selectExpr(
                "_file", "sum(size) OVER (ORDER BY _file) - size AS _earlier"
            )
        )
        numbered_df = indexed_df.join(offsets, "_file").selectExpr(
            f"_earlier + _index + 1 AS {row_number_col}", "*"
        )
        return numbered_df.drop("_file", "_index", "_earlier")

    def _replace(
        self, name: str, writer: DataFrameWriter, schema: StructType
    ) -> DataFrame:
        self._overwrite(name, writer)
        self._replaced[name] = self.read(name, schema)
        return self._replaced[name]

    def _overwrite(self, name: str, writer: DataFrameWriter) -> None:
        # Require an identifier so the path cannot resolve to the root itself or to a location outside it.
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        self._replaced.pop(name, None)
        writer.options(**(_PLAIN_ENCODING_OPTIONS if self._plain else {})).parquet(
            self.path(name), mode="overwrite"
        )
