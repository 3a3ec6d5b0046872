"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from fraudmart.storage.files import TemporaryFolder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{_shared_folder(spark).rstrip('/')}/fraudmart/{prefix}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate results that is deleted when the application exits."""
    return TemporaryFolder(spark, new_scratch_path(spark, "intermediate")).path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back. The files are kept until the application exits.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the Parquet copy supports column
    pruning and gives the optimizer accurate size statistics, so Spark broadcasts it only if it really is small.
    """
    return _write_and_read_back(df, create_temporary_folder(df.sparkSession))


class Scratch:
    """Materialized tables scoped to a ``with`` block. DataFrames used after the block must not depend on them."""

    def __init__(self) -> None:
        self._folders: dict[str, TemporaryFolder] = {}
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._folders:
            self._folders.popitem()[1].remove()

    def folder(self, spark: SparkSession) -> str:
        folder = TemporaryFolder(spark, new_scratch_path(spark, "intermediate"))
        self._folders[folder.path] = folder
        return folder.path

    def store(self, df: DataFrame) -> DataFrame:
        path = self.folder(df.sparkSession)
        materialized_df = _write_and_read_back(df, path)
        self._paths[materialized_df] = path
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store`` without waiting for the block to exit."""
        for table in tables:
            self._folders.pop(self._paths.pop(table)).remove()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, mode="append", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_folder().name


@cache
def _get_local_scratch_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch folder for Spark local mode, as used in tests. It is deleted at exit."""
    return tempfile.TemporaryDirectory(prefix="fraudmart-", ignore_cleanup_errors=True)
