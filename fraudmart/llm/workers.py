"""Run this package's NumPy code on Spark's Python workers in size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import fraudmart
from fraudmart.storage.files import StoragePath
from fraudmart.storage.scratch import create_temporary_folder

# Large enough to amortize NumPy's per-call overhead, small enough for temporary arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 20

# Several copies of a batch are in memory during transfer to a worker, and Spark's default allows 64 MB batches.
_ARROW_BATCH_BYTES_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(4 * CHUNK_BYTES),
)

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, once per application.

    Also sets the Arrow batch size limit, unless the session already configures one.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_CONF[0], spark.conf.get(*_ARROW_BATCH_BYTES_CONF))
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(fraudmart.__file__).parent
    # If the library was imported from an archive, it was already shipped with the job.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        archive_path = StoragePath(
            spark, f"{create_temporary_folder(spark)}/fraudmart-workers.zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri())
    _initialized_contexts.add(spark.sparkContext)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``limit`` bytes of ``column``, not counting each chunk's last row."""
    for batch in batches:
        for start, end in chunk_ranges(batch[column], limit):
            yield batch.slice(start, end - start)


def chunk_ranges(
    values: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(values)])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Replace a string or binary ``column`` with the columns ``func`` derives from it, as declared in ``schema``."""
    passthrough_schema = df.drop(column).schema

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, column):
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_schema.names}
                | func(chunk[column])
            )

    passthrough_ddl = [
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in passthrough_schema
    ]
    return map_batches(df, transform_batches, ", ".join([*passthrough_ddl, schema]))
