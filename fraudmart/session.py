"""Build a tuned Spark session and run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings affect only performance, not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lookup joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A refresh compiles several hundred small stages; the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("fraudmart").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs can use cores that large jobs leave idle.

    All actions finish before any exception is raised, so a retry never races with an in-flight write.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
