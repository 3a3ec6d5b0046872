"""Detect data skew by finding frequent values and hot keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from fraudmart.functions.nulls import all_not_null

# Session config keys. A key is hot, and is split across tasks, if it has at least this many rows and this share
# of its table. The default share is half of what a task gets when rows are evenly distributed.
HOT_KEY_ROWS = "spark.fraudmart.hotKey.minRows"
HOT_KEY_SHARE = "spark.fraudmart.hotKey.minShare"

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_min_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def find_frequent_values(df: DataFrame, column: Column, min_share: float) -> DataFrame:
    """Return ``item``, estimated ``count`` and exact ``total`` for values with at least ``min_share`` of the total.

    Runs in one pass and ignores nulls. A frequent-items sketch with m counters has an error below 3.5 / m of the
    total. It is sized to keep the error below a tenth of ``min_share``, and the threshold is lowered by the same
    amount, so there are no false negatives.
    """
    sketch = expr(
        f"approx_top_k(value, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)})"
    )
    values = df.select(column.alias("value")).filter(all_not_null("value"))
    counts = values.agg(sketch.alias("top"), count("*").alias("total")).selectExpr(
        "inline(top)", "total"
    )
    return counts.filter(col("count") >= col("total") * (0.9 * min_share))


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Return the values of ``key`` that are too frequent for one task: at most about twice as many as there are tasks.

    Frequencies are estimated from a sample, which affects only how work is partitioned, never its result.
    """
    spark, row_count = df.sparkSession, df.count()
    min_share = float(
        spark.conf.get(HOT_KEY_SHARE, None) or 0.5 / get_shuffle_partitions(spark)
    )
    threshold = max(get_hot_key_min_rows(spark), min_share * row_count)
    if row_count < threshold:
        return []
    fraction = min(_SAMPLES_PER_HOT_KEY / threshold, 1.0)
    counts = df.sample(fraction, seed=0).groupBy(key).count()
    return [
        value
        for value, _ in counts.filter(col("count") >= fraction * threshold).collect()
    ]
