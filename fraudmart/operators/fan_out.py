"""Fan-out joins, salted according to each key's *output* row count.

Adaptive query execution (AQE) splits partitions by input size. It cannot detect that 2,000 items, 50 payments and
50 shipments for one order produce five million rows. Here each such key gets a salt grid with one axis per table.
Each row is hashed to a bucket on its table's axis and replicated along the other axes (Afrati and Ullman,
"Optimizing joins in a map-reduce environment"). Every combination of rows is joined in exactly one grid cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from fraudmart.functions.nulls import all_not_null
from fraudmart.operators.joins import lookup, union_all
from fraudmart.operators.skew import get_hot_key_min_rows, get_shuffle_partitions
from fraudmart.storage.scratch import materialize

# Approximate limit on a key's grid cells per task; enough for hash partitioning to balance the load.
_CELLS_PER_TASK = 16


def join_all(
    parents: DataFrame,
    children: Sequence[DataFrame],
    key: str,
    how: str = "left",
    counted: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Join each of ``children`` to ``parents`` on ``key`` with ``left`` or ``inner`` joins. Null keys never match.

    The first column of each table is hashed for salting, so it must vary within a key. Rows per key are counted in
    one key-only scan of the tables, or of ``counted``, cheaper DataFrames with the same keys. Without hot keys this
    is a chain of plain joins, which shuffles each table once.
    """
    tables = [parents, *children]
    grids = _compute_salt_grids(counted or tables, key)
    if grids.isEmpty():
        return reduce(lambda acc, child: acc.join(child, key, how), children, parents)

    grids = materialize(grids)
    joined = _replicate_to_cells(parents, grids, key, 0, len(tables))
    for axis, child in enumerate(children, start=1):
        salted = _replicate_to_cells(
            child.filter(all_not_null(key)), grids, key, axis, len(tables)
        )
        salted = salted.drop("_ways").withColumn("_matched", lit(True))
        # A child with multiple buckets has rows for the key, so unmatched rows are a salting artifact and are dropped.
        joined = (
            joined.join(salted, [key, "_cell"], how)
            .filter(f"_matched OR _ways[{axis}] = 1")
            .drop("_matched")
        )
    return joined.drop("_cell", "_ways")


def _compute_salt_grids(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Return each hot key with ``_ways``, the number of salt buckets for each table."""
    spark = tables[0].sparkSession
    axes = range(len(tables))
    keys = union_all(
        table.select(key, lit(axis).alias("axis")) for axis, table in enumerate(tables)
    )
    sizes = array(
        *(
            greatest(count_if(col("axis") == axis), lit(1)).cast("double")
            for axis in axes
        )
    )
    counts = (
        keys.filter(all_not_null(key) | (col("axis") == 0))
        .groupBy(key)
        .agg(sizes.alias("sizes"))
    )

    output_rows = _prefix_product(col("sizes"), len(tables))
    rows_per_cell = greatest(
        output_rows / (_CELLS_PER_TASK * get_shuffle_partitions(spark)),
        lit(get_hot_key_min_rows(spark) / 10),
    )
    # Find the largest bucket size for a cell with that many rows, given that the smallest tables may fit in one bucket.
    sorted_sizes = sort_array("sizes")
    bucket_size = greatest(
        *(
            (rows_per_cell / _prefix_product(sorted_sizes, num_unsplit))
            ** (1 / (len(tables) - num_unsplit))
            for num_unsplit in axes
        )
    )
    bucket_counts = transform(
        "sizes", lambda size: ceil(size / greatest(bucket_size, lit(1)))
    )
    return counts.filter(output_rows >= get_hot_key_min_rows(spark)).select(
        key, bucket_counts.alias("_ways")
    )


def _replicate_to_cells(
    df: DataFrame, grids: DataFrame, key: str, axis: int, num_axes: int
) -> DataFrame:
    """Replicate each row to every ``_cell`` of its salt bucket. Cell IDs are mixed-radix, with bases ``_ways``."""
    bucket_counts = col("_ways")
    replica_index = col("_others")
    with_grid = lookup(df, grids, key).withColumn(
        "_ways", coalesce(bucket_counts, lit([1] * num_axes))
    )
    num_replicas = (
        _prefix_product(bucket_counts, num_axes) / bucket_counts[axis]
    ).cast("long")
    replicated = with_grid.withColumn(
        "_others", explode(sequence(lit(0), num_replicas - 1))
    )

    stride = _prefix_product(bucket_counts, axis)
    salt = pmod(xxhash64(df.columns[0]), bucket_counts[axis])
    cell_id = (
        replica_index % stride
        + salt * stride
        + (replica_index - replica_index % stride) * bucket_counts[axis]
    )
    # An explicit partition count stops AQE from coalescing the small inputs back into one task.
    return (
        replicated.withColumn("_cell", cell_id)
        .drop("_others")
        .repartition(get_shuffle_partitions(df.sparkSession), key, "_cell")
    )


def _prefix_product(values: Column, length: int) -> Column:
    return math.prod((values[index] for index in range(length)), start=lit(1))
