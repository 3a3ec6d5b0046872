"""Row numbers and running aggregates that never move a whole table or hot key into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    spark_partition_id,
    struct,
    xxhash64,
)

from fraudmart.functions.nulls import all_not_null
from fraudmart.operators.joins import lookup, union_all
from fraudmart.operators.skew import find_hot_keys
from fraudmart.storage.folder import TableFolder
from fraudmart.storage.scratch import Scratch, materialize, create_temporary_folder


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Prepend ``output_column`` with consecutive row numbers from 1 to N, ordered by ``order_by``.

    The sorted rows are stored for the lifetime of ``scratch`` if given, and otherwise until the application ends.
    """
    spark = df.sparkSession
    folder = TableFolder(
        spark, scratch.folder(spark) if scratch else create_temporary_folder(spark)
    )
    folder.replace_sorted("rows", df.orderBy(*order_by))
    return folder.read_numbered("rows", output_column)


@dataclass(frozen=True)
class Running:
    """An aggregate of ``column`` whose partial results over two row ranges can be merged."""

    column: str
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> Running:
        """Return a copy that excludes the current row; its value is null for the first row of a key."""
        return replace(self, last_row=-1)

    @classmethod
    def sum(cls, column: str) -> Running:
        return cls(
            column, F.sum, lambda left, right: coalesce(left + right, left, right)
        )

    @classmethod
    def max(cls, column: str) -> Running:
        return cls(column, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """Add running ``aggregates`` per key, ordered by ``order_by``, from the first row through the current row.

    Regular keys use a plain window. Hot keys are range-partitioned into slices that run in parallel, and each
    slice's results are then merged with the totals of the preceding slices. ``df`` is read more than once, so
    materialize it first if it is expensive.
    """
    key_hash = xxhash64(*keys)
    hot_key_hashes = find_hot_keys(df, key_hash)
    if not hot_key_hashes:
        return _with_window_aggregates(df, keys, order_by, aggregates)
    is_hot = key_hash.isin(hot_key_hashes)
    non_skewed = _with_window_aggregates(df.filter(~is_hot), keys, order_by, aggregates)
    return non_skewed.unionByName(
        with_sliced_running_aggregates(df.filter(is_hot), keys, order_by, aggregates)
    )


def with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """Like ``with_running_aggregates``, but for input with only a few keys, all of which are treated as hot."""
    # Range bounds are sampled, so materialize the slices to give both passes the same partitioning.
    slices = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]

    slice_totals = slices.groupBy(*slice_keys).agg(
        *(spec.aggregate(spec.column).alias(name) for name, spec in aggregates.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_struct = struct(
        *(
            spec.aggregate(name).over(preceding_window).alias(name)
            for name, spec in aggregates.items()
        )
    )
    # Safe to broadcast: groups start only at slice or key boundaries, so there are fewer than slices + hot keys.
    prefix_totals = broadcast(
        slice_totals.select(*slice_keys, prefix_struct.alias("_carried"))
    )

    partials = _with_window_aggregates(slices, slice_keys, order_by, aggregates)
    merged_columns = {
        name: spec.merge(col("_carried")[name], col(name)).cast(
            partials.schema[name].dataType
        )
        for name, spec in aggregates.items()
    }
    return (
        lookup(partials, prefix_totals, slice_keys)
        .withColumns(merged_columns)
        .drop("_slice", "_carried")
    )


def join_as_of(
    df: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Inner-join each row to the latest event with the same key at or before the row's timestamp.

    The first column of each side must be its ID; timestamp ties go to the highest event ID. Both sides are
    unioned into one timeline per key, which avoids a Cartesian product for keys with many rows and many events.
    """
    df = df.filter(all_not_null(key, row_time))
    matching_events = lookup(
        events.filter(all_not_null(event_time)),
        df.select(key).distinct(),
        key,
        "left_semi",
    )
    event_columns = events.drop(key).columns
    timeline = union_all(
        [
            df.selectExpr(key, f"{row_time} AS moment", "struct(*) AS row"),
            matching_events.selectExpr(
                key,
                f"{event_time} AS moment",
                f"struct({', '.join(event_columns)}) AS details",
            ),
        ]
    ).selectExpr(
        key, "moment", "row", "IF(row IS NULL, struct(moment, details), NULL) AS event"
    )
    # Events have a null `row` and nulls sort first, so they precede rows with the same timestamp.
    latest = with_running_aggregates(
        materialize(timeline),
        [key],
        ["moment", "row", "event"],
        {"latest": Running.max("event")},
    )
    return latest.filter("row IS NOT NULL AND latest IS NOT NULL").select(
        "row.*", "latest.details.*"
    )


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    base_window = Window.partitionBy(*keys).orderBy(*order_by)
    windows = {
        name: base_window.rowsBetween(Window.unboundedPreceding, spec.last_row)
        for name, spec in aggregates.items()
    }
    return df.withColumns(
        {
            name: spec.aggregate(spec.column).over(windows[name])
            for name, spec in aggregates.items()
        }
    )
