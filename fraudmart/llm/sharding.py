"""Shards along a Hilbert curve, so that a filter on any of several columns can skip most files. Built-ins only.

Each column is cut into cells that hold equally many rows. The curve visits the grid of all cells without jumps,
so a run of it covers a compact box, and the runs of equal length are the shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    call_function,
    coalesce,
    col,
    count,
    expr,
    floor,
    grouping,
    lit,
    transform,
    when,
)

from fraudmart.llm.rows import unpack_row, pack_row
from fraudmart.operators.joins import lookup
from fraudmart.operators.ordering import (
    Running,
    with_global_row_number,
    with_sliced_running_aggregates,
)
from fraudmart.storage.scratch import Scratch


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    bits: int = 8,
    ties: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and the gapless ``slot`` in it. Row counts of shards are at most one apart.

    ``dimensions`` may have any ordered type and get ``2 ** bits`` cells each; null is their lowest value. Rows of
    one cell follow the order of ``ties``, and a crowded cell simply spans several tasks and shards. Every row gets
    a slot, also a repeated one. With fewer rows than shards, some shards stay empty, and with none, all. Texts of any
    length and all other columns pass through, unless they have the name of an added one.
    """
    if shards < 1 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "there must be a shard, and the bits of all dimensions must add up to between 1 and 63"
        )
    values = [f"value_{axis}" for axis in range(len(dimensions))]
    cells = [f"cell_{axis}" for axis in range(len(dimensions))]
    rows = docs.select(
        pack_row(), *(col(name).alias(value) for name, value in zip(dimensions, values))
    )
    total = max(docs.count(), 1)

    with Scratch() as scratch:
        grid = _build_equal_depth_bins(rows, values, total, bits, scratch)
        for axis, (value, cell) in enumerate(zip(values, cells)):
            rows = lookup(
                rows,
                grid.filter(col("axis") == axis).select(value, col("cell").alias(cell)),
                value,
            )
        on_curve = rows.select("row", hilbert_index(cells, bits).alias("curve_index"))
        ordered = with_global_row_number(
            on_curve, ["curve_index", *(col("row")[name] for name in ties)], "place"
        )

    shard = f"((place - 1) * {shards} DIV {total})"
    slot = f"place - 1 - ({shard} * {total} + {shards - 1}) DIV {shards}"
    return unpack_row(
        ordered,
        curve_index=col("curve_index"),
        shard=expr(shard).cast("int"),
        slot=expr(slot),
    )


def write_shards(sharded: DataFrame, folder: str, shards: int) -> None:
    """Write each shard as one Parquet file in slot order, under ``shard=<number>`` in the new ``folder``."""
    in_order = sharded.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(folder)


def compute_shard_stats(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per ``shard``, its ``rows`` and the ``min_`` and ``max_`` of each dimension, by which readers skip it."""
    ends = [
        end(name).alias(f"{end.__name__}_{name}")
        for name in dimensions
        for end in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *ends)


def hilbert_index(cells: Sequence[str], bits: int) -> Column:
    """The place on the Hilbert curve of the point whose coordinates are in the columns ``cells``.

    This is Skilling's method ("Programming the Hilbert curve"): undo the curve's reflections and exchanges of axes
    from the highest bit down, then read the interleaved bits as a Gray code.
    """
    places = (
        f"struct({bit} AS bit, {axis} AS axis)"
        for bit in reversed(range(bits))
        for axis in range(len(cells))
    )
    steps = array(*map(expr, places))

    def undo(point: Column, step: Column) -> Column:
        lower = call_function("shiftleft", lit(1).cast("long"), step["bit"]) - 1
        is_reflected = bit_get(point[step["axis"]], step["bit"]) == 1
        differing = point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(lower)

        def change(axis: Column) -> Column:
            exchange = when((axis == 0) | (axis == step["axis"]), differing).otherwise(
                0
            )
            return when(is_reflected, when(axis == 0, lower).otherwise(0)).otherwise(
                exchange
            )

        return transform(point, lambda cell, axis: cell.bitwiseXOR(change(axis)))

    def read(point: Column) -> Column:
        def extend(index: Column, step: Column) -> Column:
            return 2 * index + (index % 2).bitwiseXOR(
                bit_get(point[step["axis"]], step["bit"])
            )

        return aggregate(steps, lit(0).cast("long"), extend)

    return aggregate(steps, array(*cells).cast("array<long>"), undo, read)


def _build_equal_depth_bins(
    rows: DataFrame, values: Sequence[str], total: int, bits: int, scratch: Scratch
) -> DataFrame:
    """The ``cell`` of every distinct value of every ``axis``, by the exact share of rows below its middle."""
    axis = coalesce(
        *(when(grouping(value) == 0, number) for number, value in enumerate(values))
    )
    counted = rows.groupingSets([[value] for value in values], *values).agg(
        axis.alias("axis"), count("*").alias("n")
    )
    running = with_sliced_running_aggregates(
        scratch.store(counted), ["axis"], values, {"so_far": Running.sum("n")}
    )
    cell = floor((col("so_far") - col("n") / 2) / total * (1 << bits))
    return scratch.store(running.select("axis", *values, cell.alias("cell")))
