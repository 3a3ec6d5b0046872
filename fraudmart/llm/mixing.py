"""Mixing sources to target weights by repeating and thinning their documents. Built-in functions only.

``document_sizes`` → ``source_sizes`` → weights → ``repetition_rates`` → ``mix_sources``. Only a few sums per source
and task are shuffled, so a source that holds most of the corpus costs no more than any other. A null source is a
source of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fraudmart.llm.rows import pack_row
from fraudmart.operators.joins import lookup
from fraudmart.operators.ordering import with_global_row_number
from fraudmart.storage.scratch import materialize


def word_count(text: str = "text") -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_document_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and ``lot`` of every row: all that planning needs, from one pass over texts."""
    return materialize(
        docs.select("doc_id", "source", zeroifnull(size).alias("size"), _sampling_key())
    )


def compute_source_sizes(sized: DataFrame) -> DataFrame:
    """``source`` and ``source_size``, the sum over all its rows, repeated ones included."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Add a ``weight`` from the repeating ``cycle`` to the sources in the order of code points, null last."""
    numbered = with_global_row_number(sources, [asc_nulls_last("source")], "place")
    weights = lit([float(weight) for weight in cycle])
    return numbered.withColumn(
        "weight", weights[((col("place") - 1) % len(cycle)).cast("int")]
    ).drop("place")


def compute_sampling_rates(
    sources: DataFrame, budget: float = 1.0, max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """Add ``target``, ``rate`` and ``seed`` to ``sources``, which has ``source``, ``source_size`` and ``weight``.

    The sources share ``budget`` times their total size by weight. A target stops at ``max_repeats`` times its
    source's size, and the excess is shared again until none is above. A source without size or weight gets 0.
    """
    size = col("source_size")
    weight = coalesce("weight", lit(0)).cast("double")
    limit = size * max_repeats
    per_weight, stopped = 0.0, None
    while True:
        full = (limit <= weight * per_weight) & (weight > 0)
        total, taken, open_weight, now_stopped = sources.agg(
            F.sum(size),
            F.sum(when(full, limit)),
            F.sum(when(~full, weight)),
            count_if(full),
        ).first()
        if now_stopped == stopped or not open_weight:
            break
        per_weight = max(per_weight, (budget * total - (taken or 0)) / open_weight)
        stopped = now_stopped

    targets = sources.withColumn(
        "target", least(weight * per_weight, limit.cast("double"))
    )
    return targets.withColumns(
        {"rate": coalesce(try_divide("target", size), lit(0.0)), "seed": lit(seed)}
    )


def with_best_seeds(rates: DataFrame, sized: DataFrame, trials: int = 16) -> DataFrame:
    """``rates`` with, for each source, the one of ``trials`` consecutive seeds whose draws come closest to its target.

    A large source comes close with any seed. One of a few dozen documents can miss its target by half.
    """
    takes = (
        F.sum(col("size") * _copy_count(col("seed") + trial)) for trial in range(trials)
    )
    misses = array(*(F.abs(take - col("target")) for take in takes))
    tried = (
        lookup(sized, rates, "source", "inner")
        .groupBy(*rates.columns)
        .agg(misses.alias("misses"))
    )
    closest = expr("seed + array_position(misses, array_min(misses)) - 1")
    return materialize(tried.withColumn("seed", closest).drop("misses"))


def with_copy_counts(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rates`` and ``copies``: the whole part of the rate, and one more with the probability of the fraction.

    The draw is a hash of the source's ``seed`` and the row's ``lot``, which is its ``doc_id``, or a hash of its text
    where that is null. Reruns and retried tasks therefore agree, and so do repeated rows. A source that ``rates``
    does not list has no copies.
    """
    return lookup(rows, rates, "source").withColumn(
        "copies", zeroifnull(_copy_count(col("seed")))
    )


def mix_sources(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Each row of ``docs``, unchanged, as many times as ``with_copies`` says.

    Null, empty and very long texts are drawn like any other, and each of some repeated rows gets the same number of
    copies. All columns pass through, whatever their names, and an empty table stays empty.
    """
    counted = with_copy_counts(
        docs.select(pack_row(), "source", _sampling_key()), rates
    )
    return counted.selectExpr(
        "row", "explode(array_repeat(0, CAST(copies AS INT)))"
    ).select("row.*")


def _sampling_key() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("lot")


def _copy_count(seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64("lot", seed.cast("long")), 11) / float(
        1 << 53
    )
    return floor("rate") + (uniform < col("rate") - floor("rate")).cast("long")
