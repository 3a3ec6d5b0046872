"""Exact token counts and add-one smoothed unigram scores, the baseline for the approximate language model."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
)

from fraudmart.llm.arrays import lengths_to_bounds, segment_sums, to_lists
from fraudmart.llm.ngrams import tallies, hash_tokens
from fraudmart.llm.rows import DOCUMENT_KEY, document_key
from fraudmart.llm.workers import iter_chunks, map_column, map_batches
from fraudmart.operators.joins import lookup
from fraudmart.storage.scratch import Scratch, materialize


def compute_add_one_scores(
    docs: DataFrame, train_df: DataFrame, max_broadcast_tokens: int = 1 << 20
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each distinct ``DOCUMENT_KEY``.

    The score sums log10((c + 1) / (N + V + 1)) over the tokens, using counts from all rows of ``train_df``. Up to
    ``max_broadcast_tokens`` of the most frequent tokens are broadcast, and the long tail is looked up with a join.
    Null text is treated as empty.
    """
    with Scratch() as scratch:
        partial_counts_df = map_batches(
            train_df.select("text"), _count_tokens, "token long, seen long"
        )
        counts_df = scratch.store(
            partial_counts_df.groupBy("token").agg(F.sum("seen").alias("seen"))
        )
        n_tokens, vocab_size, frequent_tokens = _summarize_counts(
            counts_df, max_broadcast_tokens
        )
        frequent_tokens_bc = docs.sparkSession.sparkContext.broadcast(frequent_tokens)

        partial_scores_df = map_column(
            docs.select(*document_key(), "text"),
            "text",
            lambda column: _score_frequent_tokens(column, *frequent_tokens_bc.value),
            "n_tokens long, log_counts double, others array<long>",
        )
        partial_scores_df = scratch.store(
            partial_scores_df.withColumn("number", monotonically_increasing_id())
        )
        tail_df = lookup(
            partial_scores_df.select("number", explode("others").alias("token")),
            counts_df,
            "token",
            "inner",
        )
        tail_scores_df = tail_df.groupBy("number").agg(
            count("*").alias("known"), expr("sum(log10(seen + 1)) AS logs")
        )
        log_denominator = col("n_tokens") * math.log10(n_tokens + vocab_size + 1)
        scores_df = (
            partial_scores_df.selectExpr("*", "size(others) AS n_others")
            .join(tail_scores_df, "number", "left")
            .select(
                *DOCUMENT_KEY,
                "n_tokens",
                expr("n_tokens - n_others + coalesce(known, 0) AS n_known"),
                lit(n_tokens).cast("long").alias("train_tokens"),
                (expr("log_counts + coalesce(logs, 0)") - log_denominator).alias(
                    "base_score"
                ),
            )
        )
        return materialize(scores_df.dropDuplicates(list(DOCUMENT_KEY)))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, counts in tallies(
        hash_tokens(chunk["text"])[0] for chunk in iter_chunks(batches, "text")
    ):
        yield pa.record_batch({"token": keys.view(np.int64), "seen": counts})


def _summarize_counts(
    counts_df: DataFrame, max_tokens: int
) -> tuple[int, int, tuple[np.ndarray, np.ndarray]]:
    """Return token total N, vocabulary size V, and up to ``max_tokens`` sorted frequent tokens with log10(c + 1)."""
    bucket = floor(log2("seen"))
    histogram = sorted(
        counts_df.groupBy(bucket).agg(count("*"), F.sum("seen")).collect(), reverse=True
    )
    cumulative_sizes = np.cumsum([size for _, size, _ in histogram])
    min_bucket = min(
        (
            row[0]
            for row, size in zip(histogram, cumulative_sizes)
            if size <= max_tokens
        ),
        default=64,
    )
    top_counts = counts_df.filter(bucket >= min_bucket).toArrow().sort_by("token")
    frequent_tokens = top_counts["token"].to_numpy(), np.log10(
        top_counts["seen"].to_numpy() + 1
    )
    return (
        sum(row[2] for row in histogram),
        sum(row[1] for row in histogram),
        frequent_tokens,
    )


def _score_frequent_tokens(
    column: pa.Array, frequent_hashes: np.ndarray, log_counts: np.ndarray
) -> dict:
    hashes, bounds = hash_tokens(column)
    unique_hashes, inverse_indices = np.unique(
        hashes.view(np.int64), return_inverse=True
    )
    positions = np.searchsorted(frequent_hashes, unique_hashes)
    is_frequent = np.searchsorted(frequent_hashes, unique_hashes, "right") > positions
    unique_log_counts = np.zeros(len(unique_hashes))
    unique_log_counts[is_frequent] = log_counts[positions[is_frequent]]
    is_tail = ~is_frequent[inverse_indices]
    return {
        "n_tokens": np.diff(bounds),
        "log_counts": segment_sums(
            unique_log_counts[inverse_indices], bounds, np.float64
        ),
        "others": to_lists(
            hashes.view(np.int64)[is_tail],
            lengths_to_bounds(segment_sums(is_tail, bounds)),
        ),
    }
