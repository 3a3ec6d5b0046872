"""Pack tokenized documents into as few training sequences as possible using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A bitset-based subset-sum search finds the combination of
other lengths that leaves the least slack, and those pieces are removed (Gupta and Ho; Fleszar and Hindi). Pieces
are hash-partitioned into pools that are packed in parallel. Every pool has the same length distribution, so
partitioning costs about one partially filled sequence per pool.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from fraudmart.llm.arrays import concat_ranges, to_binary
from fraudmart.llm.rows import unpack_row, pack_row
from fraudmart.llm.tokenizer import DocumentTokenizer
from fraudmart.llm.workers import iter_chunks, map_batches, ship_library
from fraudmart.storage.scratch import materialize

SEQUENCE_TOKENS = 2048


def split_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for each piece.
    Only documents longer than ``capacity`` are split, into full pieces plus a remainder. Null or empty text yields
    one piece containing only the end token. Duplicate rows and rows with null ids are kept. Empty input yields
    no pieces, and other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            ids, bounds = broadcast_tokenizer.value.encode(chunk["text"])
            piece_counts = -(-np.diff(bounds) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_bounds = np.append(
                bounds[doc_indices] + capacity * piece_indices, len(ids)
            )
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": capacity * piece_indices,
                "length": np.diff(piece_bounds),
                "ids": to_binary(ids.astype("<u4"), piece_bounds),
            }
            yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Packing uses only ``doc_id`` and ``length``, and each task receives only numeric columns for about
    ``pool_pieces`` pieces. Equal-length pieces are placed in ``doc_id`` order. Duplicate rows are placed separately.
    Raises ``ValueError`` unless every length is between 1 and ``capacity``.
    """
    ship_library(pieces.sparkSession)
    # Materialize so the generated row ids stay stable across task retries.
    indexed = materialize(
        pieces.select(pack_row(), monotonically_increasing_id().alias("number"))
    )
    lengths = indexed.select(
        "number", "row.doc_id", col("row.length").cast("long").alias("length")
    )
    total_count, valid_count = lengths.agg(
        F.count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have a length from 1 to {capacity}"
        )

    pools = max(math.ceil(total_count / pool_pieces), 1)
    by_pool = lengths.withColumn("pool", pmod(xxhash64("number"), lit(pools))).groupBy(
        "pool"
    )
    pack = partial(_pack_pool, capacity, pools)
    assignments = by_pool.applyInArrow(
        lambda pool: pack(pool), "number long, sequence_id long, offset long"
    )
    return unpack_row(
        indexed.join(assignments, "number"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
    )


def minimum_slack_patterns(
    length_counts: dict[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing patterns as (piece lengths, number of sequences) until ``length_counts`` is exhausted.

    A minimum-slack pattern stays optimal while enough pieces remain, so it is computed once and repeated.
    """
    length_counts = dict(sorted(length_counts.items(), reverse=True))
    while length_counts:
        longest = next(iter(length_counts))
        length_counts[longest] -= 1
        pattern = [longest, *solve_subset_sum(length_counts, capacity - longest)]
        length_counts[longest] += 1
        pattern_counts = Counter(pattern)
        repeats = min(
            length_counts[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                del length_counts[length]
        yield pattern, repeats


def solve_subset_sum(length_counts: dict[int, int], max_sum: int) -> list[int]:
    """Return the lengths with the largest sum not exceeding ``max_sum``.

    ``length_counts`` must be ordered by descending length. Bit ``s`` of ``reachable`` is set if a subset of the
    pieces considered so far sums to ``s``. The search stops at the first exact fit, which saves short pieces for
    later sequences.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    target_bit = 1 << max_sum
    history: list[tuple[int, int]] = []
    for length, count in length_counts.items():
        if length > max_sum:
            continue
        for _ in range(min(count, max_sum // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >= target_bit:
            break

    selected = []
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected[::-1]


def _pack_pool(capacity: int, pools: int, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "number")]
    )
    lengths = []
    sequences = []
    offsets = []
    num_sequences = 0
    for pattern, repeats in minimum_slack_patterns(
        Counter(pool["length"].to_numpy().tolist()), capacity
    ):
        lengths.append(np.tile(pattern, repeats))
        offsets.append(np.tile(np.cumsum(pattern) - pattern, repeats))
        sequences.append(
            np.repeat(np.arange(num_sequences, num_sequences + repeats), len(pattern))
        )
        num_sequences += repeats
    # Sort the assignments by length to align them with the sorted pool.
    order = np.argsort(np.concatenate(lengths), kind="stable")
    sequence_ids = np.concatenate(sequences)[order] * pools + pool["pool"].to_numpy()
    return pa.table(
        {
            "number": pool["number"],
            "sequence_id": sequence_ids,
            "offset": np.concatenate(offsets)[order],
        }
    )
