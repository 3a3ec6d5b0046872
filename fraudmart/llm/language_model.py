"""An n-gram language model backed by a log-frequency Bloom filter.

Every n-gram in the training texts is counted exactly, then its count is quantized and stored in about ten bits.
Probabilities are interpolated across n-gram orders with Witten-Bell smoothing::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w | h) = (c(h w) + t(h) P(w | h without its first word)) / (c(h) + t(h))

``t(h)`` is the number of distinct words that follow ``h``. Rather than being stored, it is estimated from Heaps' law
fitted to the corpus: ``prior + c(h) ** (log V / log N)``. Each n-gram's count is capped at the counts of its
lower-order n-grams, which removes many of the filter's false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from fraudmart.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    find_run_starts,
    segment_sums,
    to_binary,
)
from fraudmart.llm.bloom import (
    LogFrequencyFilter,
    LogQuantizer,
    build_shard,
    assign_shards,
)
from fraudmart.llm.ngrams import Ngrams, tallies
from fraudmart.llm.rows import DOCUMENT_KEY, document_key
from fraudmart.llm.workers import iter_chunks, map_column, map_batches
from fraudmart.storage.scratch import materialize

_SCORES_SCHEMA = "n_tokens long, score double"

# Target bytes of text per scoring bucket when the filter is too large to broadcast.
_BUNDLE_BYTES = 4 << 20


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters and corpus statistics: the model state apart from the Bloom filter."""

    order: int
    scale: LogQuantizer
    prior: float
    n_tokens: int
    n_distinct: int

    def scores(self, ngrams: Ngrams, levels: np.ndarray) -> dict[str, np.ndarray]:
        """Return each text's token count and log10 probability, given the quantized levels of ``ngrams.keys``."""
        counts = self.scale.counts(levels)
        heaps_exponent = math.log(self.n_distinct + 1) / math.log(self.n_tokens + 2)
        probability = (counts[0] + 1) / (self.n_tokens + self.n_distinct + 1)
        for n in range(1, self.order):
            context_counts = np.roll(counts[n - 1], 1) * ngrams.fits[n]
            counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
            n_continuations = self.prior + context_counts**heaps_exponent
            probability = (counts[n] + n_continuations * probability) / (
                context_counts + n_continuations
            )
        log_probs = np.log10(np.minimum(probability, 1)) * ngrams.fits[0]
        return {
            "n_tokens": np.diff(ngrams.bounds) - 1,
            "score": segment_sums(log_probs, ngrams.bounds, np.float64),
        }


@dataclass(frozen=True)
class BloomLanguageModel:
    """An n-gram model stored in a sharded Bloom filter.

    Each row of ``shards`` has a ``shard`` id, its bit array (``words``) and its ``size`` in 64-bit words.
    """

    shards: DataFrame
    n_shards: int
    filter_bytes: int
    top_level: int
    smoothing: Smoothing

    def score(self, docs: DataFrame, max_broadcast_bytes: int = 256 << 20) -> DataFrame:
        """Return ``doc_id``, ``DOCUMENT_KEY``, ``n_tokens`` and ``score`` (the text's log10 probability) per row.

        Filters up to ``max_broadcast_bytes`` are broadcast. For larger filters, the n-grams are shuffled to the
        filter's shards instead, with identical results. A null or empty text is scored as a single end token. Null
        ids and duplicate rows are scored normally, long texts are not truncated, empty input gives empty output,
        and other columns are ignored.
        """
        texts = docs.select(col("doc_id").cast("long"), *document_key(), "text")
        return (
            self._score_in_place(texts)
            if self.filter_bytes <= max_broadcast_bytes
            else self._score_by_asking(texts)
        )

    def _score_in_place(self, texts: DataFrame) -> DataFrame:
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(
            self._whole_filter()
        )
        smoothing = self.smoothing
        n_shards = self.n_shards

        def score_batch(column: pa.Array) -> dict:
            ngrams = Ngrams(column, smoothing.order)
            keys, inverse = np.unique(ngrams.keys, return_inverse=True)
            return smoothing.scores(
                ngrams,
                broadcast_filter.value.levels(keys, assign_shards(keys, n_shards))[
                    inverse
                ],
            )

        return map_column(texts, "text", score_batch, _SCORES_SCHEMA)

    def _whole_filter(self) -> LogFrequencyFilter:
        sizes = dict(self.shards.select("shard", "size").collect())
        bounds = lengths_to_bounds(
            np.array([sizes.get(shard, 1) for shard in range(self.n_shards)])
        )
        words = np.zeros(bounds[-1], np.uint64)
        for shard, content in self.shards.select("shard", "words").toLocalIterator():
            words[bounds[shard] : bounds[shard + 1]] = np.frombuffer(content, np.uint64)
        return LogFrequencyFilter(words, bounds, self.top_level)

    def _score_by_asking(self, texts: DataFrame) -> DataFrame:
        """Score texts by hashing them into buckets and shuffling each bucket's distinct keys to the filter shards.

        Each shard returns the levels in the same order as the requested keys.
        """
        smoothing = self.smoothing
        n_shards = self.n_shards
        top_level = self.top_level
        n_buckets = math.ceil(_count_text_bytes(texts) / _BUNDLE_BYTES)

        def group_by_bucket():
            return texts.withColumn(
                "bundle", pmod(xxhash64(*DOCUMENT_KEY), lit(n_buckets))
            ).groupBy("bundle")

        def build_requests(bucket: pa.Table) -> pa.Table:
            keys = np.unique(
                Ngrams(bucket["text"].combine_chunks(), smoothing.order).keys
            )
            shards, bounds = _group_by_shard(keys, n_shards)
            bucket_ids = np.full(len(shards), bucket["bundle"][0].as_py())
            return pa.table(
                {"bundle": bucket_ids, "shard": shards, "keys": to_binary(keys, bounds)}
            )

        def lookup_levels(requests: pa.Table, shard: pa.Table) -> pa.Table:
            words = (
                from_binary(shard["words"], np.uint64)[0]
                if len(shard)
                else np.zeros(1, np.uint64)
            )
            keys, bounds = from_binary(requests["keys"], np.uint64)
            shard_filter = LogFrequencyFilter(
                words, np.array([0, len(words)]), top_level
            )
            levels = to_binary(
                shard_filter.levels(keys, np.zeros(len(keys), np.intp)), bounds
            )
            return requests.drop_columns("keys").append_column("levels", levels)

        def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
            ngrams = Ngrams(bucket["text"].combine_chunks(), smoothing.order)
            levels = from_binary(responses.sort_by("shard")["levels"], np.uint16)[0]
            scores = smoothing.scores(
                ngrams, levels[np.unique(ngrams.keys, return_inverse=True)[1]]
            )
            return pa.table(
                {name: bucket[name] for name in ("doc_id", *DOCUMENT_KEY)} | scores
            )

        grouped_requests = (
            group_by_bucket()
            .applyInArrow(build_requests, "bundle long, shard long, keys binary")
            .groupBy("shard")
        )
        grouped_shards = self.shards.select("shard", "words").groupBy("shard")
        responses_df = grouped_requests.cogroup(grouped_shards).applyInArrow(
            lookup_levels, "bundle long, shard long, levels binary"
        )
        cogrouped = group_by_bucket().cogroup(responses_df.groupBy("bundle"))
        return cogrouped.applyInArrow(
            score_bucket,
            f"doc_id long, id_order long, text_hash long, {_SCORES_SCHEMA}",
        )


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    base: float = 1.5,
    bits_per_insertion: float = 10,
    prior: float = 10,
    shard_text_bytes: int = 8 << 20,
) -> BloomLanguageModel:
    """Count all n-grams up to ``order`` in each row's full text and store the counts quantized to powers of ``base``.

    Counts are pre-aggregated within each task before the shuffle, so frequent n-grams do not cause skew. One shard
    is allocated per ``shard_text_bytes`` of text for each order above 1, keeping shard size stable as the corpus
    grows. A model trained on empty input assigns probability 1 to every text.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order and the prior must be positive")
    quantizer = LogQuantizer(base)
    n_shards = math.ceil(_count_text_bytes(docs) * max(order - 1, 1) / shard_text_bytes)
    count_fn = partial(_count_ngrams, order, n_shards)
    counts = map_batches(
        docs.select("text"), count_fn, "shard long, keys binary, counts binary"
    )
    shards = materialize(
        counts.groupBy("shard").applyInArrow(
            lambda shard: _build_shard_table(shard, quantizer, bits_per_insertion),
            "shard long, words binary, size long, top_level long, n_tokens long, n_distinct long",
        )
    )
    totals = shards.agg(
        F.sum("size"), F.max("top_level"), F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    size, top_level, n_tokens, n_distinct = (total or 0 for total in totals)
    smoothing = Smoothing(order, quantizer, prior, n_tokens, n_distinct)
    return BloomLanguageModel(shards, n_shards, 8 * size, top_level, smoothing)


def _count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes (at least 1), counting each end token as a six-byte word."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 6)).first()[0] or 1


def _group_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids and the bounds of each shard's keys. ``keys`` must be sorted ascending."""
    shards = assign_shards(keys, n_shards)
    run_starts = find_run_starts(shards)
    return shards[run_starts], np.append(run_starts, len(keys))


def _count_ngrams(
    order: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_chunks = (
        Ngrams(chunk["text"], order) for chunk in iter_chunks(batches, "text")
    )
    for keys, counts in tallies(ngrams.keys[ngrams.fits] for ngrams in ngram_chunks):
        shards, bounds = _group_by_shard(keys, n_shards)
        packed = {
            "keys": to_binary(keys, bounds),
            "counts": to_binary(counts.astype(np.uint32), bounds),
        }
        yield pa.record_batch({"shard": shards, **packed})


def _build_shard_table(
    shard: pa.Table, quantizer: LogQuantizer, bits_per_insertion: float
) -> pa.Table:
    keys = from_binary(shard["keys"], np.uint64)[0]
    counts = from_binary(shard["counts"], np.uint32)[0]
    sort_order = np.argsort(keys)
    run_starts = find_run_starts(keys[sort_order])
    keys = keys[sort_order[run_starts]]
    counts = np.add.reduceat(counts[sort_order], run_starts, dtype=np.int64)
    levels = quantizer.levels(counts)
    words = build_shard(keys, levels, bits_per_insertion)
    unigram_counts = counts[keys % np.uint64(2) == 1]
    columns = {
        "shard": shard["shard"][:1],
        "words": [words.tobytes()],
        "size": [len(words)],
        "top_level": [levels.max()],
        "n_tokens": [unigram_counts.sum()],
        "n_distinct": [len(unigram_counts)],
    }
    return pa.table(columns)
