"""Language identification with a byte-level convolutional neural network.

The network is trained in numpy on a bounded sample of windows. At inference time, each text is covered in full by
fixed-length overlapping windows. Its probabilities are the mean over those windows, weighted by length in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    count,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from fraudmart.llm.arrays import lengths_to_bounds, from_binary, concat_ranges
from fraudmart.llm.byte_cnn import ByteCnn
from fraudmart.llm.rows import unpack_row, pack_row
from fraudmart.llm.workers import chunk_ranges, ship_library
from fraudmart.operators.joins import lookup
from fraudmart.storage.scratch import Scratch

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[str]
    network: ByteCnn
    window_bytes: int

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language, ``lang_pred``, and its probability, ``score``, based only on ``text``.

        Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has no
        languages. Ties are broken alphabetically. Long texts are not truncated, duplicate rows get the same
        prediction, and empty input gives empty output. Other columns pass through unless their names collide with
        the added columns.
        """
        ship_library(docs.sparkSession)

        @arrow_udf("language string, score double")
        def identify(column: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.identify(column[start:end])
                    for start, end in chunk_ranges(column)
                ]
            )

        predictions_df = docs.select(pack_row(), identify("text").alias("guess"))
        return unpack_row(
            predictions_df, lang_pred=col("guess.language"), score=col("guess.score")
        )

    def identify(self, column: pa.Array) -> pa.StructArray:
        """Return the predicted ``language`` and ``score`` for each text in an Arrow array."""
        class_ids = np.full(len(column), len(self.languages))
        scores = np.zeros(len(column))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(column, _LETTER).fill_null(False)
        )
        if self.languages and len(valid_indices):
            probabilities = self._probabilities(column.take(valid_indices))
            class_ids[valid_indices], scores[valid_indices] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["language", "score"]
        )

    def _probabilities(self, column: pa.Array) -> np.ndarray:
        data, bounds = from_binary(column, np.uint8)
        # Use the minimum overlap that keeps every kernel-width byte sequence fully inside some window.
        overlap = max(map(len, self.network.kernels)) - 1
        stride = self.window_bytes - overlap
        counts = np.maximum(-(-(np.diff(bounds) - overlap) // stride), 1)
        starts = np.repeat(bounds[:-1], counts) + stride * concat_ranges(0, counts)
        lengths = np.minimum(np.repeat(bounds[1:], counts) - starts, self.window_bytes)
        weighted_probs = (
            self.network.probabilities(
                _extract_windows(data, starts, lengths, self.window_bytes)
            )
            * lengths[:, None]
        )
        totals = np.add.reduceat(weighted_probs, lengths_to_bounds(counts)[:-1])
        return totals / totals.sum(axis=1, keepdims=True)


def train_language_identifier(
    labelled_df: DataFrame,
    max_windows: int = 32_000,
    window_bytes: int = 96,
    kernel_widths: Sequence[int] = (2, 3, 5),
    n_filters: int = 16,
    steps_per_language: int = 150,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a classifier to predict ``lang`` from ``text``, ignoring rows with a null ``lang`` or no letters.

    At most ``max_windows`` training windows are collected, stratified evenly by language and sampled by hash from
    any offset in any text. Training is therefore deterministic regardless of row order or partitioning.
    """
    sample = _sample_windows(labelled_df, max_windows, window_bytes, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteCnn(len(languages), kernel_widths, n_filters, seed)
    if len(languages):
        data, bounds = from_binary(sample["window"], np.uint8)
        windows = _extract_windows(data, bounds[:-1], np.diff(bounds), window_bytes)
        network.fit(windows, labels, steps_per_language * len(languages))
    return LanguageIdentifier(languages.tolist(), network, window_bytes)


def _sample_windows(
    labelled_df: DataFrame, max_windows: int, window_bytes: int, seed: int
) -> pa.Table:
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    valid_df = valid_df.select("lang", col("text").cast("binary").alias("content"))
    with Scratch() as scratch:
        lang_counts = scratch.store(
            valid_df.groupBy("lang").agg(count("*").alias("texts"))
        )
        # Split each language's window quota evenly across its texts, using stochastic rounding.
        windows_per_text = max_windows / max(lang_counts.count(), 1) / col("texts")
        uniform = shiftrightunsigned("text_hash", 11) / float(1 << 53)
        hashed_df = lookup(valid_df, lang_counts, "lang", "inner").withColumn(
            "text_hash", xxhash64("content", lit(seed))
        )
        exploded_df = hashed_df.select(
            "*",
            posexplode(
                array_repeat(lit(0), floor(windows_per_text + uniform).cast("int"))
            ),
        )

        sample_hash = xxhash64("text_hash", "pos")
        start = (
            pmod(
                sample_hash, greatest(length("content") - window_bytes + 1, lit(1))
            ).cast("int")
            + 1
        )
        # Truncate about one in four windows to mimic the partial window that usually ends a text.
        max_length = (
            pmod(shiftright(sample_hash, 32), lit(4 * window_bytes)).cast("int") + 1
        )
        window = substring("content", start, least(max_length, lit(window_bytes)))
        sampled_df = exploded_df.select(
            sample_hash.alias("draw"), "lang", window.alias("window")
        )
        return sampled_df.orderBy("draw", "lang").limit(max_windows).toArrow()


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return one row of ``size`` bytes per start offset, ASCII-lowercased and zero-padded beyond its length."""
    padded = np.concatenate([_LOWER_CASE.take(data), np.zeros(size, np.uint8)])
    return sliding_window_view(padded, size)[starts] * (
        np.arange(size) < lengths[:, None]
    )
