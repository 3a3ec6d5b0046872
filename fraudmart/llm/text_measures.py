"""Text quality measures that indicate how closely a text resembles prose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fraudmart.llm.arrays import interval_mask, concat_ranges, segment_sums
from fraudmart.llm.text import TextBuffer, window_hashes, salt_hashes_by_text
from fraudmart.llm.workers import chunk_ranges

MEASURES = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that the text has more than once, the first time included",
    "n_capitals": "the letters A to Z",
    "n_exclamations": "exclamation marks",
    "n_digits": "the digits 0 to 9",
}

_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_exclamations": b"!",
    "n_digits": b"0123456789",
    "continuations": bytes(range(0x80, 0xC0)),
}
_KIND_OF_BYTE = sum(
    kind * np.isin(np.arange(256), list(members))
    for kind, members in enumerate(_COUNTED_BYTES.values(), 1)
).astype(np.uint8)

_REPEAT_WIDTH = 3


def text_measures(text: Column | str) -> Column:
    """Return a struct of all ``MEASURES``, computed over the full text. All are 0 for null or empty text."""

    @arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_measures(TextBuffer(column[start:end]))
                for start, end in chunk_ranges(column)
            ]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and evaluate it repeatedly.
    return measure.asNondeterministic()(text)


def _compute_measures(texts: TextBuffer) -> pa.StructArray:
    words, lines = texts.words, texts.lines
    counts = _count_bytes(texts)
    counts["n_words"] = np.diff(words.bounds)
    counts["word_chars"] = (
        segment_sums(words.ends - words.starts, words.bounds) - counts["continuations"]
    )

    is_duplicate_line = np.ones(len(lines.starts), bool)
    is_duplicate_line[
        np.unique(
            salt_hashes_by_text(texts.hashes(lines), lines.bounds), return_index=True
        )[1]
    ] = False
    counts["n_dup_lines"] = segment_sums(is_duplicate_line, lines.bounds)

    ngrams, ngram_bounds = window_hashes(
        texts.hashes(words), words.bounds, _REPEAT_WIDTH
    )
    dup_starts = concat_ranges(words.bounds[:-1], np.diff(ngram_bounds))[
        _is_duplicated(salt_hashes_by_text(ngrams, ngram_bounds))
    ]
    counts["n_repeat_words"] = segment_sums(
        interval_mask(dup_starts, dup_starts + _REPEAT_WIDTH, len(words.starts)),
        words.bounds,
    )
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in MEASURES], list(MEASURES)
    )


def _count_bytes(texts: TextBuffer) -> dict[str, np.ndarray]:
    kinds = _KIND_OF_BYTE.take(texts.data)
    offsets = np.flatnonzero(kinds > 0)
    kinds, bounds = kinds[offsets], np.searchsorted(offsets, texts.bounds)
    return {
        name: segment_sums(kinds == kind, bounds)
        for kind, name in enumerate(_COUNTED_BYTES, 1)
    }


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return pc.is_in(pa.array(values), pa.array(duplicates)).to_numpy(
        zero_copy_only=False
    )
