"""Deduplicate passages across a corpus using sliding windows of sentences.

A span is the shortest run of consecutive sentences containing at least ``min_words`` words. One span starts and one
ends at every sentence. Sizing spans by word count rather than sentence count avoids flagging "Yes. No. Thanks." as a
duplicate while still catching two long sentences. Copied passages often begin or end mid-sentence, so the first
and last ``min_words`` words of a longer sentence are also spans. This detects every duplicate of
``3 * min_words - 2`` words that contains a sentence boundary. Where text runs that long without a boundary, as in
transcripts and lists, each word is treated as a sentence, so no duplicate of that length is missed.

Only 64-bit span hashes are joined across the corpus, after map-side aggregation. Even with 10^12 spans, fewer than
one in ten million has a hash collision.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, explode

from fraudmart.llm.arrays import (
    lengths_to_bounds,
    interval_mask,
    from_lists,
    concat_ranges,
    find_run_starts,
    segment_sums,
    to_lists,
)
from fraudmart.llm.rows import DOCUMENT_KEY, document_key, unpack_row, pack_row
from fraudmart.llm.text import TextBuffer, range_hashes, salt_hashes_by_text
from fraudmart.llm.workers import chunk_ranges, map_column
from fraudmart.operators.joins import lookup
from fraudmart.storage.scratch import Scratch, materialize

# The largest value that still detects every duplicate passage longer than 50 words.
MIN_SPAN_WORDS = 17

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_CLOSES_QUOTE = np.isin(np.arange(256), list(b"\"')]"))


def remove_repeated_spans(
    docs: DataFrame, min_words: int = MIN_SPAN_WORDS
) -> DataFrame:
    """Remove all but the first occurrence of each span from ``text``, and add a ``removed_words`` count.

    Spans are compared word by word, ignoring whitespace. A sentence ends at a line break or at a word ending in
    ``.``, ``!`` or ``?``, optionally followed by a closing quote or bracket. The first occurrence is the earliest one
    in the document with the lowest ``doc_id``, with nulls last. Rows with the same id are not deduplicated against
    each other, so duplicate rows get the same result. Remaining text is preserved byte for byte, null text stays
    null, and fully removed text becomes an empty string. Long texts are not truncated, and empty input yields empty
    output. Other columns pass through, except that an existing ``removed_words`` column is replaced.
    """
    if min_words < 1:
        raise ValueError("a span needs at least one word")
    keyed = docs.select(pack_row(), *document_key())
    with_duplicate_spans = lookup(
        keyed, _find_cross_document_duplicates(docs, min_words), DOCUMENT_KEY
    )

    @arrow_udf("text string, removed_words long")
    def deduplicate_text(column: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        chunks = [
            _remove_spans(column[start:end], duplicate_hashes[start:end], min_words)
            for start, end in chunk_ranges(column)
        ]
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and evaluate it repeatedly.
    deduplicated = with_duplicate_spans.select(
        "row",
        deduplicate_text.asNondeterministic()("row.text", "seen_earlier").alias(
            "cleared"
        ),
    )
    return unpack_row(
        deduplicated,
        text=col("cleared.text"),
        removed_words=col("cleared.removed_words"),
    )


def _find_cross_document_duplicates(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each document's span hashes that also occur in a lower-id document, omitting documents with none."""
    hashed = map_column(
        docs.select(*document_key(), "text"),
        "text",
        partial(_list_spans, min_words),
        "spans array<long>",
    )
    with Scratch() as scratch:
        spans = scratch.store(hashed).select(
            *DOCUMENT_KEY, explode("spans").alias("span")
        )
        id_ranges = spans.groupBy("span").agg(
            F.min("id_order").alias("first"), F.max("id_order").alias("last")
        )
        shared_spans = scratch.store(id_ranges.filter("first < last").drop("last"))
        duplicates = lookup(spans, shared_spans, "span", "inner").filter(
            "id_order > first"
        )
        return materialize(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                collect_set("span").alias("seen_earlier")
            )
        )


class _Spans:
    """Word index ranges and hashes of the spans in a batch of texts, in reading order."""

    def __init__(self, texts: TextBuffer, min_words: int):
        self.starts, self.ends = _span_ranges(texts, min_words)
        self.bounds = np.searchsorted(self.starts, texts.words.bounds)
        self.hashes = range_hashes(texts.hashes(texts.words), self.starts, self.ends)
        self.first_in_text = np.zeros(len(self.hashes), bool)
        self.first_in_text[
            np.unique(salt_hashes_by_text(self.hashes, self.bounds), return_index=True)[
                1
            ]
        ] = True


def _sentence_bounds(texts: TextBuffer, run_on_words: int) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count.

    Sentences with at least ``run_on_words`` words are split into single-word sentences.
    """
    ends = texts.words.ends
    last_byte = texts.data[ends - 1]
    prev_byte = texts.data[ends - 2]
    is_boundary = np.concatenate(
        [
            [True],
            _ENDS_SENTENCE[last_byte]
            | _CLOSES_QUOTE[last_byte] & _ENDS_SENTENCE[prev_byte],
        ]
    )
    is_boundary[
        np.searchsorted(texts.words.starts, np.flatnonzero(texts.data == 0x0A))
    ] = True
    bounds = np.flatnonzero(is_boundary)
    is_run_on = np.diff(bounds) >= run_on_words
    is_boundary[concat_ranges(bounds[:-1][is_run_on], np.diff(bounds)[is_run_on])] = (
        True
    )
    return np.flatnonzero(is_boundary)


def _span_ranges(texts: TextBuffer, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    bounds = _sentence_bounds(texts, 3 * min_words - 2)
    sentence_starts = bounds[:-1]
    sentence_ends = bounds[1:]
    text_indices = np.searchsorted(texts.words.bounds, sentence_starts, "right") - 1
    forward_starts = sentence_starts[
        sentence_starts + min_words <= texts.words.bounds[text_indices + 1]
    ]
    backward_ends = sentence_ends[
        sentence_ends - min_words >= texts.words.bounds[text_indices]
    ]
    is_long = sentence_ends - sentence_starts > min_words
    candidate_ranges = [
        (forward_starts, bounds[np.searchsorted(bounds, forward_starts + min_words)]),
        (
            bounds[np.searchsorted(bounds, backward_ends - min_words, "right") - 1],
            backward_ends,
        ),
        (sentence_starts[is_long], sentence_starts[is_long] + min_words),
        (sentence_ends[is_long] - min_words, sentence_ends[is_long]),
    ]
    packed = np.sort(
        np.concatenate([starts << 32 | ends for starts, ends in candidate_ranges])
    )
    packed = packed[find_run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def _list_spans(min_words: int, column: pa.Array) -> dict[str, pa.Array]:
    spans = _Spans(TextBuffer(column), min_words)
    distinct_hashes = spans.hashes[spans.first_in_text].view(np.int64)
    return {
        "spans": to_lists(
            distinct_hashes,
            lengths_to_bounds(segment_sums(spans.first_in_text, spans.bounds)),
        )
    }


def _remove_spans(
    column: pa.Array, duplicate_hashes: pa.Array, min_words: int
) -> pa.StructArray:
    texts = TextBuffer(column)
    words = texts.words
    spans = _Spans(texts, min_words)
    hash_values, hash_bounds = from_lists(duplicate_hashes)
    salted_hashes = pa.array(
        salt_hashes_by_text(hash_values.view(np.uint64), hash_bounds)
    )
    in_earlier_doc = pc.is_in(
        pa.array(salt_hashes_by_text(spans.hashes, spans.bounds)), salted_hashes
    ).to_numpy(zero_copy_only=False)
    is_duplicate = in_earlier_doc | ~spans.first_in_text
    removal_mask = interval_mask(
        spans.starts[is_duplicate], spans.ends[is_duplicate], len(words.starts)
    )

    removed_counts = segment_sums(removal_mask, words.bounds)
    replacements = [
        _remove_words(texts, text_index, removal_mask)
        for text_index in np.flatnonzero(removed_counts)
    ]
    deduplicated = pc.replace_with_mask(
        column, pa.array(removed_counts > 0), pa.array(replacements, column.type)
    )
    return pa.StructArray.from_arrays(
        [deduplicated, pa.array(removed_counts)], ["text", "removed_words"]
    )


def _remove_words(
    texts: TextBuffer, text_index: int, removal_mask: np.ndarray
) -> bytes:
    """Remove masked words from one text. Of the two separators around a removed range, keep the one with more newlines."""
    word_slice = slice(*texts.words.bounds[text_index : text_index + 2])
    text_offset = texts.bounds[text_index]
    text = texts.data[text_offset : texts.bounds[text_index + 1] - 1].tobytes()
    starts = texts.words.starts[word_slice] - text_offset
    ends = texts.words.ends[word_slice] - text_offset
    starts[0], ends[-1] = 0, len(text)

    segments, prev_separator = [], None
    for start, end in np.flatnonzero(
        np.diff(removal_mask[word_slice], prepend=True, append=True)
    ).reshape(-1, 2):
        if prev_separator is not None:
            segments.append(
                max(
                    prev_separator,
                    text[ends[start - 1] : starts[start]],
                    key=lambda sep: sep.count(b"\n"),
                )
            )
        segments.append(text[starts[start] : ends[end - 1]])
        prev_separator = (
            text[ends[end - 1] : starts[end]] if end < len(starts) else None
        )
    return b"".join(segments)
