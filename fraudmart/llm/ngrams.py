"""Tokenization and n-gram extraction for language models, using 64-bit hashes.

Each text is tokenized into ASCII-lowercased words followed by one end token. Null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fraudmart.llm.arrays import concat_ranges, find_run_starts
from fraudmart.llm.text import TextBuffer, combine_hashes

_END_TOKEN_HASH = np.uint64(0xC2B2AE3D27D4EB4F)
_ONE = np.uint64(1)

# Number of keys a task buffers before aggregating them into counts.
_KEYS_PER_COUNT_BATCH = 1 << 21


def hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the bounds of each text within it."""
    texts = TextBuffer(column, lower=True)
    bounds = texts.words.bounds
    return np.insert(
        texts.hashes(texts.words), bounds[1:], _END_TOKEN_HASH
    ), bounds + np.arange(len(bounds))


class Ngrams:
    """Hashed n-grams for a batch of texts.

    ``keys[n - 1, p]`` is the n-gram ending at position ``p``, and the ``fits`` mask marks those that lie within
    their text. ``bounds`` delimits each text's positions, which start with an end token that serves as the context
    for the first word. Unigram keys are odd and all other keys are even.
    """

    def __init__(self, column: pa.Array, order: int):
        hashes, bounds = hash_tokens(column)
        hashes = np.insert(hashes, bounds[:-1], _END_TOKEN_HASH)
        self.bounds = bounds + np.arange(len(bounds))
        self.keys = np.zeros((order, len(hashes)), np.uint64)
        self.keys[0] = hashes | _ONE
        for n in range(1, order):
            self.keys[n, 1:] = combine_hashes(self.keys[n - 1, :-1], hashes[1:]) & ~_ONE
        self.fits = (
            concat_ranges(0, np.diff(self.bounds))
            >= np.maximum(np.arange(order), 1)[:, None]
        )


def tallies(
    key_arrays: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted distinct keys and their partial counts for each bounded batch of the input."""
    buffer, n_buffered = [], 0
    for keys in key_arrays:
        buffer.append(keys)
        n_buffered += len(keys)
        if n_buffered >= _KEYS_PER_COUNT_BATCH:
            yield _count_keys(buffer)
            n_buffered = 0
    if buffer:
        yield _count_keys(buffer)


def _count_keys(buffer: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(buffer)
    buffer.clear()
    keys.sort()
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.diff(run_starts, append=len(keys))
