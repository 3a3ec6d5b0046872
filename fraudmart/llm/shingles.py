"""Word shingle sets, MinHash signatures, and vectorized exact set comparison."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from fraudmart.llm.arrays import lengths_to_bounds, parent_indices, segment_sums
from fraudmart.llm.text import TextBuffer, mix64, window_hashes

# Bytes retained from each minimum hash in a signature (Li and König, "b-bit minwise hashing").
SIGNATURE_BYTES = 2

_SHINGLES_PER_PRODUCT = 2048


def compute_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text bounds.

    ASCII letters are lowercased. A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    texts = TextBuffer(column, lower=True)
    word_counts = np.diff(texts.words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(
        texts.hashes(texts.words), np.repeat(texts.words.bounds[1:], padding), 0
    )
    shingles, bounds = window_hashes(
        padded_hashes, lengths_to_bounds(word_counts + padding), width
    )

    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_mask = np.ones(len(shingles), bool)
    distinct_mask[1:] = shingles[1:] != shingles[:-1]
    distinct_mask[bounds[:-1][word_counts > 0]] = True
    return shingles[distinct_mask], lengths_to_bounds(
        segment_sums(distinct_mask, bounds)
    )


def compute_minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one signature per set. Each value matches between two sets with probability equal to Jaccard similarity."""
    nonempty_sets = np.flatnonzero(np.diff(bounds))
    starts = bounds[nonempty_sets]
    elements = shingles.astype(np.uint32)
    permuted = np.empty_like(elements)
    signatures = np.zeros((len(bounds) - 1, num_hashes), f"<u{SIGNATURE_BYTES}")
    for i, multiplier in enumerate(
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        signatures[nonempty_sets, i] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return signatures


def intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for two lists of sets, each given as (values, bounds)."""
    common = np.intersect1d(left[0], right[0])
    matrices = [_IncidenceMatrix(*sets, common) for sets in (left, right)]
    sizes = np.zeros([matrix.sets for matrix in matrices], np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        end = min(start + _SHINGLES_PER_PRODUCT, len(common))
        sizes += (
            matrices[0].matrix(start, end) @ matrices[1].matrix(start, end).T
        ).astype(np.int64)
    return sizes


class _IncidenceMatrix:
    """Sparse membership matrix with one row per set and one column per value in the sorted ``vocabulary``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray):
        matches = np.flatnonzero(np.isin(values, vocabulary))
        matches = matches[np.argsort(values[matches])]
        self.sets = len(bounds) - 1
        self._rows = parent_indices(bounds)[matches]
        self._columns = np.searchsorted(vocabulary, values[matches])

    def matrix(self, start: int, end: int) -> np.ndarray:
        entries = slice(*np.searchsorted(self._columns, [start, end]))
        matrix = np.zeros((self.sets, end - start), np.float32)
        matrix[self._rows[entries], self._columns[entries] - start] = 1
        return matrix
