"""Vectorized word splitting and hashing over UTF-8 bytes.

Words are delimited by ASCII whitespace. Hashes are 64-bit and deterministic across machines.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fraudmart.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    parent_indices,
    concat_ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LINE_FEED = pa.scalar(b"\n", pa.large_binary())
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())


class ByteRanges(NamedTuple):
    """Byte ranges, such as words or lines. The ranges of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """A text column flattened into the byte array ``data``. A line feed follows each text; nulls count as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        """Build the buffer. ``lower`` lowercases ASCII letters only."""
        content = (
            (pc.ascii_lower(column) if lower else column)
            .cast(pa.large_binary())
            .fill_null(_EMPTY_BYTES)
        )
        data, self.bounds = from_binary(
            pc.binary_join_element_wise(content, _EMPTY_BYTES, _LINE_FEED), np.uint8
        )
        padded = np.concatenate([data, np.zeros(32, np.uint8)])
        self.data = padded[: len(data)]
        self._eight_bytes_from = np.ndarray(
            (len(padded) - 7,), "<u8", padded, strides=(1,)
        )

    @cached_property
    def blank(self) -> np.ndarray:
        """Boolean mask of whitespace bytes."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) < 5)

    @cached_property
    def words(self) -> ByteRanges:
        starts, ends = (
            np.flatnonzero(np.diff(self.blank, prepend=True)).reshape(-1, 2).T.copy()
        )
        return ByteRanges(starts, ends, np.searchsorted(starts, self.bounds))

    @cached_property
    def lines(self) -> ByteRanges:
        """Byte ranges of non-blank lines, excluding their line feeds."""
        ends = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([[0], ends[:-1] + 1])
        has_words = np.diff(np.searchsorted(self.words.starts, ends), prepend=0) > 0
        return ByteRanges(
            starts[has_words],
            ends[has_words],
            np.searchsorted(starts[has_words], self.bounds),
        )

    def lanes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a uint64, zero-padded beyond the given length."""
        return self._eight_bytes_from[starts] & _BYTE_PREFIX_MASKS.take(
            lengths, mode="clip"
        )

    def hashes(self, ranges: ByteRanges) -> np.ndarray:
        """Hash the full content of each byte range, regardless of length."""
        lengths = ranges.ends - ranges.starts
        hashes = (
            mix64(self.lanes(ranges.starts, lengths))
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_idx = np.flatnonzero(lengths > 8)
        extra_lanes = (lengths[long_idx] - 1) // 8
        offsets = 8 * concat_ranges(1, extra_lanes)
        lanes = self.lanes(
            np.repeat(ranges.starts[long_idx], extra_lanes) + offsets,
            np.repeat(lengths[long_idx], extra_lanes) - offsets,
        )
        hashes[long_idx] += np.add.reduceat(
            combine_hashes(offsets.view(np.uint64), mix64(lanes)),
            lengths_to_bounds(extra_lanes)[:-1],
        )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixer in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash an ordered pair. At least one of the two values must already be a hash."""
    return mix64(first * _HASH_MULTIPLIER + second)


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and bounds of all sliding windows of ``width`` elements within each list."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    num_windows = max(len(hashes) - width + 1, 0)
    rolling_hashes = hashes[:num_windows].copy()
    for offset in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += hashes[offset : offset + num_windows]
    return mix64(rolling_hashes[concat_ranges(bounds[:-1], counts)]), lengths_to_bounds(
        counts
    )


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each short, non-empty range of ``hashes``, at a cost independent of how much the ranges overlap.

    This is a polynomial hash: each value is weighted by a power that grows with its position. A range is the
    difference of two prefix sums, multiplied by the inverse power to make it independent of its start offset.
    """
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base))
        for base in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def salt_hashes_by_text(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Salt hashes with their text's index, so they match only for equal content within the same text."""
    return hashes + parent_indices(bounds).view(np.uint64) * _HASH_MULTIPLIER
