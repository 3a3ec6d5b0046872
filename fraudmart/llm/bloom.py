"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom filter language models").

Each count is quantized to a *level* on a logarithmic scale, and its key is inserted once for every level from 1 up
to that one. A lookup probes the levels in order until the first miss. A false positive can only overestimate a
level; at ten bits per insertion, it does so by one level with about 2% probability.

The filter is sharded by key range and each shard is sized for its own contents, so shards are built
independently. All bits of an insertion fall in one 64-bit word, so a probe costs a single memory access.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from fraudmart.llm.text import combine_hashes

_BITS_PER_PROBE = 5
_HALF_WORD_BITS = np.uint64(32)


class LogQuantizer:
    """Quantize counts. Levels 1, 2, ... start at the distinct rounded-up powers of ``base``; level 0 means zero."""

    def __init__(self, base: float):
        if base <= 1:
            raise ValueError("the base must be above 1")
        self._least = np.unique(
            np.ceil(float(base) ** np.arange(math.ceil(math.log(2**62, base))))
        )
        self._typical = np.concatenate(
            [[0], np.sqrt(self._least[:-1] * (self._least[1:] - 1))]
        )

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._least, counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the geometric mean of each level's minimum and maximum count."""
        return self._typical.take(levels, mode="clip")


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards, preserving key order."""
    return _hash_to_range(keys, np.uint64(num_shards))


def build_shard(
    keys: np.ndarray, levels: np.ndarray, bits_per_insertion: float
) -> np.ndarray:
    words = np.zeros(
        max(math.ceil(levels.sum() * bits_per_insertion / 64), 1), np.uint64
    )
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = combine_hashes(keys, np.uint64(level))
        np.bitwise_or.at(
            words,
            _hash_to_range(hashes, np.uint64(len(words))),
            _hash_to_bitmask(hashes),
        )
    return words


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Filter shards concatenated in ``words`` and delimited by ``bounds``. Each shard must have at least one word."""

    words: np.ndarray
    bounds: np.ndarray
    top_level: int

    def levels(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Return each key's level, never an underestimate. ``shards`` is relative to this filter's first shard."""
        key_levels = np.zeros(len(keys), np.uint16)
        offsets = self.bounds[shards]
        sizes = np.diff(self.bounds).view(np.uint64)[shards]
        active = np.arange(len(keys))
        for level in range(1, self.top_level + 1):
            hashes = combine_hashes(keys[active], np.uint64(level))
            masks = _hash_to_bitmask(hashes)
            active = active[
                self.words[offsets[active] + _hash_to_range(hashes, sizes[active])]
                & masks
                == masks
            ]
            if not len(active):
                break
            key_levels[active] = level
        return key_levels


def _hash_to_range(hashes: np.ndarray, size: np.ndarray | np.uint64) -> np.ndarray:
    """Map the upper 32 bits of each hash uniformly to ``[0, size)``."""
    return ((hashes >> _HALF_WORD_BITS) * size >> _HALF_WORD_BITS).view(np.int64)


def _hash_to_bitmask(hashes: np.ndarray) -> np.ndarray:
    """Build a 64-bit mask per hash, taking the bit positions from its lower 32 bits."""
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return masks
