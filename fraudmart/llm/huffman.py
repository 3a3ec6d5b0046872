"""Length-limited canonical Huffman coding with a block codec.

Each document is encoded as a bit string, most significant bit first and padded to whole bytes. Its *checkpoints*
are the bit offsets of every ``block_size``-th id, so each block can be decoded independently.
This lets the decoder vectorize across thousands of blocks, with one table lookup per id.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from fraudmart.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    from_lists,
    concat_ranges,
    find_run_starts,
    to_binary,
    to_lists,
)

# A code plus its offset of up to seven bits within its first byte must fit in the decoder's 32-bit window.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length of each id, limited to ``max_bits``. Ids that do not occur get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded in {max_bits} bits; the most allowed is {MAX_CODE_BITS}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = level = counts[used_ids]
    leaf_masks = [np.ones(len(used_ids), bool)]
    for _ in range(max_bits - 1):
        merged = np.concatenate([leaves, level[:-1:2] + level[1::2]])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.int64)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths. Codes are assigned by ascending length, then id."""

    def __init__(self, lengths: np.ndarray | list[int], block_size: int):
        self.lengths = np.asarray(lengths, np.int64)
        self.block_size = block_size
        self._width = max(int(self.lengths.max(initial=0)), 1)

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Encode each document into a bit string and checkpoints. Every document must contain at least one id."""
        ids = ids.astype(np.intp)
        bit_lengths = self.lengths[ids]
        if not bit_lengths.all():
            raise ValueError(f"id {ids[bit_lengths.argmin()]} has no code")
        bit_lengths[bounds[1:] - 1] += -np.add.reduceat(bit_lengths, bounds[:-1]) % 8
        offsets = lengths_to_bounds(bit_lengths)

        # Shift each code into a 64-bit span starting at its 32-bit word. Codes never overlap, so summing acts as OR.
        shifted_codes = self._left_aligned[ids] >> (offsets[:-1] & 31).view(np.uint64)
        spans = np.add.reduceat(shifted_codes, find_run_starts(offsets[:-1] >> 5))
        words = np.zeros(len(spans) + 1, np.uint32)
        words[:-1] = spans >> np.uint64(32)
        words[1:] |= spans.astype(np.uint32)

        num_blocks = -(-np.diff(bounds) // self.block_size)
        doc_starts = np.repeat(bounds[:-1], num_blocks)
        checkpoints = (
            offsets[doc_starts + self.block_size * concat_ranges(0, num_blocks)]
            - offsets[doc_starts]
        )
        bits = to_binary(words.astype(">u4").view(np.uint8), offsets[bounds] >> 3)
        return bits, to_lists(checkpoints, lengths_to_bounds(num_blocks))

    def decode(
        self, bits: pa.Array, checkpoints: pa.Array, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts`` ids from each bit string, starting at the first of its consecutive ``checkpoints``."""
        data, byte_bounds = from_binary(bits, np.uint8)
        offsets, block_bounds = from_lists(checkpoints)
        num_blocks = np.diff(block_bounds)
        positions = offsets + 8 * np.repeat(byte_bounds[:-1], num_blocks)
        sizes = np.minimum(
            np.repeat(counts, num_blocks)
            - self.block_size * concat_ranges(0, num_blocks),
            self.block_size,
        )

        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray((len(data) + 1,), ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        decoded = np.empty((sizes.max(initial=0), len(positions)), np.uint32)
        for entries in decoded:
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            entries[:] = self._table.take(lookahead >> np.uint32(32 - self._width))
            positions += entries & np.uint32(31)
        return decoded.T[np.arange(len(decoded)) < sizes[:, None]] >> np.uint32(5)

    @cached_property
    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that have a code, in canonical order, and the number of decoding table entries for each."""
        used_ids = np.flatnonzero(self.lengths)
        used_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return used_ids, 1 << (self._width - self.lengths[used_ids])

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        used_ids, num_entries = self._in_code_order
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[used_ids] = lengths_to_bounds(num_entries)[:-1].view(
            np.uint64
        ) << np.uint64(64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table. Maps each bit pattern to its leading code's id, with the length in the low five bits."""
        used_ids, num_entries = self._in_code_order
        return np.resize(
            np.repeat(used_ids << 5 | self.lengths[used_ids], num_entries),
            1 << self._width,
        ).astype(np.uint32)
