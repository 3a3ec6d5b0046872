"""Tokenize text using a ``tokenizers`` file, with a cache that avoids re-encoding most words.

Byte-level tokenizers never merge a word with the text before its leading whitespace, or with a trailing comma or
period. Texts are split into fragments at those boundaries, and only cache misses are sent to the tokenizer. The
token IDs are identical to those of the unsplit text, at a fraction of the cost.
"""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fraudmart.llm.arrays import lengths_to_bounds, concat_ranges, to_binary
from fraudmart.llm.text import TextBuffer, combine_hashes, mix64

# Covers every kind of fragment boundary. If splitting changes its token IDs, fall back to encoding whole texts.
_PROBE_TEXT = "It's one, two.  Three\n\nfour \n five\tsix... Seven,8 .\r\nÉté   x é ́ 12 345 (a), b.c \n"

# Encoding objects are large. Small batches let them be freed while they are still in the CPU cache.
_TEXTS_PER_CALL = 64

# UTF-8 lead bytes that cannot start an ASCII or Unicode whitespace character.
_BEGINS_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentTokenizer:
    """Encodes each text as token IDs followed by ``end_id``. Special token strings are treated as ordinary text.

    The file is read on construction. Broadcast the instance so that each worker reuses its cache across tasks.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text("utf-8")
        self.end_id = end_id
        self.id_limit = (
            max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.dtype = np.dtype("<u2" if self.id_limit <= 1 << 16 else "<u4")

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the per-text bounds. Null text is treated as empty."""
        if self._may_cut:
            ids, bounds = self._encode_fragments(column)
        else:
            ids, bounds = self._encode_whole(column.fill_null("").to_pylist())
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> _FragmentCache:
        return _FragmentCache(self.dtype)

    @cached_property
    def _may_cut(self) -> bool:
        is_byte_level = "ByteLevel" in repr(self._library.pre_tokenizer)
        fragment_result = self._encode_fragments(pa.array([_PROBE_TEXT]))
        whole_result = self._encode_whole([_PROBE_TEXT])
        return is_byte_level and np.array_equal(fragment_result[0], whole_result[0])

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            id_lists += [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        bounds = lengths_to_bounds(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return (
            np.fromiter(chain.from_iterable(id_lists), self.dtype, bounds[-1]),
            bounds,
        )

    def _encode_fragments(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBuffer(column)
        fragment_bounds = _find_fragment_bounds(texts)
        keys = _FragmentCache.keys(
            texts, fragment_bounds[:-1], np.diff(fragment_bounds)
        )
        offsets, counts, misses = self._cache.find(keys)

        uncached = (
            to_binary(texts.data, fragment_bounds).take(misses).dictionary_encode()
        )
        ids, bounds = self._encode_whole(
            uncached.dictionary.cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        dict_indices = uncached.indices.to_numpy()
        offsets[misses], counts[misses] = (
            self._cache.append(ids) + bounds[dict_indices],
            np.diff(bounds)[dict_indices],
        )
        self._cache.remember(keys[:, misses], offsets[misses], counts[misses])

        # The line feed separator after each text is its own fragment and must not emit tokens.
        text_bounds = np.searchsorted(fragment_bounds, texts.bounds)
        counts[text_bounds[1:] - 1] = 0
        return (
            self._cache.ids[concat_ranges(offsets, counts)],
            lengths_to_bounds(counts)[text_bounds],
        )


def _find_fragment_bounds(texts: TextBuffer) -> np.ndarray:
    """Return the byte offsets of all fragment boundaries."""
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = texts.blank[:-1] & _BEGINS_WORD.take(data[1:])
    after_letter = (data[:-1] | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= after_letter & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[texts.bounds] = is_boundary[texts.bounds[1:] - 1] = True
    return np.flatnonzero(is_boundary)


class _FragmentCache:
    """Direct-mapped cache (about 65 MB) from short fragments, matched byte for byte, to their offsets in ``ids``."""

    _SLOT_BITS = 21
    _ID_CAPACITY = 1 << 23
    _LONGEST = 15
    _COUNT_BITS = 16

    def __init__(self, dtype: np.dtype):
        # Each slot holds two uint64s for the key and one packing the offset and count. No fragment has an all-zero key.
        self._slots = np.zeros((1 << self._SLOT_BITS, 3), np.uint64)
        self.ids = np.zeros(self._ID_CAPACITY, dtype)
        self._used = 0

    @classmethod
    def keys(
        cls, texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build a key of two uint64s per fragment: its first 15 bytes, then a length byte capped at 16."""
        key_high = texts.lanes(starts + 8, np.minimum(lengths, cls._LONGEST) - 8)
        key_high |= np.minimum(lengths, cls._LONGEST + 1).view(np.uint64) << np.uint64(
            56
        )
        return np.stack([texts.lanes(starts, lengths), key_high])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's token offset and count, and the indices of cache misses. Clears the cache first if full."""
        if self._used > self._ID_CAPACITY:
            self._slots[:], self._used = 0, 0
        slots = self._slots.take(self._slot_of(keys), axis=0)
        misses = np.flatnonzero((slots[:, 0] != keys[0]) | (slots[:, 1] != keys[1]))
        packed = slots[:, 2].view(np.int64)
        return (
            packed >> self._COUNT_BITS,
            packed & ((1 << self._COUNT_BITS) - 1),
            misses,
        )

    def append(self, ids: np.ndarray) -> int:
        """Append ``ids`` to the buffer and return their offset, which is valid at least until the next ``find``."""
        offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.resize(self.ids, self._used)
        self.ids[offset : self._used] = ids
        return offset

    def remember(
        self, keys: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> None:
        entries = np.vstack(
            [keys, (offsets << self._COUNT_BITS | counts).view(np.uint64)]
        )
        entries = entries[:, keys[1] >> np.uint64(56) <= self._LONGEST]
        slots, first_indices = np.unique(self._slot_of(entries), return_index=True)
        self._slots[slots] = entries[:, first_indices].T

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        return (
            combine_hashes(mix64(keys[0]), keys[1]) >> np.uint64(64 - self._SLOT_BITS)
        ).view(np.int64)
