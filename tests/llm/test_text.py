"""Test word splitting, hashing and tokenization against regular expressions and the tokenizers library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from fraudmart.llm import tokenizer as tokenizing
from fraudmart.llm.text import TextBuffer, range_hashes
from fraudmart.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from fraudmart.llm.workers import chunk_ranges
from tests.llm.corpora import get_reference_token_ids, generate_text, split_words

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00,.'sA1é́ \u0085 　Σİ中😀",
    "  ",
    "'ll",
    "word",
    "longer_than_sixteen_bytes",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS_STRATEGY)
def test_splits_words_and_hashes_them_without_collisions(texts):
    buffer = TextBuffer(pa.array(["sliced off", *texts], pa.string())[1:], lower=True)
    expected = [split_words(text, lower=True) for text in texts]
    words = [
        buffer.data[start:end].tobytes().decode()
        for start, end in zip(*buffer.words[:2])
    ]
    assert words == sum(expected, []) and np.diff(buffer.words.bounds).tolist() == list(
        map(len, expected)
    )
    hashes = buffer.hashes(buffer.words).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(st.lists(st.sampled_from("abc"), max_size=40))
def test_ngram_hashes_are_position_independent_and_do_not_collide(words):
    buffer = TextBuffer(pa.array([" ".join(words)]))
    starts, ends = np.triu_indices(len(words) + 1, 1)
    ngrams = [tuple(words[start:end]) for start, end in zip(starts, ends)]
    hashes = range_hashes(buffer.hashes(buffer.words), starts, ends).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    words = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    buffer = TextBuffer(
        pa.array(
            [
                " ".join(
                    [*words, "x" * 8 + "y" * 8 + "z" * 8, "x" * 8 + "z" * 8 + "y" * 8]
                )
            ]
        )
    )
    assert len(set(buffer.hashes(buffer.words).tolist())) == 43


def test_chunks_cover_all_rows_and_split_after_oversized_row():
    assert list(
        chunk_ranges(pa.array(["aaaa", None, "b" * 50, "c", "d"]), limit=10)
    ) == [(0, 3), (3, 5)]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def named_tokenizer(request):
    return request.param, DocumentTokenizer(
        resolve_tokenizer_path(request.param), end_id=7
    )


def encode_to_id_lists(tokenizer, texts):
    token_ids, bounds = tokenizer.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, bounds[1:-1])]


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_cached_fragment_encoding_matches_full_text_encoding(named_tokenizer, texts):
    tokenizer_file, tokenizer = named_tokenizer
    assert tokenizer._may_cut
    assert encode_to_id_lists(tokenizer, texts) == [
        [*get_reference_token_ids(tokenizer_file, text), 7] for text in texts
    ]


def test_cache_collisions_and_overflow_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing._FragmentCache, "_SLOT_BITS", 4)
    monkeypatch.setattr(tokenizing._FragmentCache, "_ID_CAPACITY", 700)
    tokenizer = DocumentTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    for text in (generate_text(seed, 150 + 100 * (seed % 4)) for seed in range(12)):
        assert encode_to_id_lists(tokenizer, [text]) == [
            [*get_reference_token_ids("byte_bpe_50k.json", text), 2]
        ]


def test_falls_back_to_full_text_encoding_when_splitting_is_unsafe(tmp_path):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    reference_tokenizer.save(str(tmp_path / "prefixed.json"))
    text = generate_text(1, 200)
    assert encode_to_id_lists(
        DocumentTokenizer(str(tmp_path / "prefixed.json"), 2), [text]
    ) == [[*reference_tokenizer.encode(text).ids, 2]]
