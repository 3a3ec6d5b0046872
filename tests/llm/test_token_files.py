from itertools import combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from fraudmart.llm.arrays import lengths_to_bounds
from fraudmart.llm.huffman import HuffmanCode, limited_code_lengths
from fraudmart.llm.queries import huffman_token_files
from fraudmart.llm.token_files import TokenFiles, write_token_files
from fraudmart.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from tests.llm.corpora import (
    compute_token_ids_crc,
    make_document,
    create_documents_df,
    get_reference_token_ids,
    create_documents_df_from_texts,
    generate_text,
    read_stored_rows,
)
from tests.support import sort_rows, rows_of

TOKENIZER_FILE = "byte_bpe_50k.json"


@given(st.lists(st.integers(1, 3000), min_size=2, max_size=8), st.integers(3, 6))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = limited_code_lengths(np.array([0, *counts]), max_bits)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    costs = [
        np.dot(sorted(counts)[::-1], candidate)
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    ]
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )
    assert np.dot(counts, lengths[1:]) == min(costs)


def test_codes_are_canonical_and_checkpoints_are_bit_offsets():
    # Token IDs 1, 0, 2 and 3 map to the codes 0, 10, 110 and 111.
    code = HuffmanCode([2, 1, 3, 3], block_size=2)
    bits, checkpoints = code.encode(np.array([0, 1, 2, 3, 1, 3]), np.array([0, 5, 6]))
    assert bits.to_pylist() == [
        bytes([0b10_0_110_11, 0b1_0_000000]),
        bytes([0b111_00000]),
    ]
    assert checkpoints.to_pylist() == [[0, 3, 9], [0]]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 39), min_size=1, max_size=50), min_size=1, max_size=8
    ),
    st.integers(1, 9),
)
def test_token_ids_round_trip_with_long_codes(documents, block_size):
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(40), 20), block_size)
    token_ids = np.concatenate(documents)
    token_counts = np.array([len(doc_tokens) for doc_tokens in documents])
    assert code.lengths.max() == 20
    assert (
        code.decode(
            *code.encode(token_ids, lengths_to_bounds(token_counts)), token_counts
        ).tolist()
        == token_ids.tolist()
    )


def test_rejects_insufficient_max_bits_and_tokens_without_codes():
    with pytest.raises(ValueError, match="5 ids cannot be coded in 2 bits"):
        limited_code_lengths(np.ones(5, np.int64), 2)
    with pytest.raises(ValueError, match="id 1 has no code"):
        HuffmanCode([1, 0, 1], 4).encode(np.array([0, 1]), np.array([0, 2]))


def test_token_files_round_trip_all_rows_in_doc_id_order(spark, corpus):
    expected = [
        (row["doc_id"], [*get_reference_token_ids(TOKENIZER_FILE, row["text"]), 2])
        for row in read_stored_rows(corpus)
    ]
    actual = sorted(
        rows_of(
            huffman_token_files(spark, corpus),
            "start",
            "doc_id",
            "n_tokens",
            "ids_crc32",
        )
    )
    assert sort_rows(row[1:] for row in actual) == sort_rows(
        (doc_id, len(token_ids), compute_token_ids_crc(token_ids))
        for doc_id, token_ids in expected
    )
    assert [row[1] for row in actual] == sorted(
        (doc_id for doc_id, _ in expected), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row[0] for row in actual] == lengths_to_bounds(
        np.array([row[2] for row in actual], np.int64)
    )[:-1].tolist()


def test_token_files_are_compressed_sorted_and_support_range_reads(spark, tmp_path):
    texts = [generate_text(seed, 600) for seed in range(40)]
    tokenizer = DocumentTokenizer(resolve_tokenizer_path(TOKENIZER_FILE), end_id=2)
    write_token_files(
        create_documents_df_from_texts(spark, texts).repartition(3),
        str(tmp_path),
        tokenizer,
        block_size=64,
        ids_per_file=3000,
    )

    parts = [
        pq.read_table(file)
        for file in sorted((tmp_path / "documents").glob("*.parquet"))
    ]
    assert len(parts) > 8 and sum(
        (part["doc_id"].to_pylist() for part in parts), []
    ) == list(range(40))
    token_files = TokenFiles(spark, str(tmp_path))
    total_bytes, total_tokens = (
        token_files.read().groupBy().sum("coded_bytes", "n_tokens").first()
    )
    assert total_bytes < total_tokens

    token_ids = [*get_reference_token_ids(TOKENIZER_FILE, texts[17]), 2]
    for start, end in [
        (0, 1),
        (64, 128),
        (200, 777),
        (len(token_ids) - 3, 10**6),
        (5, 5),
    ]:
        assert token_files.read_range(17, start, end) == token_ids[start:end]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df_from_texts(spark, texts[:1]), str(tmp_path), tokenizer
        )


@pytest.mark.parametrize("crowd", ["long documents", "null ids"])
def test_splits_skewed_input_across_files(spark, tmp_path, crowd):
    rows = [make_document(doc_id, generate_text(doc_id, 20)) for doc_id in range(400)]
    if crowd == "long documents":
        rows += [
            make_document(doc_id, generate_text(doc_id, 400))
            for doc_id in range(400, 440)
        ]
    else:
        rows += [
            make_document(None, generate_text(seed, 20)) for seed in range(400, 1200)
        ]
    tokenizer = DocumentTokenizer(resolve_tokenizer_path(TOKENIZER_FILE), end_id=2)
    write_token_files(
        create_documents_df(spark, rows), str(tmp_path), tokenizer, ids_per_file=8000
    )

    parts = [
        pq.read_table(file)
        for file in sorted((tmp_path / "documents").glob("*.parquet"))
    ]
    tokens_per_file = [part["n_tokens"].to_numpy().sum() for part in parts]
    assert max(tokens_per_file) < sum(tokens_per_file) / 4
    assert sum((part["doc_id"].to_pylist() for part in parts), []) == [
        row["doc_id"] for row in rows
    ]
