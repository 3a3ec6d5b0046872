import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fraudmart.llm.packing import (
    assemble_sequences,
    split_documents,
    solve_subset_sum,
    minimum_slack_patterns,
    pack_pieces,
)
from fraudmart.llm.queries import minimum_slack_packing, load_packing_tokenizer
from tests.llm.corpora import (
    compute_token_ids_crc,
    get_reference_token_ids,
    create_documents_df_from_texts,
    generate_text,
    read_stored_rows,
)
from tests.support import sort_rows, rows_of

TOKENIZER_FILE = "word_bpe_49k.json"


def count_sequences(placements, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    selected = solve_subset_sum(dict(Counter(sorted(lengths, reverse=True))), capacity)
    totals = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths) and sum(selected) == max(
        total for total in totals if total <= capacity
    )


def test_minimum_slack_uses_fewer_sequences_than_best_fit_decreasing():
    assert list(minimum_slack_patterns({4: 2, 3: 4}, 10)) == [([4, 3, 3], 2)]


def test_packs_all_document_pieces(spark, corpus):
    expected = []
    for row in read_stored_rows(corpus):
        token_ids = [*get_reference_token_ids(TOKENIZER_FILE, row["text"]), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(chunk),
                    compute_token_ids_crc(chunk),
                )
            )

    packed_df = minimum_slack_packing(spark, corpus)
    assert rows_of(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert (
        count_sequences(rows_of(packed_df, "sequence_id", "offset", "length"), 2048)
        <= min_sequences + 1
    )


def test_pooled_packing_is_near_optimal_with_skewed_doc_id(spark, as_if_huge):
    lengths = random.Random(1).choices(range(1, 60), k=5000)
    pieces_df = spark.createDataFrame(
        [(7, length) for length in lengths], "doc_id long, length int"
    )
    placements = rows_of(
        pack_pieces(pieces_df, capacity=128, pool_pieces=1000),
        "sequence_id",
        "offset",
        "length",
    )
    assert (
        len(placements) == 5000
        and count_sequences(placements, 128) <= sum(lengths) / 128 + 5
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 8), (2, 9), (3, None)], "doc_id long, length int"
            ),
            capacity=8,
        )


def test_assembled_sequences_contain_each_document_at_its_offset(spark):
    texts = [None, *(generate_text(seed, 3 + seed) for seed in range(12))]
    packed_df = pack_pieces(
        split_documents(
            create_documents_df_from_texts(spark, texts), load_packing_tokenizer(), 64
        ),
        64,
    )
    tokens_by_doc = {}
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(token_ids) == sequence["n_tokens"]
        tokens_by_doc |= dict(
            zip(
                sequence["doc_ids"],
                (
                    chunk.tolist()
                    for chunk in np.split(token_ids, sequence["offsets"][1:])
                ),
            )
        )
    assert tokens_by_doc == {
        doc_id: [*get_reference_token_ids(TOKENIZER_FILE, text), 0]
        for doc_id, text in enumerate(texts)
    }
