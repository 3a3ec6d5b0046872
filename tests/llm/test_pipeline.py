from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from fraudmart.llm.queries import read
from tests.llm.corpora import (
    make_document,
    get_reference_token_ids,
    create_documents_df_from_texts,
    generate_text,
    write_corpus,
)
from tests.support import rows_of


@pytest.mark.parametrize("name", ["odd_corpus", "unruly_corpus"])
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_preserves_schema(
    spark, request, stage, name
):
    corpus_dir = request.getfixturevalue(name)
    docs_df = read(spark, corpus_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, corpus_dir)
    if stage == "best_fit_packing":
        assert rows_of(result_df.filter("piece = 0"), "doc_id") == rows_of(
            docs_df, "doc_id"
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert (
            set()
            < set(rows_of(result_df.drop("text", "n_chars")))
            <= set(rows_of(docs_df.drop("text", "n_chars")))
        )


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0


def test_passage_dedup_updates_lengths_and_drops_only_fully_duplicated_documents(spark):
    passage = generate_text("shared", 60)
    unique_text = generate_text("own", 30)
    docs_df = create_documents_df_from_texts(
        spark, [passage, f"{unique_text}\n{passage}", passage, None]
    )
    deduped_rows = rows_of(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, ""),
        "doc_id",
        "text",
        "n_chars",
    )
    assert deduped_rows == [
        (0, passage, len(passage)),
        (1, unique_text, len(unique_text)),
        (3, None, None),
    ]


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    passage = generate_text("shared", 60)
    clean_texts = {doc_id: generate_text(doc_id, 70) for doc_id in range(200)} | {
        200: f"{generate_text(200, 70)}\n{passage}"
    }
    # Synthetic low-quality texts, a text that is too short, an exact and a near duplicate, and a repeated passage.
    dirty_texts = {
        **{doc_id: generate_text(doc_id, 70).upper() for doc_id in range(300, 310)},
        310: generate_text(310, 49),
        311: clean_texts[0],
        312: clean_texts[1] + " Postscript.",
        313: f"{passage}\n{generate_text(313, 70)}",
    }
    rows = [
        make_document(doc_id, text, source="large" if doc_id < 199 else "heavy")
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 200)}
        for doc_id in [*range(150), *range(300, 305)]
    ]

    pieces = rows_of(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows, labels)),
        "doc_id",
        "ids",
    )
    expected_texts = clean_texts | {313: generate_text(313, 70)}
    for doc_id, token_bytes in pieces:
        assert np.frombuffer(token_bytes, "<u4").tolist() == [
            *get_reference_token_ids("word_bpe_49k.json", expected_texts[doc_id]),
            0,
        ]
    copy_counts = Counter(doc_id for doc_id, _ in pieces)
    assert [copy_counts.pop(doc_id) for doc_id in (199, 200, 313)] == [3, 3, 3]
    assert set(copy_counts.values()) == {1} and 180 < len(copy_counts) < 199
