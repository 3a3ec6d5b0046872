import re
from itertools import pairwise

from fraudmart.llm.queries import read, sentence_span_dedup
from fraudmart.llm.repeated_spans import MIN_SPAN_WORDS, remove_repeated_spans
from tests.llm.corpora import (
    create_documents_df_from_texts,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import sort_rows, rows_of


def extract_spans(text, min_words):
    words, boundaries = [], [0]
    for line in (text or "").split("\n"):
        for n_remaining, word in reversed(list(enumerate(reversed(split_words(line))))):
            words.append(word)
            if not n_remaining or re.search(r"""[.!?]["')\]]?\Z""", word):
                is_long_sentence = len(words) - boundaries[-1] >= 3 * min_words - 2
                boundaries += (
                    range(boundaries[-1] + 1, len(words) + 1)
                    if is_long_sentence
                    else [len(words)]
                )
    spans = set()
    for i, (start, end) in enumerate(pairwise(boundaries)):
        spans.update(
            [
                (start, boundary)
                for boundary in boundaries[i : i + min_words + 1]
                if boundary - start >= min_words
            ][:1]
        )
        spans.update(
            [
                (boundary, end)
                for boundary in boundaries[max(i - min_words, 0) : i + 1]
                if end - boundary >= min_words
            ][-1:]
        )
        if end - start > min_words:
            spans |= {(start, start + min_words), (end - min_words, end)}
    return words, sorted(spans)


def brute_force_repeated_spans(rows, min_words=MIN_SPAN_WORDS):
    first_doc_by_span, results = {}, []
    for row in sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"])):
        words, spans = extract_spans(row["text"], min_words)
        seen_in_doc, removed_positions = set(), set()
        for start, end in spans:
            span_words = tuple(words[start:end])
            if (
                span_words in seen_in_doc
                or first_doc_by_span.setdefault(span_words, row["doc_id"])
                != row["doc_id"]
            ):
                removed_positions.update(range(start, end))
            seen_in_doc.add(span_words)
        results.append(
            (
                row["doc_id"],
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
                len(removed_positions),
            )
        )
    return sort_rows(results)


def test_span_dedup_matches_brute_force_and_preserves_unique_texts(spark, corpus):
    rows = read_stored_rows(corpus)
    deduped_rows = rows_of(sentence_span_dedup(spark, corpus))
    assert sort_rows(
        (doc_id, split_words(text), n_removed)
        for doc_id, text, n_removed in deduped_rows
    ) == brute_force_repeated_spans(rows)
    assert {row[:2] for row in deduped_rows if not row[2]} <= {
        (row["doc_id"], row["text"]) for row in rows
    }


def test_span_matching_and_whitespace_handling(spark):
    expected_by_input = {
        "A b. C d. E f.": "A b. C d. E f.",
        " Own start. A b.\nC  d. E f. Own end.\n": " Own start. Own end.\n",
        "First line. A b. C d.\n\nNext line.": "First line.\n\nNext line.",
        "A b. Too short to count.": "A b. Too short to count.",
        "a b. c d.": "a b. c d.",
        "C d. E f.\n": "",
        'He said "x y." Z! Pause. He said "x y." Z!': 'He said "x y." Z! Pause.',
    }
    deduped_df = remove_repeated_spans(
        create_documents_df_from_texts(spark, expected_by_input), min_words=4
    )
    assert [text for _, text in rows_of(deduped_df, "doc_id", "text")] == list(
        expected_by_input.values()
    )


def test_detects_51_word_duplicate_with_sentence_boundary_at_any_position(spark):
    texts = []
    for period_pos in range(51):
        passage = " ".join(
            f"p{period_pos}w{pos}" + "." * (pos == period_pos) for pos in range(51)
        )
        texts += [
            f"before_{occurrence} {passage} after_{occurrence}"
            for occurrence in ("first", "second")
        ]
    deduped_rows = rows_of(
        remove_repeated_spans(create_documents_df_from_texts(spark, texts)),
        "doc_id",
        "text",
        "removed_words",
    )
    assert all(
        n_removed >= 17 if doc_id % 2 else n_removed == 0
        for doc_id, _, n_removed in deduped_rows
    )
    assert all(
        text.startswith("before") and "after" in text for _, text, _ in deduped_rows
    )


def test_removes_unpunctuated_duplicate_at_exact_word_boundaries(spark):
    passages = [
        " ".join(f"p{length}w{pos}" for pos in range(length))
        for length in (49, 51, 5000)
    ]
    originals = [f"{i} before {passage} after" for i, passage in enumerate(passages)]
    duplicates = [f"Own start {passage} own end." for passage in passages] + passages
    deduped_texts = [
        text
        for _, text in rows_of(
            remove_repeated_spans(
                create_documents_df_from_texts(spark, originals + duplicates)
            ),
            "doc_id",
            "text",
        )
    ]
    assert deduped_texts == [*originals, *["Own start own end."] * 3, *[""] * 3]


def test_keeps_only_first_occurrence_of_frequent_passage(spark, as_if_huge):
    passage = generate_text("shared", 70)
    texts = [
        f"{generate_text(seed, 30)}\n{passage}\n{generate_text(-seed, 30, 'de')}"
        for seed in range(1, 200)
    ]
    deduped_texts = [
        text
        for _, text in rows_of(
            remove_repeated_spans(create_documents_df_from_texts(spark, texts)),
            "doc_id",
            "text",
        )
    ]
    assert deduped_texts[0] == texts[0] and all(
        55 <= len(split_words(text)) <= 60 for text in deduped_texts[1:]
    )


def test_preserves_other_columns(spark, unruly_corpus):
    docs_df = read(spark, unruly_corpus, "documents")
    deduped_df = remove_repeated_spans(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df.drop("text", "removed_words")) == rows_of(
        docs_df.drop("text", "removed_words")
    )
