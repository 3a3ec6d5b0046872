import math
import random
from collections import Counter

import numpy as np
import pytest

from fraudmart.llm.bloom import LogFrequencyFilter, LogQuantizer, build_shard
from fraudmart.llm.language_model import train_language_model
from fraudmart.llm.queries import bloom_language_scores
from fraudmart.llm.unigrams import compute_add_one_scores
from tests.llm.corpora import (
    create_documents_df,
    is_held_out,
    create_documents_df_from_texts,
    generate_text,
    read_stored_rows,
    make_documents_with_invalid_ids,
    split_words,
)
from tests.support import sort_rows, rows_of

END_TOKEN = " "


def tokenize_with_end_token(text):
    return [*split_words(text, lower=True), END_TOKEN]


def score_with_add_one_smoothing(text, counts):
    tokens = tokenize_with_end_token(text)
    total_tokens = counts.total()
    score = math.fsum(
        math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total_tokens, score


def assert_close(actual, expected):
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in sort_rows(expected)
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    levels = LogQuantizer(1.5).levels(
        np.concatenate([rng.zipf(2, 50_000), np.zeros(50_000)])
    )
    bit_array = build_shard(keys, levels, 10)
    estimates = LogFrequencyFilter(
        bit_array, np.array([0, len(bit_array)]), levels.max()
    ).levels(keys, np.zeros(100_000, int))
    assert (
        (estimates >= levels).all()
        and (estimates > levels).mean() < 0.025
        and (estimates > levels + 1).mean() < 0.001
    )


def test_quantization_is_exact_for_small_counts_and_within_sqrt_base_for_large_counts():
    quantizer = LogQuantizer(1.5)
    counts = np.array([*range(1, 3000), 10**12])
    assert quantizer.counts(quantizer.levels(np.arange(4))).tolist() == [0, 1, 2, 3]
    assert (
        np.abs(np.log(quantizer.counts(quantizer.levels(counts)) / counts)).max()
        <= math.log(1.5) / 2
    )


def test_every_row_has_exact_unigram_score_and_valid_log_probability(spark, corpus):
    rows = read_stored_rows(corpus)
    counts = Counter(
        token
        for row in rows
        if not is_held_out(row["doc_id"], 7)
        for token in tokenize_with_end_token(row["text"])
    )
    scored = rows_of(bloom_language_scores(spark, corpus))
    expected = [
        (
            row["doc_id"],
            is_held_out(row["doc_id"], 7),
            *score_with_add_one_smoothing(row["text"], counts),
        )
        for row in rows
    ]
    assert_close([row[:-1] for row in scored], expected)
    assert all(-8 * row[2] < row[-1] < 0 for row in scored)


@pytest.mark.parametrize("broadcast", [0, 40])
def test_tokens_over_broadcast_limit_fall_back_to_join(spark, as_if_huge, broadcast):
    texts = [None, *(generate_text(seed, 200) for seed in range(8))]
    docs = create_documents_df_from_texts(spark, texts)
    scores = compute_add_one_scores(
        docs, docs.filter("doc_id < 6"), max_broadcast_tokens=broadcast
    ).drop("text_hash")
    counts = Counter(
        token for text in texts[:6] for token in tokenize_with_end_token(text)
    )
    assert_close(
        rows_of(scores),
        [
            (doc_id, *score_with_add_one_smoothing(text, counts))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_high_capacity_filter_matches_interpolation_of_exact_counts(spark):
    rng = random.Random(2)
    texts = [
        "",
        *(" ".join(rng.choices("abcdefg", k=length)) for length in range(1, 20)),
        "a b unseen",
    ]
    sequences = [(END_TOKEN, *tokenize_with_end_token(text)) for text in texts]
    counts = Counter(
        tokens[end - n : end]
        for tokens in sequences[:15]
        for end in range(2, len(tokens) + 1)
        for n in (1, 2, 3)
        if n <= end
    )
    total_tokens = sum(len(tokens) - 1 for tokens in sequences[:15])
    vocab_size = 8

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (total_tokens + vocab_size + 1)
        backoff_weight = 10 + counts[ngram[:-1]] ** (
            math.log(vocab_size + 1) / math.log(total_tokens + 2)
        )
        return (counts[ngram] + backoff_weight * compute_probability(ngram[1:])) / (
            counts[ngram[:-1]] + backoff_weight
        )

    assert sum(
        compute_probability(("a", "b", token))
        for token in [*"abcdefg", END_TOKEN, "unseen"]
    ) == pytest.approx(1)
    docs = create_documents_df_from_texts(spark, texts)
    model = train_language_model(
        docs.filter("doc_id < 15"), order=3, base=1.02, bits_per_insertion=3000
    )
    expected = [
        (
            doc_id,
            sum(
                math.log10(compute_probability(tokens[max(end - 3, 0) : end]))
                for end in range(2, len(tokens) + 1)
            ),
        )
        for doc_id, tokens in enumerate(sequences)
    ]
    assert_close(rows_of(model.score(docs), "doc_id", "score"), expected)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(5)

    def generate_random_walk():
        word_ids = np.cumsum(rng.choices([1, 2, 7], k=300)) % 200
        return [f"w{word_id}" for word_id in word_ids]

    model = train_language_model(
        create_documents_df_from_texts(
            spark, (" ".join(generate_random_walk()) for _ in range(60))
        )
    )
    words = generate_random_walk()
    held_out = create_documents_df_from_texts(
        spark, [" ".join(words), " ".join(rng.sample(words, len(words)))]
    )
    (_, original_score), (_, shuffled_score) = rows_of(
        model.score(held_out), "doc_id", "score"
    )
    assert original_score / 301 > -0.8 and shuffled_score / 301 < -2.3


@pytest.mark.parametrize("training", ["doc_id < 4", "false"])
def test_scores_match_when_filter_is_too_large_to_broadcast(
    spark, as_if_huge, monkeypatch, training
):
    monkeypatch.setattr("fraudmart.llm.language_model._BUNDLE_BYTES", 1500)
    docs = create_documents_df(spark, make_documents_with_invalid_ids())
    model = train_language_model(docs.filter(training), order=3, shard_text_bytes=500)
    non_broadcast_scores = rows_of(model.score(docs, max_broadcast_bytes=-1))
    assert len(
        non_broadcast_scores
    ) == docs.count() and non_broadcast_scores == rows_of(model.score(docs))
