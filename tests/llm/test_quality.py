import math
from collections import Counter

import numpy as np
import pytest

from fraudmart.llm.quality import (
    apply_cutoffs,
    binomial_tail,
    calibrate_cutoffs,
    certified_rungs,
    with_measures,
)
from fraudmart.llm.queries import read, risk_controlled_quality
from tests.llm.corpora import (
    make_document,
    create_documents_df,
    create_documents_df_from_texts,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import sort_rows, rows_of


def compute_expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_and_base_filter_failures_are_rejected(spark, corpus):
    actual = rows_of(risk_controlled_quality(spark, corpus))
    expected = [
        (row["doc_id"], *compute_expected_base_metrics(row["text"]))
        for row in read_stored_rows(corpus)
    ]
    assert [row[:7] for row in actual] == sort_rows(expected)
    assert all(
        kept == (not base_failed and not failed_rules)
        for *_, base_failed, kept, failed_rules in actual
    )


@pytest.mark.parametrize(
    ("at_most", "trials", "rate"),
    [(0, 0, 0.1), (0, 90, 0.03), (7, 400, 0.03), (20, 20, 0.5)],
)
def test_binomial_tail_matches_exact_cdf(at_most, trials, rate):
    expected = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(at_most + 1)
    )
    assert binomial_tail(at_most, trials, rate) == pytest.approx(expected, rel=1e-10)


def test_false_certification_rate_is_within_significance_level():
    rng = np.random.default_rng(0)
    risks = np.linspace(0.001, 0.1, 32)
    simulations = (np.searchsorted(np.sort(rng.random(500)), risks) for _ in range(600))
    certified_risks = np.array(
        [
            risks[certified_rungs(rejection_counts, 500, 0.05, 0.1) - 1]
            for rejection_counts in simulations
        ]
    )
    assert (certified_risks > 0.05).mean() <= 0.1 and certified_risks.mean() > 0.03


def test_calibrates_cutoffs_per_stratum_and_skips_strata_with_few_labels(spark):
    # Synthetic low-quality text is uppercase or pipe-delimited. Pipes are normal in the "tables" stratum.
    def generate_delimited_text(seed):
        return generate_text(seed, 60).replace(" ", " | ")

    doc_specs = [
        (None, 1, 300, lambda seed: generate_text(seed, 60)),
        (None, 0, 30, generate_delimited_text),
        (None, 0, 30, lambda seed: generate_text(seed, 60).upper()),
        ("tables", 1, 300, generate_delimited_text),
        ("tables", 0, 30, lambda seed: generate_delimited_text(seed).upper()),
        ("rare", 1, 20, lambda seed: generate_text(seed, 60)),
        ("rare", 0, 20, generate_delimited_text),
    ]
    rows = [
        (lang, quality, make_text(seed))
        for lang, quality, count, make_text in doc_specs
        for seed in range(count)
    ]
    metrics_df = with_measures(
        create_documents_df(
            spark,
            (make_document(doc_id, row[2], row[0]) for doc_id, row in enumerate(rows)),
        )
    )
    label_rows = [(doc_id, row[1]) for doc_id, row in enumerate(rows) if doc_id % 5]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")

    cutoffs_df = calibrate_cutoffs(metrics_df, labels_df)
    rules = {row["stratum"]: set(row["cutoffs"]) for row in cutoffs_df.collect()}
    assert (
        rules[None] >= {"symbols", "capitals"}
        and "symbols" not in rules["tables"]
        and not rules["rare"]
    )
    kept_flags = [
        kept
        for _, kept in rows_of(apply_cutoffs(metrics_df, cutoffs_df), "doc_id", "kept")
    ]
    rejection_counts = Counter(
        row[:2] for row, kept in zip(rows, kept_flags) if not kept
    )
    assert [rejection_counts[lang, 0] for lang in (None, "tables", "rare")] == [
        60,
        30,
        0,
    ] and rejection_counts["rare", 1] == 0
    assert max(rejection_counts[None, 1], rejection_counts["tables", 1]) <= 0.03 * 300


@pytest.mark.parametrize(
    ("n_good", "certified"), [((99, 98), [True, False]), ((121, 122), [False, True])]
)
def test_significance_level_is_split_only_across_strata_with_enough_labels(
    spark, n_good, certified
):
    # 0.97 ** 99 is just below 5%, and 0.97 ** 122 is just below 2.5%.
    langs = ["a"] * n_good[0] + ["b"] * n_good[1] + [f"rare {i}" for i in range(30)]
    metrics_df = with_measures(
        create_documents_df(
            spark,
            (
                make_document(doc_id, generate_text(doc_id, 60), lang)
                for doc_id, lang in enumerate(langs)
            ),
        )
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df, spark.range(len(langs)).selectExpr("id AS doc_id", "1 AS quality")
    )
    assert [
        n_certified > 0
        for _, n_certified in rows_of(cutoffs_df, "stratum", "certified_rungs")
    ] == certified + [False] * 30


def test_cutoffs_generalize_to_holdout_labels(spark, sample):
    corpus_dir = sample.removesuffix("sf0.01") + "sf0.1"
    metrics_df = with_measures(read(spark, corpus_dir, "documents"))
    labels_df = read(spark, corpus_dir, "labels")
    result_df = apply_cutoffs(
        metrics_df, calibrate_cutoffs(metrics_df, labels_df.filter("doc_id % 3 > 0"))
    )
    holdout_df = result_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    pass_rates = dict(
        holdout_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_value_equal_to_cutoff_passes(spark):
    metrics_df = with_measures(
        create_documents_df_from_texts(
            spark, [generate_text(1, 100) + "#" * count for count in (25, 26)]
        )
    )
    cutoffs_df = spark.sql("SELECT 'en' AS stratum, map('symbols', 0.25D) AS cutoffs")
    assert rows_of(apply_cutoffs(metrics_df, cutoffs_df), "doc_id", "failed_rules") == [
        (0, []),
        (1, ["symbols"]),
    ]
