import math
from collections import Counter

import pytest

from fraudmart.llm.mixing import mix_sources, compute_sampling_rates
from fraudmart.llm.queries import source_mix
from tests.llm.corpora import read_stored_rows, split_words
from tests.support import get_executed_plan, sort_rows, rows_of

SOURCES_SCHEMA = "source string, source_size long, weight double"


def compute_expected_allocation(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | shares
        for source in sources_over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_copies_per_row_equal_sampling_rate_rounded_up_or_down(spark, corpus):
    rows = [
        (row["doc_id"], len(split_words(row["text"])), row["source"])
        for row in read_stored_rows(corpus)
    ]
    sizes = Counter()
    for _, word_count, source in rows:
        sizes[source] += word_count
    targets = compute_expected_allocation(sizes)

    mixed = rows_of(source_mix(spark, corpus))
    expected = [
        (doc_id, word_count, sizes[source], targets[source])
        for doc_id, word_count, source in rows
    ]
    assert [row[:4] for row in mixed] == [
        (*row[:3], pytest.approx(row[3])) for row in sort_rows(expected)
    ]
    for _, word_count, source_size, target, sampled_words, copies in mixed:
        rate = target / source_size if source_size else 0
        assert sampled_words == word_count * copies and math.floor(
            rate
        ) <= copies <= min(math.ceil(rate), 3)


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The second source reaches its cap only after the first source's excess is redistributed.
    sources = [
        ("a", 10, 5.0),
        ("b", 90, 2.0),
        ("c", 900, 1.0),
        ("empty", 0, 5.0),
        ("unweighted", 0, None),
    ]
    rates = compute_sampling_rates(spark.createDataFrame(sources, SOURCES_SCHEMA))
    assert rows_of(rates, "source", "target", "rate") == [
        ("a", 30, 3),
        ("b", 270, 3),
        ("c", 700, pytest.approx(7 / 9)),
        ("empty", 0, 0),
        ("unweighted", 0, 0),
    ]


def test_every_source_gets_max_rate_when_budget_exceeds_all_caps(spark):
    rates = compute_sampling_rates(
        spark.createDataFrame([("a", 10, 1.0), (None, 50, 1.0)], SOURCES_SCHEMA),
        budget=9,
    )
    assert rows_of(rates, "rate") == [(3,), (3,)]


def test_mix_approximates_sampling_rates_and_is_independent_of_partitioning(spark):
    source_expr = "array('a', NULL, 'unlisted')[id % 3] AS source"
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'' AS text", source_expr)
    rates = spark.sql(
        "VALUES ('a', 2.25D, 0), (NULL, 0.1D, 0) AS rates(source, rate, seed)"
    )
    mixed = mix_sources(docs, rates)
    assert mixed.columns == docs.columns and "Python" not in get_executed_plan(mixed)

    rows = rows_of(mixed)
    assert Counter(row[2] for row in rows) == {
        "a": pytest.approx(22_500, abs=150),
        None: pytest.approx(1000, abs=100),
    }
    assert rows == rows_of(mix_sources(docs.repartition(5), rates))
    assert rows != rows_of(
        mix_sources(docs, rates.selectExpr("source", "rate", "1 AS seed"))
    )


def test_small_sources_approximate_their_target_sizes(spark, sample):
    source_totals = rows_of(
        source_mix(spark, sample).groupBy("source_size", "target").sum("taken")
    )
    assert len(source_totals) == 20 and all(
        sampled_words == pytest.approx(target, rel=0.1)
        for _, target, sampled_words in source_totals
    )
