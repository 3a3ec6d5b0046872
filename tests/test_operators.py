"""Test the generic operators against plain Spark or Python equivalents, and check how they handle data skew."""

from decimal import Decimal
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id

from fraudmart.operators.fan_out import join_all
from fraudmart.operators.grouping import first_row_per_key, count_table_rows
from fraudmart.operators.hierarchy import ancestor_closure
from fraudmart.operators.joins import lookup
from fraudmart.operators.ordering import (
    Running,
    with_global_row_number,
    with_running_aggregates,
)
from fraudmart.operators.pairs import find_repeated_cooccurrences
from fraudmart.operators.skew import find_frequent_values, find_hot_keys
from fraudmart.operators.validation import union_batches, conform_types
from fraudmart.schemas import Field
from tests.support import get_executed_plan, rows_of, settings

few_examples_settings = search(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def get_largest_partition_share(df):
    sizes = (
        df.select(spark_partition_id())
        .toArrow()
        .column(0)
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Yield 60,000 rows, a third with key 0, with the session configured to shuffle them like a large table."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, spark_conf):
        yield spark.range(60_000, numPartitions=8).selectExpr(
            "id", "IF(id % 3 = 0, 0, id % 5000 + 1) AS key"
        )


def test_lookup_between_aggregations_splits_hot_key(skewed):
    key_counts = skewed.groupBy("key").count()
    assert (
        get_largest_partition_share(
            skewed.join(key_counts, "key", "left").filter("count > 0 OR id > 0")
        )
        > 1 / 3
    )
    joined = lookup(skewed, key_counts, "key")
    assert get_largest_partition_share(joined.filter("count > 0 OR id > 0")) < 0.1
    assert "skew=true" in get_executed_plan(
        joined.groupBy("key").agg(F.sum(col("id") + col("count")))
    )


def test_join_all_distributes_hot_key_without_losing_rows(spark, skewed):
    parents = spark.range(-5, 5001).toDF("key").union(spark.sql("SELECT NULL"))
    children = skewed.union(spark.sql("SELECT -1, NULL"))
    joined = join_all(parents, [children], "key")
    assert get_largest_partition_share(joined) < 0.1
    assert rows_of(joined) == rows_of(parents.join(children, "key", "left"))


def test_join_all_splits_key_based_on_output_row_count(spark):
    def make_child_df(name, extra_hot_rows):
        return spark.range(-extra_hot_rows, 500).selectExpr(
            f"id AS {name}", "greatest(id, 0) AS key"
        )

    parents = spark.range(600).toDF("key")
    children = [
        make_child_df("payment", 19),
        make_child_df("parcel", 29).filter("key != 7"),
        make_child_df("item", 799),
    ]
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined = join_all(parents, children, "key")
        assert get_largest_partition_share(joined) < 0.15
        assert joined.distinct().count() == joined.count() == 20 * 30 * 800 + 599
        assert rows_of(joined.filter("key IN (7, 550)")) == [
            (7, 7, None, 7),
            (550, None, None, None),
        ]


def test_large_ring_pairs_are_distributed_across_partitions(spark):
    ring = spark.range(1400).selectExpr(
        "id DIV 2 AS member", "struct(id % 2 AS topic) AS event"
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        cooccurrences = find_repeated_cooccurrences(ring)
        assert (
            get_largest_partition_share(cooccurrences) < 0.15
            and cooccurrences.count() == 700 * 699
        )


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark):
    df = spark.range(1_000_000).selectExpr("IF(id % 2000 = 0, 0, id) AS key")
    for num_partitions, expected_keys in {"8": [], "20000": [0]}.items():
        with settings(
            spark,
            {
                "spark.fraudmart.hotKey.minRows": "100",
                "spark.sql.shuffle.partitions": num_partitions,
            },
        ):
            with settings(
                spark,
                {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8"},
            ):
                assert find_hot_keys(df, col("key")) == expected_keys


def test_running_aggregates_split_hot_key_with_tied_timestamps(skewed):
    df = skewed.selectExpr(
        "*",
        "IF(id % 10 = 0, id % 7, NULL) AS moment",
        "IF(id > 9000, id % 11, NULL) AS value",
    )
    order_by = [asc_nulls_last("moment"), "id"]
    result = with_running_aggregates(
        df,
        ["key"],
        order_by,
        {"total": Running.sum("value"), "top": Running.max("value")},
    )

    window = Window.partitionBy("key").orderBy(*order_by)
    assert rows_of(result) == rows_of(
        df.select("*", F.sum("value").over(window), F.max("value").over(window))
    )
    assert get_largest_partition_share(result) < 0.1


def test_global_row_numbers_are_consecutive_across_files(spark, skewed):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        numbered = with_global_row_number(skewed, [desc("key"), "id"], "place")
    expected = sorted(rows_of(skewed), key=lambda row: (-row[1], row[0]))
    assert rows_of(numbered) == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]
    assert rows_of(numbered.filter("id = 59997"), "place") == [(60_000,)]
    assert len(numbered.inputFiles()) == 32
    assert with_global_row_number(skewed.filter("id < 0"), ["id"], "place").isEmpty()


def test_frequent_values_are_found_when_sketch_overflows(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS v"
    )
    [(item, count, total)] = rows_of(find_frequent_values(df, col("v"), 0.005))
    assert (item, total) == (-1, 400_000)
    assert abs(count - 2000) < 0.0005 * total


def test_single_large_event_does_not_cause_pair_explosion(spark):
    members = spark.range(20_000).toDF("member")
    member_events = members.selectExpr(
        "member",
        "explode(array(struct(-1L AS topic), struct(IF(member < 3, -2, member DIV 2) AS topic))) AS event",
    )
    cooccurrences = find_repeated_cooccurrences(member_events)
    assert cooccurrences.count() < 3 * 20_000
    assert (
        cooccurrences.select("first", "second").distinct().count()
        == 3 + (20_000 - 4) // 2
    )


def test_ring_pairs_are_emitted_once_per_event(spark):
    ring = spark.range(60).selectExpr(
        "id AS member", "explode(sequence(1, 20)) AS topic"
    )
    assert (
        find_repeated_cooccurrences(
            ring.selectExpr("member", "struct(topic) AS event")
        ).count()
        == 20 * 60 * 59 // 2
    )


@few_examples_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 7), st.tuples(st.integers(0, 3), st.integers(0, 1))),
        min_size=20,
    )
)
def test_finds_all_cooccurrences_of_pairs_sharing_two_topics(spark, rows):
    member_events = spark.createDataFrame(
        rows, "member long, event struct<topic: long, day: long>"
    )
    actual = set(
        rows_of(
            find_repeated_cooccurrences(member_events),
            "first",
            "second",
            "event.topic",
            "event.day",
        )
    )

    candidates = {
        (a, b, *event_a)
        for (a, event_a), (b, event_b) in combinations(sorted(set(rows)), 2)
        if event_a == event_b
    }
    required = {
        row
        for row in candidates
        if any(other[:2] == row[:2] and other[2] != row[2] for other in candidates)
    }
    assert required <= actual <= candidates


def test_ancestor_closure_handles_deep_trees_and_cycles(spark):
    parents = {node: node - 1 for node in range(40)} | {
        50: 51,
        51: 52,
        52: 53,
        53: 54,
        54: 52,
        60: 60,
        70: None,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while (
            ancestor in parents
            and (row := (node, ancestor, parents[ancestor] not in parents))
            not in expected
        ):
            expected.add(row)
            ancestor = parents[ancestor]
    nodes = spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert rows_of(ancestor_closure(nodes, "id", "parent")) == sorted(expected)


def test_first_row_per_key_keeps_entire_row_including_nulls(spark):
    df = spark.sql(
        "VALUES ('a', 2, 'later'), ('a', 1, NULL), (NULL, 3, 'no key') AS t(key, id, note)"
    )
    assert rows_of(first_row_per_key(df, ["key"], ["id"])) == [
        (None, 3, "no key"),
        ("a", 1, None),
    ]


def test_row_counts_include_empty_tables(spark):
    counts = count_table_rows(
        {"none": spark.range(0), "some": spark.range(3)}, kind=["x", "y"]
    )
    assert rows_of(counts) == [("none", 0, "x"), ("some", 3, "y")]


def test_defaults_apply_only_to_missing_columns(spark):
    fields = [
        Field("id", "bigint"),
        Field("source", "string", default="organic"),
        Field("seen", "boolean"),
    ]
    batches = [
        spark.sql("SELECT 1 AS id"),
        spark.sql("SELECT true AS seen, NULL AS source, 2 AS id"),
    ]
    assert rows_of(union_batches(batches, fields)) == [
        (1, "organic", None),
        (2, None, True),
    ]


def test_missing_required_column_without_default_raises(spark):
    with pytest.raises(ValueError, match="rating"):
        union_batches(
            [spark.range(1)],
            [Field("id", "bigint"), Field("rating", "int", required=True)],
        )


def test_conform_types_flags_overflow_caused_by_rounding(spark):
    fields = [Field("degrees", "decimal(9,6)"), Field("code", "string", max_length=2)]
    df = spark.sql(
        "VALUES (999.9999995, 'ab '), (-0.0000005, '😀😀'), (NULL, NULL) AS t(degrees, code)"
    )
    assert rows_of(conform_types(df, fields)) == [
        (None, None, ""),
        (None, None, "degrees,code"),
        (Decimal("-0.000001"), "😀😀", ""),
    ]
