"""Test column expressions on boundary values and edge cases."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, expr

from fraudmart.functions.dates import date_key, date_from_key, epoch_minute, week_start
from fraudmart.functions.measures import rate
from fraudmart.functions.nulls import non_null_and_unequal
from fraudmart.functions.parsing import parse_or_null
from fraudmart.functions.signals import (
    ip_prefix,
    payment_category,
    normalize_text,
    valid_coordinates,
)


def evaluate(spark, expression, values, columns="x"):
    return [
        value
        for (value,) in spark.sql(f"VALUES {values} AS t({columns})")
        .select(expression)
        .collect()
    ]


def test_rate_is_exact_and_rounds_half_up(spark):
    pairs = spark.range(1, 1001).selectExpr("id AS n", "explode(sequence(0, id)) AS k")
    assert pairs.filter(
        rate("k", "n") * 10000 != expr("(20000 * k + n) DIV (2 * n)")
    ).isEmpty()
    edge_cases = "(0L, 0L), (NULL, 5), (1, 20000), (49999999, 1000000000000)"
    assert evaluate(spark, rate("k", "n"), edge_cases, "k, n") == [
        0,
        0,
        Decimal("0.0001"),
        0,
    ]


def test_date_key_round_trips(spark):
    days = spark.sql(
        "SELECT explode(sequence(DATE '2023-12-01', DATE '2025-03-01')) AS day"
    )
    assert (
        days.withColumn("key", date_key("day"))
        .filter(date_from_key("key") != col("day"))
        .isEmpty()
    )


def test_timestamp_functions_ignore_daylight_saving(spark, as_if_huge):
    timestamps = ", ".join(
        f"(TIMESTAMP_NTZ '2025-03-09 0{hour}:30:59')" for hour in (1, 2, 3)
    )
    first, second, third = evaluate(spark, epoch_minute("x"), timestamps)
    assert (second - first, third - second) == (60, 60)
    assert evaluate(spark, week_start("x"), timestamps) == [date(2025, 3, 3)] * 3


def test_ip_prefix_truncates_before_third_dot(spark):
    addresses = "('10.0.1.5'), ('1.2.3.4.5'), ('10.0'), ('::1'), (''), ('nan'), (NULL)"
    assert evaluate(spark, ip_prefix("x"), addresses) == [
        "10.0.1",
        "1.2.3",
        "10.0",
        "::1",
        "",
        None,
        None,
    ]


def test_only_null_or_near_zero_coordinates_are_invalid(spark):
    coordinates = "(0.1, 1), (-0.1000001, 0), (95, 500), (NULL, 1), (5, NULL)"
    assert evaluate(spark, valid_coordinates("x", "y"), coordinates, "x, y") == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_non_null_and_unequal_is_false_for_nulls(spark):
    pairs = "('a', 'a'), ('a', 'a '), ('a', NULL), (NULL, NULL)"
    assert evaluate(spark, non_null_and_unequal("x", "y"), pairs, "x, y") == [
        False,
        True,
        False,
        False,
    ]


def test_payment_category_requires_exact_match(spark):
    methods = "('virtual_account'), ('cod'), ('COD'), (NULL)"
    assert evaluate(spark, payment_category("x"), methods) == [
        "transfer",
        "cash",
        None,
        None,
    ]


def test_normalize_text_lowercases_and_collapses_whitespace(spark):
    assert evaluate(spark, normalize_text("x"), r"(' Very\n\tGOOD '), (' \n')") == [
        "very good",
        None,
    ]


def test_parse_or_null_accepts_only_finite_numbers(spark):
    raw_values = "('1.5'), ('NaN'), ('-inf'), ('many'), ('')"
    for data_type in ("double", "decimal(5,1)"):
        assert evaluate(spark, parse_or_null(col("x"), data_type), raw_values) == [
            1.5,
            None,
            None,
            None,
            None,
        ]
