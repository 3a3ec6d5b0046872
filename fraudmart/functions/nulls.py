"""Null-safe predicates that always evaluate to true or false."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def non_null_and_unequal(left: str, right: str) -> Column:
    """Check that both values are non-null and differ, e.g. a refund's account and the customer's account."""
    return is_true(col(left) != col(right))
