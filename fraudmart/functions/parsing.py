"""Expressions for parsing exported text into typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Strings that represent null in files exported by spreadsheets and scripts.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")


def null_if_token(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace text that exactly matches one of ``tokens`` with null."""
    return when(~text.isin(list(tokens)), text)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def parse_or_null(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``. Malformed or non-finite values become null, never an error or NaN."""
    value = text.try_cast(data_type)
    return finite_or_null(value) if data_type in ("float", "double") else value
