"""Calendar expressions for dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    element_at,
    hour,
    lit,
    make_date,
    minute,
    month,
    to_date,
    trunc,
    unix_date,
    weekday,
    year,
)

# Indonesian day names (starting with Monday) and month names.
DAY_NAMES = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")
MONTH_NAMES = (
    "Januari",
    "Februari",
    "Maret",
    "April",
    "Mei",
    "Juni",
    "Juli",
    "Agustus",
    "September",
    "Oktober",
    "November",
    "Desember",
)

# Public holidays observed by the shop in the first half of 2025.
HOLIDAYS = (
    date(2025, 1, 1),
    date(2025, 1, 29),
    date(2025, 3, 31),
    date(2025, 4, 1),
    date(2025, 5, 1),
    date(2025, 5, 29),
    date(2025, 6, 1),
)


def date_key(column: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(column) * 10000 + month(column) * 100 + dayofmonth(column)


def date_from_key(column: str) -> Column:
    """Convert a YYYYMMDD key to a date."""
    key = col(column)
    return make_date(
        (key / 10000).cast("int"), (key % 10000 / 100).cast("int"), key % 100
    )


def week_start(column: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(to_date(column), "week")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def epoch_minute(column: Column | str) -> Column:
    """Return whole minutes since 1970-01-01 00:00 in the shop's local time."""
    return (
        unix_date(to_date(column)).cast("long") * 1440
        + hour(column) * 60
        + minute(column)
    )


def day_name(column: Column | str) -> Column:
    return element_at(lit(list(DAY_NAMES)), weekday(column) + 1)


def month_name(column: Column | str) -> Column:
    return element_at(lit(list(MONTH_NAMES)), month(column))


def is_weekend(column: Column | str) -> Column:
    return weekday(column) >= 5


def is_holiday(column: Column | str, holidays: Sequence[date] = HOLIDAYS) -> Column:
    return to_date(column).isin(list(holidays))
