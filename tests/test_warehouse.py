"""Test warehouse load output against reference SQL, a hand-calculated example and boundary cases."""

from datetime import date

import pytest

from fraudmart.analytics.trends import fraud_trend, top_fraud_cities
from fraudmart.plans import loads
from fraudmart.plans.calendar import Calendar, build_date_dimension
from fraudmart.schemas import star
from tests.support import rows_of


def test_date_dimension_has_inclusive_range_and_expected_attributes(spark):
    date_rows = rows_of(build_date_dimension(spark))
    assert len(date_rows) == 730
    assert date_rows[0] == (
        20250101,
        date(2025, 1, 1),
        3,
        "Rabu",
        1,
        "Januari",
        1,
        2025,
        False,
        True,
    )
    assert date_rows[-1] == (
        20261231,
        date(2026, 12, 31),
        4,
        "Kamis",
        12,
        "Desember",
        4,
        2026,
        False,
        False,
    )
    assert sum(row[-1] for row in date_rows) == 7

    leap_year_df = build_date_dimension(
        spark, Calendar(date(2032, 2, 28), date(2032, 3, 1), holidays=())
    )
    assert rows_of(leap_year_df, "date_id", "is_weekend") == [
        (20320228, True),
        (20320229, True),
        (20320301, False),
    ]
    assert leap_year_df.dtypes == [
        (field.name, field.type) for field in star.DIM_DATE.fields
    ]
