"""Tests for source extract staging, star schema staging and side file ingestion."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fraudmart.definitions import load_sql_definition
from fraudmart.plans.extracts import stage_source_extracts
from fraudmart.plans.side_files import ingest_side_files, parse_order_text
from fraudmart.plans.star import stage_star_schema
from fraudmart.schemas.star import FACTS, get_fact_dimensions
from fraudmart.storage.folder import TableFolder
from tests.support import assert_matches_sql, rows_of, run_sql


def read_column_in_file_order(path, column):
    files = sorted(Path(path).glob("*.parquet"))
    assert len(files) > 1
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def test_staged_extracts_are_sorted_and_overwritten_on_rerun(
    spark, awkward, empty, as_if_huge, tmp_path
):
    manifest = stage_source_extracts(spark, awkward, str(tmp_path))

    for name, row_count, column_count, path in rows_of(manifest):
        expected = run_sql(
            awkward, load_sql_definition(f"extract_{name.removeprefix('all_')}")
        )
        columns = [
            column for column in expected.column_names if column != "export_position"
        ]
        assert (row_count, column_count, path) == (
            expected.num_rows,
            len(columns),
            str(tmp_path / name),
        )
    for name, sort_col in {
        "transactions": "order_date",
        "reviews": "reviewed_at",
        "refunds": "processed_at",
    }.items():
        timestamps = read_column_in_file_order(tmp_path / name, sort_col)
        assert timestamps == sorted(timestamps, key=lambda ts: ts or datetime.max)

    assert (
        rows_of(stage_source_extracts(spark, empty, str(tmp_path)), "row_count")
        == [(0,)] * 5
    )


def test_staged_star_schema_preserves_invalid_rows_and_referential_integrity(
    spark, awkward, tmp_path
):
    manifest = stage_star_schema(spark, awkward, str(tmp_path))
    assert_matches_sql(
        manifest.drop("path"), awkward, load_sql_definition("staged_star_sizes")
    )

    for fact in FACTS:
        for foreign_key, dimension in get_fact_dimensions(fact).items():
            ids = pq.read_table(tmp_path / dimension.name)[
                dimension.id_column
            ].to_pylist()
            assert sorted(ids) == list(range(1, len(ids) + 1))
            assert set(
                pq.read_table(tmp_path / fact.name)[foreign_key].drop_null().to_pylist()
            ) <= set(ids)


def test_side_file_schema_is_inferred_from_content(spark, tmp_path):
    # Synthetic test data.
    (tmp_path / "ip_device_log.csv").write_text(
        "id,risk.score,seen,day,blocked,postal,note,nothing\n"
        '1,0.5,2025-03-09 02:30:00.000001,2025-01-31,True,01234,"a, ""b""\nc",\n'
        'NA,7,2025-01-02,None,false,55555,"",null\n'
    )
    (tmp_path / "customer_complaints.csv").write_text("id,topic\n")
    (tmp_path / "promo_codes.csv").write_text("")

    profile = ingest_side_files(spark, str(tmp_path), str(tmp_path / "staging"))

    assert rows_of(
        TableFolder(spark, str(tmp_path / "staging")).read("ip_device_log")
    ) == [
        (None, 7.0, datetime(2025, 1, 2), None, False, "55555", None, None),
        (
            1,
            0.5,
            datetime(2025, 3, 9, 2, 30, 0, 1),
            date(2025, 1, 31),
            True,
            "01234",
            'a, "b"\nc',
            None,
        ),
    ]
    assert rows_of(profile.filter("column_position IN (1, 8)")) == [
        ("customer_complaints", "id", 1, 0, 0),
        ("ip_device_log", "id", 1, 2, 1),
        ("ip_device_log", "nothing", 8, 2, 2),
    ]


def test_missing_side_files_return_empty_profile(spark, tmp_path):
    profile = ingest_side_files(spark, str(tmp_path))
    assert profile.columns == [
        "file_name",
        "column_name",
        "column_position",
        "row_count",
        "null_count",
    ]
    assert profile.isEmpty()


def test_parse_order_text_preserves_precision_and_nulls_invalid_values(
    spark, as_if_huge
):
    # Synthetic test data with deliberately unparseable values.
    raw_df = spark.createDataFrame(
        [
            ("1", "2025-03-09 02:30:00.000001", "-0.0000001", "9999999999999.99"),
            ("2", "NaT", "nan", "NaN"),
            ("3", "2025-02-30 00:00:00", "Infinity", "12"),
        ],
        "order_id string, created_at string, shipping_lat string, discount_amount string",
    )
    assert rows_of(parse_order_text(raw_df)) == [
        (
            1,
            datetime(2025, 3, 9, 2, 30, 0, 1),
            20250309,
            Decimal("-0.0000001"),
            Decimal("9999999999999.99"),
            0,
        ),
        (2, None, None, None, None, 3),
        (3, None, None, None, 12, 2),
    ]
