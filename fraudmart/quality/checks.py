"""Constraint checks for the source and warehouse tables.

Every job writes the failing rows, with the rule they violate, to a table under ``findings``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudmart.operators.joins import union_all
from fraudmart.plans.calendar import Calendar
from fraudmart.plans.extracts import with_first_payment_and_row_count
from fraudmart.plans.refresh import finished_warehouse
from fraudmart.quality.constraints import (
    ForeignKey,
    InRange,
    Required,
    Tables,
    Unique,
    check_foreign_keys,
    check_not_null,
    check_ranges,
    check_unique,
)
from fraudmart.schemas import Table
from fraudmart.schemas.shop import SHOP_TABLES
from fraudmart.schemas.star import STAR_TABLES
from fraudmart.session import run_concurrently
from fraudmart.sources.shop import Source, read_table
from fraudmart.storage.folder import TableFolder

# Source columns that populate a required warehouse column.
WAREHOUSE_REQUIRED_COLUMNS = {
    "customers": ("full_name", "account_type", "registered_at"),
    "products": ("product_name", "base_price"),
    "customer_devices": ("device_fingerprint", "is_flagged"),
    "shop_orders": (
        "customer_id",
        "order_date",
        "total_amount",
        "discount_amount",
        "shipping_cost",
        "net_amount",
        "shipping_city",
        "is_flagged",
    ),
    "order_items": ("quantity",),
    "payments": ("payment_method",),
    "product_reviews": (
        "product_id",
        "customer_id",
        "rating",
        "review_source",
        "is_verified",
        "is_flagged",
        "reviewed_at",
    ),
    "refund_records": (
        "order_id",
        "customer_id",
        "refund_amount",
        "refund_category",
        "processed_at",
        "is_flagged",
    ),
}

# Source columns from which the fact tables derive their date keys.
EVENT_TIME_COLUMNS = {
    "shop_orders": "order_date",
    "product_reviews": "reviewed_at",
    "refund_records": "processed_at",
}


def check_required_values(
    spark: SparkSession, source: Source, findings: str | None = None
) -> DataFrame:
    """Count nulls in the thirty source columns that are required to load a row."""
    constraints = [
        Required(table, column)
        for table, columns in WAREHOUSE_REQUIRED_COLUMNS.items()
        for column in columns
    ]
    return check_not_null(
        _read(spark, source, WAREHOUSE_REQUIRED_COLUMNS),
        constraints,
        TableFolder(spark, findings),
    )


def check_value_ranges(
    spark: SparkSession,
    source: Source,
    findings: str | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Check quantities and ratings against their bounds, and event dates (YYYYMMDD) against the ``calendar`` range."""
    constraints = [
        InRange(table.name, field.name, field.at_least, field.at_most)
        for table in SHOP_TABLES.values()
        for field in table.fields
        if (field.at_least, field.at_most) != (None, None)
    ]
    for table, time_column in EVENT_TIME_COLUMNS.items():
        date_key_expr = f"year({time_column}) * 10000 + month({time_column}) * 100 + day({time_column})"
        constraints.append(
            InRange(
                table,
                time_column,
                calendar.first_key,
                calendar.last_key,
                measure=date_key_expr,
            )
        )
    tables = _read(spark, source, {constraint.table for constraint in constraints})
    return check_ranges(tables, constraints, TableFolder(spark, findings))


def check_unique_keys(
    spark: SparkSession, source: Source, findings: str | None = None
) -> DataFrame:
    """Find duplicate keys in the source, and refund ids that joining multiple payments would duplicate in the fact."""
    tables = _read(spark, source, SHOP_TABLES)
    tables["refund_extract"] = with_first_payment_and_row_count(
        tables["refund_records"], tables["shop_orders"], tables["payments"]
    )
    constraints = [
        *_build_unique_constraints(SHOP_TABLES.values()),
        Unique("refund_extract", ("refund_id",), weight="copies"),
    ]
    return check_unique(tables, constraints, TableFolder(spark, findings))


def check_references(
    spark: SparkSession, source: Source, findings: str | None = None
) -> DataFrame:
    """Check the seventeen foreign keys in the source for orphaned rows."""
    constraints = _build_foreign_key_constraints(SHOP_TABLES.values())
    return check_foreign_keys(
        _read(spark, source, SHOP_TABLES), constraints, TableFolder(spark, findings)
    )


def audit_constraints(tables: Tables, findings: TableFolder) -> DataFrame:
    """Check every not-null, unique and foreign key constraint on the ten stored warehouse ``tables``."""
    table_schemas = STAR_TABLES.values()
    not_null_constraints = [
        Required(table.name, field.name)
        for table in table_schemas
        for field in table.fields
        if field.required
    ]
    null_report, duplicate_report, orphan_report = run_concurrently(
        findings.spark,
        [
            partial(check_not_null, tables, not_null_constraints, findings),
            partial(
                check_unique, tables, _build_unique_constraints(table_schemas), findings
            ),
            partial(
                check_foreign_keys,
                tables,
                _build_foreign_key_constraints(table_schemas),
                findings,
            ),
        ],
    )
    reports = [
        null_report.selectExpr("*", "'missing:' || column_name AS rule_name"),
        duplicate_report.selectExpr(
            "*", "'repeated:' || key_columns AS rule_name", "surplus_rows AS violations"
        ),
        orphan_report.selectExpr("*", "'unmatched:' || column_name AS rule_name"),
    ]
    return union_all(reports).select(
        "table_name", "rule_name", "rows_checked", "violations"
    )


def check_warehouse_constraints(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count constraint violations in the stored tables of ``target``, building a warehouse only if there is none."""
    warehouse = finished_warehouse(spark, source, target)
    return audit_constraints(
        warehouse.read_all(), warehouse.tables.subfolder("findings")
    )


def _read(
    spark: SparkSession, source: Source, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, source, name) for name in table_names}


def _build_unique_constraints(tables: Iterable[Table]) -> list[Unique]:
    return [Unique(table.name, key) for table in tables for key in table.keys]


def _build_foreign_key_constraints(tables: Iterable[Table]) -> list[ForeignKey]:
    return [
        ForeignKey(table.name, field.name, field.parent)
        for table in tables
        for field in table.fields
        if field.parent
    ]
