"""Generic constraint checks for any set of tables.

Each check returns a report with one row per constraint, violated or not, and writes the failing rows to a table
under ``findings`` as ``table_name``, ``rule`` and the full ``row`` in JSON. Regardless of the number of constraints,
each table is scanned once for the report and once for the failing rows, and key checks share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, to_json

from fraudmart.functions.nulls import all_not_null
from fraudmart.operators.grouping import collect_distinct_values
from fraudmart.operators.joins import lookup, union_all
from fraudmart.operators.validation import out_of_range_predicate
from fraudmart.storage.folder import TableFolder
from fraudmart.storage.scratch import materialize

Tables = Mapping[str, DataFrame]

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Required:
    """Not-null constraint on ``column``."""

    table: str
    column: str

    @property
    def rule(self) -> str:
        return f"missing:{self.column}"

    @property
    def violated(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class InRange:
    """Range constraint on ``column``, or on the integer that the SQL expression ``measure`` derives from it."""

    table: str
    column: str
    at_least: int | None = None
    at_most: int | None = None
    measure: str | None = None

    @property
    def rule(self) -> str:
        return f"out_of_range:{self.column}"

    @property
    def value(self) -> str:
        return f"CAST({self.measure or self.column} AS BIGINT)"

    @property
    def violated(self) -> str:
        return out_of_range_predicate(self.value, self.at_least, self.at_most)


@dataclass(frozen=True)
class Unique:
    """Unique constraint on ``columns``. ``weight`` is a SQL expression for how many rows each input row represents."""

    table: str
    columns: tuple[str, ...]
    weight: str = "1"

    @property
    def rule(self) -> str:
        return f"repeated:{','.join(self.columns)}"

    @property
    def value(self) -> str:
        """SQL expression for the key as a string; null if any key column is null, as such keys are never duplicates."""
        if len(self.columns) == 1:
            return f"CAST({self.columns[0]} AS STRING)"
        not_null_predicate = " AND ".join(
            f"{column} IS NOT NULL" for column in self.columns
        )
        return f"IF({not_null_predicate}, to_json(struct({', '.join(self.columns)})), NULL)"


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key constraint: the integer ``column`` must be null or exist in the first column of ``parent``."""

    table: str
    column: str
    parent: str
    weight: str = "1"

    @property
    def rule(self) -> str:
        return f"unmatched:{self.column}"

    @property
    def value(self) -> str:
        return f"CAST({self.column} AS BIGINT)"


Constraint = TypeVar("Constraint", Required, InRange, Unique, ForeignKey)


def check_not_null(
    tables: Tables, constraints: Sequence[Required], findings: TableFolder
) -> DataFrame:
    """Count nulls in required columns. ``first_id`` is the lowest id (the first column) among the failing rows."""
    findings.replace("missing_values", _find_violating_rows(tables, constraints))
    return _compute_constraint_metrics(
        tables,
        constraints,
        lambda constraint: f"""'{constraint.column}' AS column_name, count(*) AS rows_checked,
            count_if({constraint.violated}) AS violations,
            min(IF({constraint.violated}, CAST({tables[constraint.table].columns[0]} AS BIGINT), NULL)) AS first_id""",
    )


def check_ranges(
    tables: Tables, constraints: Sequence[InRange], findings: TableFolder
) -> DataFrame:
    """Count out-of-range values and report each column's minimum and maximum. Nulls pass the check."""
    findings.replace("values_out_of_range", _find_violating_rows(tables, constraints))
    return _compute_constraint_metrics(
        tables,
        constraints,
        lambda constraint: f"""'{constraint.column}' AS column_name, count({constraint.column}) AS rows_checked,
            count_if({constraint.violated}) AS violations,
            min({constraint.value}) AS least_value, max({constraint.value}) AS greatest_value""",
    )


def check_unique(
    tables: Tables, constraints: Sequence[Unique], findings: TableFolder
) -> DataFrame:
    """Count duplicate keys, and the surplus rows beyond the first for each key."""
    violation_counts = _materialize_violation_counts(
        _count_values(tables, constraints).withColumn("is_bad", col("uses") > 1)
    )
    findings.replace(
        "repeated_keys",
        _find_rows_with_invalid_values(tables, constraints, violation_counts),
    )
    labels = [
        {"table_name": constraint.table, "key_columns": ",".join(constraint.columns)}
        for constraint in constraints
    ]
    return _build_violation_report(
        violation_counts,
        labels,
        "bad_values AS repeated_keys",
        "bad_rows - bad_values AS surplus_rows",
    )


def check_foreign_keys(
    tables: Tables, constraints: Sequence[ForeignKey], findings: TableFolder
) -> DataFrame:
    """Count orphaned rows and distinct missing parent keys."""
    parent_tables = sorted({constraint.parent for constraint in constraints})
    parent_keys = union_all(
        tables[name].selectExpr(
            f"{index} AS parent", f"CAST({tables[name].columns[0]} AS BIGINT) AS value"
        )
        for index, name in enumerate(parent_tables)
    )
    parent_index = lit(
        [parent_tables.index(constraint.parent) for constraint in constraints]
    )[col("tag")]
    # Join only distinct values, so that a parent with many child rows does not skew the join.
    child_key_counts = _count_values(tables, constraints).withColumn(
        "parent", parent_index
    )
    joined = child_key_counts.join(
        parent_keys.distinct().withColumn("found", lit(True)),
        ["parent", "value"],
        "left",
    )
    violation_counts = _materialize_violation_counts(
        joined.withColumn("is_bad", isnull("found"))
    )

    findings.replace(
        "missing_parents",
        _find_rows_with_invalid_values(tables, constraints, violation_counts),
    )
    labels = [
        {
            "table_name": constraint.table,
            "column_name": constraint.column,
            "parent_table": constraint.parent,
        }
        for constraint in constraints
    ]
    return _build_violation_report(
        violation_counts, labels, "bad_rows AS violations", "bad_values AS missing_keys"
    )


def _group_by_table(
    constraints: Sequence[Constraint],
) -> dict[str, dict[int, Constraint]]:
    """Group constraints by table, keying each by its tag (its index in ``constraints``)."""
    grouped: dict[str, dict[int, Constraint]] = {}
    for tag, constraint in enumerate(constraints):
        grouped.setdefault(constraint.table, {})[tag] = constraint
    return grouped


def _build_struct_array_sql(field_lists: Iterable[str]) -> str:
    return f"array({', '.join(f'struct({fields})' for fields in field_lists)})"


def _compute_constraint_metrics(
    tables: Tables,
    constraints: Sequence[Constraint],
    build_metrics_sql: Callable[[Constraint], str],
) -> DataFrame:
    """Return one row of metrics per constraint, using a single aggregation per table."""
    return union_all(
        tables[name]
        .selectExpr(
            f"{_build_struct_array_sql(map(build_metrics_sql, table_constraints.values()))} AS measures"
        )
        .selectExpr(f"'{name}' AS table_name", "inline(measures)")
        for name, table_constraints in _group_by_table(constraints).items()
    )


def _find_violating_rows(
    tables: Tables, constraints: Sequence[Required] | Sequence[InRange]
) -> DataFrame:
    violation_dfs = []
    for name, table_constraints in _group_by_table(constraints).items():
        rows = tables[name].filter(
            " OR ".join(
                constraint.violated for constraint in table_constraints.values()
            )
        )
        rule_exprs = (
            f"IF({constraint.violated}, '{constraint.rule}', NULL) AS rule_{tag}"
            for tag, constraint in table_constraints.items()
        )
        violation_dfs.append(
            _build_findings(
                name,
                rows.selectExpr("struct(*) AS row", *rule_exprs),
                table_constraints,
            )
        )
    return union_all(violation_dfs)


def _build_findings(
    table: str, checked_rows: DataFrame, tags: Iterable[int]
) -> DataFrame:
    """Return one finding per ``row`` and non-null ``rule_<tag>`` column."""
    rule_columns = ", ".join(f"rule_{tag}" for tag in tags)
    return checked_rows.filter(f"coalesce({rule_columns}) IS NOT NULL").select(
        lit(table).alias("table_name"),
        expr(f"explode(array_compact(array({rule_columns}))) AS rule"),
        to_json("row", _LOSSLESS_JSON_OPTIONS).alias("row"),
    )


def _count_values(
    tables: Tables, constraints: Sequence[Unique] | Sequence[ForeignKey]
) -> DataFrame:
    """Count the occurrences of each non-null key value per constraint."""

    def unpivot_keys(
        name: str, table_constraints: Mapping[int, Unique | ForeignKey]
    ) -> DataFrame:
        field_lists = (
            f"{tag} AS tag, {constraint.value} AS value, CAST({constraint.weight} AS BIGINT) AS weight"
            for tag, constraint in table_constraints.items()
        )
        return tables[name].selectExpr(
            f"inline({_build_struct_array_sql(field_lists)})"
        )

    key_values = union_all(
        unpivot_keys(name, table_constraints)
        for name, table_constraints in _group_by_table(constraints).items()
    )
    return (
        key_values.filter(all_not_null("value"))
        .groupBy("tag", "value")
        .agg(F.sum("weight").alias("uses"))
    )


def _materialize_violation_counts(value_counts: DataFrame) -> DataFrame:
    """Materialize counts per invalid value for both the report and the findings, grouping valid values under null."""
    invalid_value = expr("IF(is_bad, value, NULL) AS value")
    return materialize(
        value_counts.groupBy("tag", invalid_value).agg(F.sum("uses").alias("uses"))
    )


def _find_rows_with_invalid_values(
    tables: Tables,
    constraints: Sequence[Unique] | Sequence[ForeignKey],
    violation_counts: DataFrame,
) -> DataFrame:
    """Return the rows with invalid key values, rescanning only the tables that have violations."""
    invalid_values = violation_counts.filter(all_not_null("value"))
    violation_dfs = [
        violation_counts.sparkSession.sql(
            "SELECT '' AS table_name, '' AS rule, '' AS row WHERE false"
        )
    ]
    violated_tags = collect_distinct_values(invalid_values, "tag")
    for name, table_constraints in _group_by_table(constraints).items():
        tags = [tag for tag in table_constraints if tag in violated_tags]
        if not tags:
            continue
        rows = tables[name].selectExpr(
            "struct(*) AS row",
            *(f"{table_constraints[tag].value} AS value_{tag}" for tag in tags),
        )
        for tag in tags:
            rule_lookup = invalid_values.filter(f"tag = {tag}").selectExpr(
                f"value AS value_{tag}",
                f"'{table_constraints[tag].rule}' AS rule_{tag}",
            )
            rows = lookup(rows, rule_lookup, f"value_{tag}")
        violation_dfs.append(_build_findings(name, rows, tags))
    return union_all(violation_dfs)


def _build_violation_report(
    violation_counts: DataFrame, labels: Sequence[Mapping[str, str]], *metric_exprs: str
) -> DataFrame:
    field_lists = (
        ", ".join(f"'{text}' AS {name}" for name, text in label.items())
        for label in labels
    )
    labels_df = violation_counts.sparkSession.sql(
        f"SELECT posexplode({_build_struct_array_sql(field_lists)}) AS (tag, label)"
    )
    totals = (
        union_all([violation_counts, labels_df])
        .groupBy("tag")
        .agg(
            F.max("label").alias("label"),
            expr("coalesce(sum(uses), 0) AS rows_checked"),
            expr("sum(IF(value IS NULL, 0, uses)) AS bad_rows"),
            count("value").alias("bad_values"),
        )
    )
    return totals.selectExpr("label.*", "rows_checked", *metric_exprs)
