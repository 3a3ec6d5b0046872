"""Warehouse storage layout and two-phase table loading: validate, then load.

::

    <root>/<table>                    the ten tables that analysts query
    <root>/quarantine/<table>         rejected rows with their original values and the rules they violate
    <root>/staging/<extract>          extracts from the last full refresh
    <root>/staging/validated/<table>  every row with its validation result, in surrogate key order
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudmart.operators.validation import cast_to_schema
from fraudmart.plans.calendar import Calendar, build_date_dimension
from fraudmart.plans.progress import RunCheckpoint, UnfinishedRefreshError
from fraudmart.plans.reports import quality_report
from fraudmart.plans.star import (
    StarInputs,
    filter_accepted_rows,
    get_surrogate_key_order,
    filter_rejected_rows,
    validated,
)
from fraudmart.plans.summary import build_fraud_summary
from fraudmart.schemas import Table
from fraudmart.schemas.star import (
    DAILY_SUMMARY,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    FACTS,
    STAR_TABLES,
    get_fact_dimensions,
)
from fraudmart.session import run_concurrently
from fraudmart.storage.folder import TableFolder
from fraudmart.storage.records import DoubleBufferedRecord
from fraudmart.storage.scratch import Scratch

QUALITY_REPORT = "quality_report"

_LOAD_MISSING_TABLES_JOB = "load the missing tables"


class Warehouse:
    """Manages the tables under ``root``, which defaults to a new folder in shared working storage.

    ``partition_facts`` partitions the fact tables and the summary by day. Without it each fact file is still
    sorted by date, so that Parquet statistics enable data skipping. This setting and ``calendar`` are persisted
    with the warehouse and reused by jobs that do not specify them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        calendar: Calendar | None = None,
        partition_facts: bool | None = None,
    ):
        self.spark = spark
        self.tables = TableFolder(spark, root)
        self._layout = DoubleBufferedRecord(self.tables, "_layout")
        stored_layout = self._layout.read()
        calendar_dates = [
            date.fromisoformat(day) for day in stored_layout.get("calendar", [])
        ]
        self.calendar = calendar or (
            Calendar(*calendar_dates[:2], tuple(calendar_dates[2:]))
            if calendar_dates
            else Calendar()
        )
        self.partition_facts = (
            stored_layout.get("partition_facts", False)
            if partition_facts is None
            else partition_facts
        )
        self.quarantine = self.tables.subfolder("quarantine")
        self.staging = self.tables.subfolder("staging", plain=True)
        self.progress = RunCheckpoint(self.tables.file("_refresh.json"))
        self._validated = self.staging.subfolder("validated")
        self._accepted: dict[str, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        """Read a loaded table. Raises if it is missing."""
        rows = self.tables.read(table.name, table.ddl)
        return rows if rows.columns == table.columns else rows.select(*table.columns)

    def read_all(
        self, tables: Iterable[Table] = tuple(STAR_TABLES.values())
    ) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in tables}

    def has(self, table: Table) -> bool:
        return bool(self.tables.file(table.name).children())

    def partition_column(self, table: Table) -> str | None:
        return (
            "date_key"
            if self.partition_facts and table in (*FACTS, DAILY_SUMMARY)
            else None
        )

    def completed_tables(self) -> dict[str, DataFrame]:
        """Return the ten tables by name. Raises unless the warehouse is marked complete."""
        if not self.progress.is_complete():
            raise UnfinishedRefreshError(f"no finished refresh in {self.tables.root}")
        return self.read_all()

    @contextmanager
    def maintenance(self, job: str) -> Iterator[None]:
        """Mark the warehouse as incomplete until ``job`` finishes, and refresh the quality report if one exists."""
        self.progress.begin(job)
        yield
        if not all(map(self.has, STAR_TABLES.values())):
            self.progress.begin(_LOAD_MISSING_TABLES_JOB)
        else:
            self.progress.end(_LOAD_MISSING_TABLES_JOB)
            if self.tables.file(QUALITY_REPORT).exists():
                self.write_report()
        self.progress.end(job)

    def validate(self, inputs: StarInputs, tables: Iterable[Table]) -> None:
        """Build ``tables`` and stage each row with its validation result, without modifying the loaded tables.

        Fact key lookups use the validated dimensions that are pending load, falling back to the stored ones.
        """
        run_concurrently(
            self.spark, (partial(self._validate, inputs, table) for table in tables)
        )

    def accepted(self, table: Table) -> DataFrame:
        """Return the rows that passed validation, with surrogate keys and cast to the warehouse schema."""
        if table.name not in self._accepted:
            if get_surrogate_key_order(table):
                rows = self._validated.read_numbered(table.name, table.id_column)
            else:
                rows = self._validated.read(table.name)
            self._accepted[table.name] = cast_to_schema(
                filter_accepted_rows(rows), table.fields
            )
        return self._accepted[table.name]

    def rejected(self, table: Table) -> DataFrame:
        """Return the rows that failed validation, with a ``broken_rules`` array column."""
        return filter_rejected_rows(self._validated.read(table.name))

    def load(self, tables: Iterable[Table]) -> None:
        """Overwrite ``tables`` with their accepted rows and their quarantine tables with the rejected rows."""
        write_tasks = []
        for table in tables:
            if table is DIM_DATE:
                write_tasks.append(self._load_calendar)
            else:
                write_tasks += [
                    partial(self._load_accepted, table),
                    partial(self._load_rejected, table),
                ]
        run_concurrently(self.spark, write_tasks)

    def empty(self, tables: Iterable[Table]) -> None:
        """Truncate ``tables``, preserving their schemas."""
        for table in tables:
            self.tables.replace(table.name, self.spark.read.schema(table.ddl).parquet())

    def append(self, table: Table, rows: DataFrame) -> None:
        self.tables.append(table.name, rows, self.partition_column(table))

    def summary(self, once_per_order: bool = False) -> DataFrame:
        """Aggregate the loaded facts by day, city and fraud type."""
        return build_fraud_summary(
            self.read_all([*FACTS, DIM_LOCATION, DIM_CUSTOMER]), once_per_order
        )

    def load_summary(self) -> DataFrame:
        """Overwrite the stored daily summary and return it."""
        self.tables.replace(
            DAILY_SUMMARY.name, self.summary(), self.partition_column(DAILY_SUMMARY)
        )
        return self.read(DAILY_SUMMARY)

    def update_summary(self, days: Collection[int]) -> None:
        """Recompute the summary for ``days``, leaving other days unchanged."""
        if not days:
            return
        date_filter = col("date_key").isin(list(days))
        facts = {
            name: rows.filter(date_filter)
            for name, rows in self.read_all(FACTS).items()
        }
        with Scratch() as scratch:
            recomputed_rows = scratch.store(
                build_fraud_summary(facts | self.read_all([DIM_LOCATION, DIM_CUSTOMER]))
            )
            if self.partition_facts:
                self.tables.replace_partitions(
                    DAILY_SUMMARY.name, recomputed_rows, "date_key", days
                )
            elif self.read(DAILY_SUMMARY).inputFiles():
                unchanged_rows = self.read(DAILY_SUMMARY).filter(~date_filter)
                self.tables.replace(
                    DAILY_SUMMARY.name,
                    scratch.store(unchanged_rows).unionByName(recomputed_rows),
                )
            else:
                # A previous attempt was interrupted while overwriting the table, so rebuild it in full.
                self.load_summary()

    def write_report(self) -> DataFrame:
        """Compute quality metrics for the ten stored tables and write the report alongside them."""
        return self.tables.replace(QUALITY_REPORT, quality_report(self.read_all()))

    def _validate(self, inputs: StarInputs, table: Table) -> None:
        dimensions = {
            dimension.name: (
                self._accepted[dimension.name]
                if dimension.name in self._accepted
                else self.read(dimension)
            )
            for dimension in get_fact_dimensions(table).values()
        }
        rows = validated(inputs.rows_of(table, dimensions), table, self.calendar)
        if sort_keys := get_surrogate_key_order(table):
            # Sort rejected rows last, so that accepted rows are numbered consecutively from 1.
            self._validated.replace_sorted(
                table.name, rows.orderBy(col("broken_rules") != "", *sort_keys)
            )
        else:
            self._validated.replace(table.name, rows.sortWithinPartitions("date_key"))
        self._accepted.pop(table.name, None)
        self.accepted(table)

    def _load_calendar(self) -> None:
        calendar_dates = (
            self.calendar.first_day,
            self.calendar.last_day,
            *self.calendar.holidays,
        )
        self._layout.write(
            {
                "calendar": [day.isoformat() for day in calendar_dates],
                "partition_facts": self.partition_facts,
            }
        )
        self.tables.replace(
            DIM_DATE.name, build_date_dimension(self.spark, self.calendar)
        )

    def _load_accepted(self, table: Table) -> None:
        self.tables.replace(
            table.name, self.accepted(table), self.partition_column(table)
        )
        del self._accepted[table.name]

    def _load_rejected(self, table: Table) -> None:
        self.quarantine.replace(table.name, self.rejected(table))
