"""Reprocess quarantined rows that have been corrected in the source, without a full refresh."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from fraudmart.functions.measures import money_total
from fraudmart.operators.grouping import collect_distinct_values, count_table_rows
from fraudmart.operators.joins import lookup, union_all
from fraudmart.operators.upserts import difference
from fraudmart.operators.validation import cast_to_schema
from fraudmart.plans.corrections import corrected_source
from fraudmart.plans.facts import LINE_KEY, build_key_lookup
from fraudmart.plans.refresh import finished_warehouse
from fraudmart.plans.star import (
    SourceInputs,
    filter_accepted_rows,
    filter_rejected_rows,
    validated,
    assign_next_surrogate_keys,
)
from fraudmart.plans.warehouse import Warehouse
from fraudmart.schemas import Table
from fraudmart.schemas.star import (
    DIM_CUSTOMER,
    DIMENSIONS,
    FACT_REFUNDS,
    FACT_REVIEWS,
    FACT_TRANSACTIONS,
    FACTS,
)
from fraudmart.session import run_concurrently
from fraudmart.sources.shop import Source, read_table, with_table_overrides
from fraudmart.storage.records import DoubleBufferedRecord
from fraudmart.storage.scratch import Scratch

# Fact table -> (source table, source ID column, amount expression).
_FACT_SOURCES = {
    FACT_TRANSACTIONS: ("shop_orders", "order_id", "net_amount"),
    FACT_REVIEWS: ("product_reviews", "review_id", "0"),
    FACT_REFUNDS: ("refund_records", "refund_id", "refund_amount"),
}


class QuarantineRelease:
    """Revalidates rows not yet in the warehouse, then loads or quarantines them as a full refresh would.

    Loads are append-only: existing rows and their keys never change. All results are staged before any table
    is modified, and an interrupted release is completed by the next run.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._released = warehouse.staging.subfolder("released")
        self._rejected = warehouse.staging.subfolder("still_rejected")
        self._unapplied = DoubleBufferedRecord(warehouse.staging, "_release")

    def run(self, source: Source) -> None:
        """Reprocess unloaded rows from the corrected ``source``. Tables change only if validation results do."""
        self.finish()
        spark = self._warehouse.spark
        with Scratch() as scratch:
            key_dfs = run_concurrently(
                spark,
                (
                    partial(self._judge_dimension, source, table, scratch)
                    for table in DIMENSIONS
                ),
            )
            valid_keys = {table.name: df for table, df in zip(DIMENSIONS, key_dfs)}
            run_concurrently(
                spark,
                (
                    partial(self._judge_fact, source, table, valid_keys, scratch)
                    for table in FACTS
                ),
            )

        changes = {}
        for name in (table.name for table in (*DIMENSIONS, *FACTS)):
            changes[name] = self._released.read(name)
            changes[f"quarantine/{name}"] = difference(
                self._warehouse.quarantine.read(name), self._rejected.read(name)
            )
        self._unapplied.write(
            {
                name: count
                for name, count in count_table_rows(changes).collect()
                if count
            }
        )
        self.finish()

    def finish(self) -> None:
        """Apply pending staged changes idempotently, skipping rows that are already loaded."""
        warehouse = self._warehouse
        pending_changes = self._unapplied.read()
        if not pending_changes:
            return

        def apply_changes(table: Table) -> None:
            if table.name in pending_changes:
                released_df = self._released.read(table.name)
                warehouse.append(
                    table,
                    released_df.join(
                        warehouse.read(table), table.id_column, "left_anti"
                    ),
                )
            if f"quarantine/{table.name}" in pending_changes:
                warehouse.quarantine.replace(
                    table.name, self._rejected.read(table.name)
                )

        with warehouse.maintenance("release"):
            for tables in (DIMENSIONS, FACTS):
                run_concurrently(
                    warehouse.spark, (partial(apply_changes, table) for table in tables)
                )
            affected_dates_df = union_all(
                self._released.read(fact.name).select("date_key") for fact in FACTS
            )
            warehouse.update_summary(
                collect_distinct_values(affected_dates_df, "date_key")
            )
        self._unapplied.write({})

    def report(self) -> DataFrame:
        """Summarize rows loaded by the last release and rows still quarantined, per fact table and source ID."""
        customer_keys_df = build_key_lookup(
            self._warehouse.read_all([DIM_CUSTOMER]), "customer_key"
        )
        grouped_outcomes = union_all(self._outcomes(fact) for fact in FACTS).groupBy(
            "fact_name", "source_id"
        )
        totals_df = grouped_outcomes.agg(
            F.count("amount").alias("released_rows"),
            count_if(isnull("amount")).alias("quarantined_rows"),
            money_total("amount").alias("released_amount"),
            *(
                F.max(name).alias(name)
                for name in ("customer_key", "date_key", "is_flagged")
            ),
        )
        report_df = lookup(totals_df, customer_keys_df, "customer_key").withColumn(
            "customer_key", col("customer_id")
        )
        return report_df.drop("customer_id").withColumnRenamed(
            "customer_key", "source_customer_id"
        )

    def _judge_dimension(
        self, source: Source, table: Table, scratch: Scratch
    ) -> DataFrame:
        """Stage the unloaded rows, and return the keys of all rows that are valid in ``source``."""
        key_columns = [table.id_column, *table.natural_key]
        df = validated(
            SourceInputs(self._warehouse.spark, source).rows_of(table),
            table,
            self._warehouse.calendar,
        )
        df = scratch.store(
            lookup(
                df, self._warehouse.read(table).select(*key_columns), table.natural_key
            )
        )
        released_df = self._stage(
            table, df.filter(isnull(table.id_column)).drop(table.id_column), scratch
        )
        return (
            filter_accepted_rows(df)
            .filter(isnotnull(table.id_column))
            .select(*key_columns)
            .union(released_df.select(*key_columns))
        )

    def _judge_fact(
        self,
        source: Source,
        fact: Table,
        dimensions: Mapping[str, DataFrame],
        scratch: Scratch,
    ) -> None:
        spark, (source_table, source_id, _) = self._warehouse.spark, _FACT_SOURCES[fact]
        source_df = read_table(spark, source, source_table)
        unloaded_df = scratch.store(
            source_df.join(self._warehouse.read(fact), source_id, "left_anti")
        )
        if fact is FACT_TRANSACTIONS:
            # For partially loaded orders, reprocess only the quarantined lines.
            quarantined_df = (
                self._warehouse.quarantine.read(fact.name)
                .select(*LINE_KEY)
                .join(unloaded_df, source_id, "left_anti")
            )
            orders_df = scratch.store(
                unloaded_df.unionByName(
                    source_df.join(quarantined_df, source_id, "left_semi")
                )
            )
            lines_df = scratch.store(
                SourceInputs.of_orders(spark, source, orders_df).rows_of(
                    fact, dimensions
                )
            )
            df = lookup(lines_df, quarantined_df, LINE_KEY, "left_semi").union(
                lookup(lines_df, unloaded_df, source_id, "left_semi")
            )
        else:
            df = SourceInputs(
                spark,
                with_table_overrides(spark, source, **{source_table: unloaded_df}),
            ).rows_of(fact, dimensions)
        self._stage(
            fact, scratch.store(validated(df, fact, self._warehouse.calendar)), scratch
        )

    def _stage(
        self, table: Table, validated_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        self._rejected.replace(table.name, filter_rejected_rows(validated_df))
        keyed_df = assign_next_surrogate_keys(
            filter_accepted_rows(validated_df),
            table,
            self._warehouse.read(table),
            scratch,
        )
        return self._released.replace(
            table.name, cast_to_schema(keyed_df, table.fields)
        )

    def _outcomes(self, fact: Table) -> DataFrame:
        _, source_id, amount_expr = _FACT_SOURCES[fact]
        released_df = self._warehouse.read(fact).join(
            self._released.read(fact.name), fact.id_column, "left_semi"
        )
        key_exprs = (f"'{fact.name}' AS fact_name", f"{source_id} AS source_id")
        return union_all(
            [
                released_df.selectExpr(
                    *key_exprs,
                    f"{amount_expr} AS amount",
                    "customer_key",
                    "date_key",
                    "is_flagged",
                ),
                self._warehouse.quarantine.read(fact.name).selectExpr(*key_exprs),
            ]
        )


def release_quarantined_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append corrected source rows to a fully loaded warehouse, and report released and still quarantined rows."""
    release = QuarantineRelease(
        finished_warehouse(spark, source, target, despite="release")
    )
    release.run(corrected_source(spark, source))
    return release.report()
