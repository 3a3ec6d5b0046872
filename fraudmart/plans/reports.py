"""Data quality reports for a loaded warehouse. They fail on missing tables, but never on data values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
)

from fraudmart.functions.measures import money_total
from fraudmart.operators.grouping import count_table_rows
from fraudmart.operators.joins import lookup, union_all
from fraudmart.plans.summary import FAKE_REVIEW, REFUND_ABUSE, TRANSACTION_FRAUD
from fraudmart.schemas import Table
from fraudmart.schemas.star import (
    DAILY_SUMMARY,
    FACT_REFUNDS,
    FACT_REVIEWS,
    FACT_TRANSACTIONS,
    STAR_TABLES,
)

Tables = Mapping[str, DataFrame]

# Columns the quality report reads from each fact table; the other tables only need row counts.
_MEASURES_BY_TABLE = {
    "fact_transactions": ("is_flagged AS flagged_transaction", "net_amount"),
    "fact_reviews": ("is_flagged AS flagged_review", "device_key AS review_device"),
    "fact_refunds": ("date_key AS refund_day", "refund_to_different_account"),
}


def quality_report(tables: Tables) -> DataFrame:
    """Return one row with the row counts of all ten tables and six fraud indicators, scanning each table once."""
    combined_df = union_all(
        tables[name].selectExpr(f"{tag} AS tag", *_MEASURES_BY_TABLE.get(name, ()))
        for tag, name in enumerate(STAR_TABLES)
    )
    return combined_df.selectExpr(
        *(f"count_if(tag = {tag}) AS {name}" for tag, name in enumerate(STAR_TABLES)),
        "count_if(flagged_transaction) AS flagged_transactions",
        "count_if(flagged_review) AS flagged_reviews",
        "count(review_device) AS reviews_with_device",
        "coalesce(concat(min(refund_day), ' to ', max(refund_day)), 'None to None') AS refund_date_range",
        "count_if(refund_to_different_account) AS refunds_to_diff_account",
        "CAST(coalesce(sum(net_amount), 0) AS DOUBLE) AS total_revenue",
    )


def count_loaded_and_quarantined_rows(
    report_df: DataFrame, quarantine_tables: Tables
) -> DataFrame:
    """Return ``loaded_rows`` (taken from the quality report) and ``quarantined_rows`` for each table."""
    loaded_counts_df = report_df.unpivot(
        [], list(STAR_TABLES), "table_name", "loaded_rows"
    )
    quarantined_counts_df = count_table_rows(quarantine_tables).withColumnRenamed(
        "row_count", "quarantined_rows"
    )
    return loaded_counts_df.join(quarantined_counts_df, "table_name", "left").fillna(0)


def count_rule_violations(quarantine_tables: Tables) -> DataFrame:
    """Count rejected rows per table and rule. A row is counted once for each rule it violates."""
    violations_df = union_all(
        df.select(
            lit(name).alias("table_name"), explode("broken_rules").alias("rule_name")
        )
        for name, df in quarantine_tables.items()
    )
    return violations_df.groupBy("table_name", "rule_name").agg(
        count("*").alias("quarantined_rows")
    )


def audit_fact_tables(tables: Tables) -> DataFrame:
    """Compute control totals per fact table to detect missing, duplicate or stale rows.

    In a consistent warehouse, ``fact_rows``, ``distinct_ids`` and ``summary_total`` are equal and there are
    no orphaned foreign keys.
    """
    return union_all(
        [
            _audit_fact_table(
                tables, FACT_TRANSACTIONS, TRANSACTION_FRAUD, "net_amount"
            ),
            _audit_fact_table(tables, FACT_REVIEWS, FAKE_REVIEW, "0"),
            _audit_fact_table(tables, FACT_REFUNDS, REFUND_ABUSE, "refund_amount"),
        ]
    )


def _audit_fact_table(
    tables: Tables, fact: Table, fraud_type: str, amount_expr: str
) -> DataFrame:
    fact_df = tables[fact.name].withColumn("unresolved", lit(False))
    for fk in (field for field in fact.fields if field.parent):
        parent_keys_df = tables[fk.parent].selectExpr(
            f"{STAR_TABLES[fk.parent].id_column} AS {fk.name}", "1 AS found"
        )
        is_orphaned = expr(f"unresolved OR ({fk.name} IS NOT NULL AND found IS NULL)")
        fact_df = (
            lookup(fact_df, parent_keys_df, fk.name)
            .withColumn("unresolved", is_orphaned)
            .drop("found")
        )
    summary_df = (
        tables[DAILY_SUMMARY.name]
        .filter(col("fraud_type") == fraud_type)
        .select("total_transactions")
    )
    return union_all([fact_df, summary_df]).agg(
        lit(fact.name).alias("fact_name"),
        count("unresolved").alias("fact_rows"),
        count_distinct(fact.id_column).alias("distinct_ids"),
        count_if("is_flagged").alias("flagged_rows"),
        money_total(expr(amount_expr)).alias("amount"),
        count_if("unresolved").alias("unresolved_rows"),
        coalesce(F.sum("total_transactions"), lit(0)).alias("summary_total"),
    )
