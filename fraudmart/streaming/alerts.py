"""Streaming alerts for diverted refunds and promotion usage limit breaches."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from fraudmart.analytics.refunds import with_diversion_flag
from fraudmart.functions.nulls import all_not_null
from fraudmart.operators.joins import union_all
from fraudmart.operators.upserts import KeyedTable
from fraudmart.schemas import Field, Table
from fraudmart.schemas.shop import REFUND_RECORDS
from fraudmart.storage.folder import TableFolder
from fraudmart.streaming.writer import (
    build_checkpointed_writer,
    start_with_rocksdb_state,
    week_partition_expr,
)

REFUND_ALERTS = Table(
    "refund_diversion_alerts",
    "One row per refund claim that is to be paid to an account other than the customer's",
    (
        *map(
            REFUND_RECORDS.field,
            ("refund_id", "customer_id", "refund_amount", "refund_to_account"),
        ),
        Field("customer_bank_account", "string"),
        *map(REFUND_RECORDS.field, ("refund_status", "created_at")),
    ),
)

_PROMO_ALERTS_TABLE_NAME = "promo_limit_alerts"
_PROMO_CUSTOMER_KEY = ["promo_id", "customer_id"]
_BREACH_SCHEMA = (
    "promo_id bigint, customer_id bigint, redemptions bigint, breach_order_id bigint"
)


def start_refund_diversion_alerts(
    refunds: DataFrame, customers: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append one alert for each refund claim payable to an account other than the customer's own.

    ``customers`` is a static DataFrame. The query is stateless, and Spark's file sink commits each batch exactly once.
    """
    alerts = (
        with_diversion_flag(refunds, customers)
        .where("is_diverted")
        .select(*REFUND_ALERTS.columns)
    )
    writer = build_checkpointed_writer(alerts, target, REFUND_ALERTS.name, interval)
    return writer.start(f"{target}/{REFUND_ALERTS.name}", format="parquet")


def read_refund_diversion_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the refund diversion alerts from all committed batches."""
    return TableFolder(spark, target).read(REFUND_ALERTS.name, REFUND_ALERTS.ddl)


def start_promo_limit_alerts(
    usage: DataFrame,
    promos: DataFrame,
    target: str,
    interval: str | None = None,
    compact_every: int = 1,
) -> StreamingQuery:
    """Upsert an alert for each customer who redeems a promotion on more orders than its per-user limit allows.

    Rows for the same order count as one redemption with the earliest timestamp, however far apart they arrive. Late
    data can change which redemption breached the limit. Limits must not change for a given target. With frequent
    triggers, increase ``compact_every`` to compact the table only after that many batches.
    """
    limits = promos.where(all_not_null("usage_limit_per_user")).selectExpr(
        "promo_id", "usage_limit_per_user AS allowed"
    )
    redemptions = usage.where(
        all_not_null(*_PROMO_CUSTOMER_KEY, "order_id", "used_at")
    ).join(limits, "promo_id")
    # As strings, timestamps keep their sort order and round-trip through pandas exactly, for any year and time zone.
    redemptions = redemptions.selectExpr(
        *_PROMO_CUSTOMER_KEY, "allowed", "order_id", "CAST(used_at AS STRING) AS used"
    )
    # dropDuplicates stores each redemption under its own state key, so per-customer state does not grow with orders.
    deduplicated = redemptions.dropDuplicates(
        [*_PROMO_CUSTOMER_KEY, "order_id"]
    ).withColumn("is_new", lit(True))
    changes = _compute_alert_changes(
        union_all([deduplicated, redemptions.withColumn("is_new", lit(False))])
    )
    changes = changes.withColumn("breach_at", col("breach_at").cast("timestamp_ntz"))

    alerts_table = _get_promo_alerts_table(usage.sparkSession, target, compact_every)
    writer = build_checkpointed_writer(
        changes, target, _PROMO_ALERTS_TABLE_NAME, interval
    ).foreachBatch(lambda batch_df, _: alerts_table.upsert(batch_df))
    return start_with_rocksdb_state(usage.sparkSession, writer.outputMode("update"))


def read_promo_limit_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the current alerts, each with the customer's ``redemptions`` count and first redemption over the limit."""
    return _get_promo_alerts_table(spark, target).read()


def _compute_alert_changes(redemptions: DataFrame) -> DataFrame:
    """Emit each new or updated alert in a batch, preceded by any previous version flagged ``is_removed``.

    The state for each promotion and customer holds a redemption count and the earliest ``limit + 1`` redemptions.
    """
    output_schema = StructType.fromDDL(
        f"{_BREACH_SCHEMA}, breach_at string, is_removed boolean"
    )

    def update_state(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        promo_id, customer_id, limit = key
        old_state = state.get if state.exists else (0, [], [])
        count = old_state[0]
        earliest_by_order = dict(zip(old_state[1], old_state[2]))
        for batch in batches:
            count += sum(batch["is_new"].tolist())
            for order_id, used_at in zip(
                batch["order_id"].tolist(), batch["used"].tolist()
            ):
                earliest_by_order[order_id] = min(
                    used_at, earliest_by_order.get(order_id, used_at)
                )
            earliest_by_order = dict(
                heapq.nsmallest(
                    max(limit, 0) + 1,
                    earliest_by_order.items(),
                    key=lambda item: item[::-1],
                )
            )
        new_state = (count, list(earliest_by_order), list(earliest_by_order.values()))
        state.update(new_state)

        alerts = [
            (promo_id, customer_id, total, order_ids[-1], timestamps[-1], is_removed)
            for (total, order_ids, timestamps), is_removed in (
                (old_state, True),
                (new_state, False),
            )
            if total > max(limit, 0)
        ]
        if alerts:
            yield pd.DataFrame(alerts, columns=output_schema.names)

    state_schema = "redemptions long, orders array<long>, times array<string>"
    grouped = redemptions.groupBy(*_PROMO_CUSTOMER_KEY, "allowed")
    return grouped.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def _get_promo_alerts_table(
    spark: SparkSession, target: str, compact_every: int = 1
) -> KeyedTable:
    schema = f"{_BREACH_SCHEMA}, breach_at timestamp_ntz"
    return KeyedTable(
        TableFolder(spark, target),
        _PROMO_ALERTS_TABLE_NAME,
        schema,
        _PROMO_CUSTOMER_KEY,
        week_partition_expr("breach_at"),
        compact_every,
    )
