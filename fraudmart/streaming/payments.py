"""Match orders to payments with a stream-stream join, regardless of which arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from fraudmart.functions.nulls import all_not_null
from fraudmart.operators.joins import union_all
from fraudmart.operators.upserts import KeyedTable
from fraudmart.schemas.shop import MONEY_TYPE
from fraudmart.storage.folder import TableFolder
from fraudmart.streaming.writer import (
    build_checkpointed_writer,
    start_with_rocksdb_state,
    week_partition_expr,
)

_TABLE = "order_payment_matches"
_ORDER_COLUMNS = ("order_id", "order_date", "net_amount")
_MATCH_SCHEMA = (
    f"order_id bigint, payment_id bigint, order_date timestamp_ntz, net_amount {MONEY_TYPE}, "
    f"paid_at timestamp_ntz, paid_amount {MONEY_TYPE}"
)


def start_payment_matching(
    orders: DataFrame,
    payments: DataFrame,
    target: str,
    hours: int = 24,
    interval: str | None = None,
    compact_every: int = 1,
) -> StreamingQuery:
    """Match each order to its successful payments made between the order time and ``hours`` later, inclusive.

    A stream-stream join emits each match as soon as both sides have arrived. An order is stored as unpaid on
    arrival, and its first match deletes that row. With frequent triggers, increase ``compact_every`` to
    compact the table only after that many batches.
    """
    projected_orders = orders.select(*_ORDER_COLUMNS)
    successful_payments = payments.filter("payment_status = 'success'").selectExpr(
        "order_id", "payment_id", "paid_at", "amount AS paid_amount"
    )
    within_payment_window = (
        f"paid_at BETWEEN order_date AND order_date + INTERVAL {hours:d} HOURS"
    )
    events = union_all(
        [
            projected_orders.join(successful_payments, "order_id").filter(
                within_payment_window
            ),
            projected_orders,
        ]
    )
    table = _table(orders.sparkSession, target, compact_every)
    writer = build_checkpointed_writer(events, target, _TABLE, interval).foreachBatch(
        lambda batch_df, _: table.upsert(_compute_match_changes(batch_df))
    )
    return start_with_rocksdb_state(orders.sparkSession, writer)


def read_payment_matches(spark: SparkSession, target: str) -> DataFrame:
    """Read all matches, plus a row with null payment columns for each order that is still unmatched."""
    return _table(spark, target).read()


def _compute_match_changes(events: DataFrame) -> DataFrame:
    """Return the changes to upsert. A match also deletes its order's unpaid row, even one from the same batch."""
    match_change = struct(
        struct("payment_id", "paid_at", "paid_amount").alias("paid"),
        lit(False).alias("is_removed"),
    )
    unpaid_change = struct(
        lit(None).alias("paid"), all_not_null("payment_id").alias("is_removed")
    )
    change_array = when(
        all_not_null("payment_id"), array(match_change, unpaid_change)
    ).otherwise(array(unpaid_change))
    changes = events.select(*_ORDER_COLUMNS, inline(change_array)).select(
        *_ORDER_COLUMNS, "paid.*", "is_removed"
    )
    return changes.groupBy(*changes.columns[:-1]).agg(
        bool_or("is_removed").alias("is_removed")
    )


def _table(spark: SparkSession, target: str, compact_every: int = 1) -> KeyedTable:
    key_columns = ["order_id", "payment_id"]
    return KeyedTable(
        TableFolder(spark, target),
        _TABLE,
        _MATCH_SCHEMA,
        key_columns,
        week_partition_expr("order_date"),
        compact_every,
    )
