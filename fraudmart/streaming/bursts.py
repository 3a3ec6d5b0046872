"""Sessionize orders into per-device bursts. A late order may extend or merge bursts at any time.

Orders are pre-aggregated by device, customer and time slot. The slot length equals the session gap, so each slot
belongs to a single burst and sessionization can run on slots instead of orders. The size of a device's window
partition is therefore bounded by the time range, regardless of its order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from fraudmart.functions.dates import epoch_minute
from fraudmart.functions.measures import money_total
from fraudmart.functions.nulls import all_not_null
from fraudmart.operators.grouping import collect_distinct_values
from fraudmart.operators.joins import lookup
from fraudmart.operators.upserts import KeyedTable
from fraudmart.schemas.table import MONEY_TOTAL_TYPE
from fraudmart.storage.folder import TableFolder
from fraudmart.storage.scratch import Scratch
from fraudmart.streaming.writer import build_checkpointed_writer

_TABLE = "device_bursts"
_DEVICE_COLUMN = "device_fingerprint"
_SPAN_SCHEMA = (
    "device_fingerprint string, burst_start timestamp_ntz, burst_end timestamp_ntz"
)
_BURST_SCHEMA = f"{_SPAN_SCHEMA}, order_count bigint, customer_count bigint, flagged_orders bigint, amount {MONEY_TOTAL_TYPE}"
_SLOT_SCHEMA = (
    f"{_SPAN_SCHEMA}, slot bigint, customer_id bigint, batch bigint, "
    f"order_count bigint, flagged_orders bigint, amount {MONEY_TOTAL_TYPE}"
)

# Slots and bursts are partitioned by period. The rare bursts longer than a period go to a dedicated partition, so
# any burst near a slot is in that partition, the slot's period or an adjacent period.
_SLOTS_PER_PERIOD = 168
_LONG_BURST_PARTITION = -(2**62)


def start_device_bursts(
    orders: DataFrame,
    target: str,
    gap_minutes: int = 60,
    interval: str | None = None,
    compact_every: int = 1,
) -> StreamingQuery:
    """Detect runs of two or more orders from a device that are at most ``gap_minutes`` apart.

    Each batch reads only the partitions near its own orders and replaces the bursts it extends or merges. With
    frequent triggers, increase ``compact_every`` to compact the table only after that many batches.
    ``gap_minutes`` must not change for a given target.
    """
    folder = TableFolder(orders.sparkSession, target)
    slot_key = [_DEVICE_COLUMN, "slot", "customer_id", "batch"]
    period_expr = f"floor(slot / {_SLOTS_PER_PERIOD})"
    slots_table = KeyedTable(
        folder,
        "device_slots",
        _SLOT_SCHEMA,
        slot_key,
        period_expr,
        compact_every=8 * compact_every,
    )
    bursts_table = _table(orders.sparkSession, target, compact_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch() as scratch:
            new_slots = scratch.store(
                _aggregate_by_slot(batch_df, gap_minutes).withColumn(
                    "batch", lit(batch_id).cast("bigint")
                )
            )
            slot_changes = slots_table.prepare(new_slots)
            slots_table.commit(slot_changes)

            candidate_slots = new_slots.selectExpr(
                _DEVICE_COLUMN, "explode(array(slot - 1, slot, slot + 1)) AS slot"
            )
            candidate_bursts = bursts_table.read(
                {
                    _LONG_BURST_PARTITION,
                    *(
                        partition + offset
                        for partition in slot_changes.parts
                        for offset in (-1, 0, 1)
                    ),
                }
            )
            matched_bursts = lookup(
                _explode_slots(candidate_bursts),
                candidate_slots,
                [_DEVICE_COLUMN, "slot"],
                "left_semi",
            )
            replaced_bursts = scratch.store(matched_bursts.drop("slot").distinct())

            # These slots fully cover every burst the batch affects and do not overlap any other burst.
            affected_slots = candidate_slots.union(
                _explode_slots(replaced_bursts).select(_DEVICE_COLUMN, "slot")
            )
            stored_slots = slots_table.read(
                collect_distinct_values(
                    affected_slots.selectExpr(f"{period_expr} AS period"), "period"
                )
            )
            recomputed_bursts = _sessionize_bursts(
                lookup(
                    stored_slots, affected_slots, [_DEVICE_COLUMN, "slot"], "left_semi"
                ),
                gap_minutes,
            )
            bursts_table.upsert(
                recomputed_bursts.filter("order_count > 1"), removed=replaced_bursts
            )

    projected_orders = orders.select(
        _DEVICE_COLUMN, "customer_id", "order_date", "net_amount", "is_flagged"
    )
    return (
        build_checkpointed_writer(
            projected_orders.filter(all_not_null(_DEVICE_COLUMN)),
            target,
            _TABLE,
            interval,
        )
        .foreachBatch(process_batch)
        .start()
    )


def read_device_bursts(spark: SparkSession, target: str) -> DataFrame:
    """Read the current bursts, including those that may still be extended."""
    return _table(spark, target).read().drop("first_slot", "last_slot")


def _aggregate_by_slot(orders: DataFrame, gap_minutes: int) -> DataFrame:
    slot = floor(epoch_minute("order_date") / gap_minutes).alias("slot")
    return orders.groupBy(_DEVICE_COLUMN, slot, "customer_id").agg(
        F.min("order_date").alias("burst_start"),
        F.max("order_date").alias("burst_end"),
        count("*").alias("order_count"),
        count_if("is_flagged").alias("flagged_orders"),
        money_total("net_amount").alias("amount"),
    )


def _explode_slots(bursts: DataFrame) -> DataFrame:
    return bursts.withColumn("slot", explode(sequence("first_slot", "last_slot")))


def _sessionize_bursts(slots: DataFrame, gap_minutes: int) -> DataFrame:
    time_bounds = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
    ]
    device_window = Window.partitionBy(_DEVICE_COLUMN).orderBy("slot")
    session_cutoff = lag("burst_end").over(device_window) + expr(
        f"INTERVAL {gap_minutes:d} MINUTES"
    )
    burst_ids = (
        slots.groupBy(_DEVICE_COLUMN, "slot")
        .agg(*time_bounds)
        .withColumn("follows_gap", col("burst_start") > session_cutoff)
        .select(
            _DEVICE_COLUMN,
            "slot",
            count_if("follows_gap").over(device_window).alias("burst"),
        )
    )
    bursts = lookup(slots, burst_ids, [_DEVICE_COLUMN, "slot"], "inner").groupBy(
        _DEVICE_COLUMN, "burst"
    )
    return bursts.agg(
        *time_bounds,
        F.sum("order_count").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("flagged_orders").alias("flagged_orders"),
        money_total("amount").alias("amount"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    ).drop("burst")


def _table(spark: SparkSession, target: str, compact_every: int = 1) -> KeyedTable:
    is_short = f"last_slot - first_slot < {_SLOTS_PER_PERIOD}"
    partition_expr = f"IF({is_short}, floor(first_slot / {_SLOTS_PER_PERIOD}), {_LONG_BURST_PARTITION})"
    schema = f"{_BURST_SCHEMA}, first_slot bigint, last_slot bigint"
    return KeyedTable(
        TableFolder(spark, target),
        _TABLE,
        schema,
        [_DEVICE_COLUMN, "burst_start"],
        partition_expr,
        compact_every,
    )
