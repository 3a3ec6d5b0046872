"""Incremental loads that update stored tables from batches of new rows, as an alternative to a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when

from fraudmart.functions.dates import date_key
from fraudmart.functions.measures import FRAUD_STATS_SCHEMA
from fraudmart.functions.signals import city_or_unknown
from fraudmart.operators.grouping import collect_distinct_values, fraud_stats
from fraudmart.operators.ordering import with_global_row_number
from fraudmart.operators.upserts import KeyedTable
from fraudmart.plans.dimensions import best_registrations
from fraudmart.storage.folder import TableFolder
from fraudmart.storage.scratch import Scratch, materialize

_BUCKET_EXPR_TEMPLATE = "pmod(xxhash64(device_fingerprint), {})"


class DailyOrderFraud:
    """Order fraud statistics by day and city, partitioned by day, with a ledger of processed orders."""

    _TABLE = "daily_order_fraud"
    _LEDGER = "counted_orders"

    def __init__(self, spark: SparkSession, target: str | None = None):
        self._folder = TableFolder(spark, target)

    def read(self) -> DataFrame:
        df = self._folder.read_or_create(
            self._TABLE, f"city string, {FRAUD_STATS_SCHEMA}, date_key int"
        )
        return df.select("date_key", *df.drop("date_key").columns)

    def merge(self, batch: DataFrame) -> None:
        """Aggregate new orders by order date, including late arrivals, and overwrite only the affected partitions.

        Partitions are recomputed from the ledger rather than incremented, and the ledger is appended to last.
        The merge is therefore idempotent, and replaying a batch recovers from an interruption at any point.
        """
        orders = batch.select(
            "order_id",
            date_key("order_date").alias("date_key"),
            city_or_unknown("shipping_city").alias("city"),
            "net_amount",
            "is_flagged",
        ).withColumn("month", expr("CAST(date_key DIV 100 AS INT)"))
        ledger = self._folder.read_or_create(self._LEDGER, orders.schema)

        processed_orders = _filter_by_date_keys(
            ledger, collect_distinct_values(orders, "date_key")
        )
        new_orders = materialize(
            orders.join(processed_orders, "order_id", "left_anti").dropDuplicates(
                ["order_id"]
            )
        )
        date_keys = collect_distinct_values(new_orders, "date_key")
        if not date_keys:
            return
        daily_stats = fraud_stats(
            _filter_by_date_keys(ledger, date_keys).unionByName(new_orders),
            ["date_key", "city"],
        )
        self._folder.replace_partitions(self._TABLE, daily_stats, "date_key", date_keys)
        new_orders.write.parquet(
            self._folder.path(self._LEDGER), mode="append", partitionBy="month"
        )


class DeviceRegistry:
    """A table of the top-ranked registration for each fingerprint, with a stable ``device_key``.

    ``change_type`` is the row's status relative to the initial load: ``unchanged``, ``updated`` or ``inserted``.
    """

    _SCHEMA = (
        "device_key bigint, device_fingerprint string, source_device_id bigint, device_type string, "
        "ip_address string, is_flagged boolean, change_type string"
    )

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        buckets: int = 16,
        compact_every: int = 8,
    ):
        """Open the registry, with fingerprints hashed into ``buckets``. The first merge fixes the bucket count.

        A merge writes only changed rows. The buckets are compacted every ``compact_every`` merges.
        """

        def open_table(num_buckets: int) -> KeyedTable:
            bucket_expr = _BUCKET_EXPR_TEMPLATE.format(num_buckets)
            return KeyedTable(
                folder,
                "device_registry",
                self._SCHEMA,
                ["device_fingerprint"],
                bucket_expr,
                compact_every,
            )

        folder = TableFolder(spark, target)
        self._buckets = open_table(buckets).note().get("buckets", buckets)
        self._table = open_table(self._buckets)

    def read(self) -> DataFrame:
        return self._table.read()

    def compact(self) -> None:
        """Compact deltas into the base files now, for consumers that read the files directly."""
        self._table.compact()

    def merge(self, registrations: DataFrame, initial: bool = False) -> None:
        """Upsert registrations that outrank the stored ones, assigning sequential keys to new fingerprints.

        Only the batch's buckets are read, and for a small batch Spark filters them without a shuffle.
        """
        with Scratch() as scratch:
            incoming = scratch.store(
                best_registrations(registrations, "ip_address", "is_flagged")
            )
            buckets = collect_distinct_values(
                incoming.selectExpr(
                    f"{_BUCKET_EXPR_TEMPLATE.format(self._buckets)} AS bucket"
                ),
                "bucket",
            )
            stored = self._table.read(buckets)
            matched = stored.join(
                incoming.select("device_fingerprint"), "device_fingerprint", "left_semi"
            ).selectExpr(
                "device_fingerprint",
                "device_key",
                "change_type",
                "named_struct('untyped', device_type IS NULL, 'id', source_device_id) AS held_rank",
            )
            upserts = incoming.join(matched, "device_fingerprint", "left").filter(
                "device_key IS NULL OR named_struct('untyped', device_type IS NULL, 'id', device_id) < held_rank"
            )
            # New fingerprints sort first, so their row numbers are contiguous from 1.
            numbered = with_global_row_number(
                upserts,
                [isnotnull("device_key"), "device_fingerprint"],
                "place",
                scratch,
            )
            self._upsert(numbered, initial)
        if initial:
            self.compact()

    def _upsert(self, upserts: DataFrame, initial: bool) -> None:
        last_key = self._table.note().get("last_key", 0)
        change_type = (
            when(isnull("device_key"), "unchanged" if initial else "inserted")
            .when(col("change_type") == "inserted", "inserted")
            .otherwise("updated")
        )
        changes = upserts.select(
            coalesce("device_key", col("place") + last_key).alias("device_key"),
            col("device_id").alias("source_device_id"),
            *("device_fingerprint", "device_type", "ip_address", "is_flagged"),
            change_type.alias("change_type"),
        )
        metadata = {
            "buckets": self._buckets,
            "last_key": last_key + upserts.filter("device_key IS NULL").count(),
        }
        self._table.commit(self._table.prepare(changes), metadata)


def _filter_by_date_keys(ledger: DataFrame, date_keys: list[int]) -> DataFrame:
    return ledger.filter(
        col("month").isin({key // 100 for key in date_keys})
        & col("date_key").isin(date_keys)
    )
