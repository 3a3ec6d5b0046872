"""Test incremental merges of batches into stored tables."""

import pytest
from pyspark.sql.functions import col

from fraudmart.definitions import load_sql_definition
from fraudmart.functions.dates import date_key
from fraudmart.functions.signals import city_or_unknown
from fraudmart.operators.grouping import fraud_stats
from fraudmart.operators.upserts import KeyedTable
from fraudmart.plans.incremental import DailyOrderFraud, DeviceRegistry
from fraudmart.sources.shop import read_table
from fraudmart.storage.folder import TableFolder
from tests.shops import make_records, make_three_order_shop, write_shop
from tests.support import (
    get_file_mtimes,
    get_executed_plan,
    rows_of,
    fetch_sorted_sql_rows,
)


def compute_full_batch_stats(orders):
    keys = [
        date_key("order_date").alias("date_key"),
        city_or_unknown("shipping_city").alias("city"),
    ]
    return rows_of(fraud_stats(orders, keys))


def test_overlapping_late_batches_match_full_recompute(spark, awkward, as_if_huge):
    orders = read_table(spark, awkward, "shop_orders")
    table = DailyOrderFraud(spark)
    for condition in ("false", "order_id > 200", "order_id BETWEEN 100 AND 250"):
        table.merge(orders.filter(condition))
    table.merge(orders.union(orders))
    assert rows_of(table.read()) == compute_full_batch_stats(orders)


def test_merge_rewrites_only_partitions_with_new_orders(spark, tmp_path):
    orders = read_table(
        spark, write_shop(tmp_path / "shop", make_three_order_shop()), "shop_orders"
    )
    table = DailyOrderFraud(spark, str(tmp_path / "target"))
    table.merge(orders.filter("order_id != 101"))
    unaffected_partition = (
        tmp_path / "target" / "daily_order_fraud" / "date_key=20250104"
    )
    unaffected_mtimes = get_file_mtimes(unaffected_partition)

    table.merge(orders)
    assert get_file_mtimes(unaffected_partition) == unaffected_mtimes
    assert rows_of(table.read()) == compute_full_batch_stats(orders)

    all_mtimes = get_file_mtimes(tmp_path / "target")
    table.merge(orders)
    assert get_file_mtimes(tmp_path / "target") == all_mtimes


def test_replaying_batch_recovers_interrupted_merge(spark, tmp_path, monkeypatch):
    orders = read_table(
        spark, write_shop(tmp_path / "shop", make_three_order_shop()), "shop_orders"
    )
    table = DailyOrderFraud(spark)
    table.merge(orders.filter("order_id = 100"))
    replace_partitions = TableFolder.replace_partitions

    def replace_and_fail(*args):
        replace_partitions(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableFolder, "replace_partitions", replace_and_fail)
        table.merge(orders.filter("order_id != 100"))
    table.merge(orders.filter("order_id != 100"))
    assert rows_of(table.read()) == compute_full_batch_stats(orders)


def test_higher_priority_registrations_update_devices_and_preserve_keys(
    spark, tmp_path
):
    devices = make_records(
        "device_id device_fingerprint device_type os",
        (5, "b", None, "first"),
        (6, "d", "mobile", "first"),
        (7, "b", "tablet", "second"),
        (1, "d", None, "second"),
        (8, "c", None, "second"),
        (9, "a", None, "second"),
        (2, "c", None, "third"),
    )
    devices_df = read_table(
        spark,
        write_shop(tmp_path / "shop", {"customer_devices": devices}),
        "customer_devices",
    )
    registry = DeviceRegistry(spark, str(tmp_path / "target"))
    registry.merge(devices_df.filter("os = 'first'"), initial=True)
    initial_mtimes = get_file_mtimes(tmp_path / "target" / "device_registry")
    for batch in ("second", "third"):
        DeviceRegistry(spark, str(tmp_path / "target"), buckets=5).merge(
            devices_df.filter(col("os") == batch)
        )
    assert get_file_mtimes(tmp_path / "target" / "device_registry") == initial_mtimes

    assert rows_of(
        registry.read(),
        "device_key",
        "device_fingerprint",
        "source_device_id",
        "change_type",
    ) == [
        (1, "b", 7, "updated"),
        (2, "d", 6, "unchanged"),
        (3, "a", 9, "inserted"),
        (4, "c", 2, "inserted"),
    ]
    registry.compact()
    compacted_mtimes = get_file_mtimes(tmp_path / "target" / "device_registry")
    registry.merge(devices_df)
    registry.compact()
    assert get_file_mtimes(tmp_path / "target" / "device_registry") == compacted_mtimes


def test_merge_keeps_best_registration_across_batches(spark, awkward, as_if_huge):
    devices_df = read_table(spark, awkward, "customer_devices")
    registry = DeviceRegistry(spark)
    registry.merge(devices_df.filter("device_id > 40"), initial=True)
    registry.merge(devices_df.filter("device_id <= 40"))

    expected = fetch_sorted_sql_rows(
        awkward,
        f"SELECT device_fingerprint, device_id FROM ({load_sql_definition('best_registrations')})",
    )
    assert (
        rows_of(registry.read(), "device_fingerprint", "source_device_id") == expected
    )
    assert rows_of(registry.read(), "device_key") == [
        (key,) for key in range(1, len(expected) + 1)
    ]


def test_next_upsert_recovers_partition_lost_by_failed_upsert(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return KeyedTable(
            TableFolder(spark, str(tmp_path)),
            "t",
            "id int, value string",
            ["id"],
            "id DIV 10",
        )

    def delete_partition_and_fail(*args):
        for file in (tmp_path / "t" / "part=0").iterdir():
            file.unlink()
        raise OSError("stopped")

    open_table().upsert(
        spark.sql("VALUES (1, 'a'), (2, 'b'), (11, 'c') AS t(id, value)")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableFolder, "replace_partitions", delete_partition_and_fail)
        open_table().upsert(spark.sql("VALUES (2, 'changed') AS t(id, value)"))
    open_table().upsert(spark.sql("VALUES (3, 'new') AS t(id, value)"))

    assert rows_of(open_table().read()) == [
        (1, "a"),
        (2, "changed"),
        (3, "new"),
        (11, "c"),
    ]


def test_deltas_are_visible_immediately_and_compacted_at_threshold(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "id int, day int")

    table = KeyedTable(
        TableFolder(spark, str(tmp_path)),
        "t",
        "id int, day int",
        ["id"],
        "day",
        compact_every=3,
    )
    table.upsert(make_df((1, 10), (2, 20), (3, 30)))
    table.compact()
    base_mtimes = get_file_mtimes(tmp_path / "t")
    unaffected_mtimes = get_file_mtimes(tmp_path / "t" / "day=30")

    table.upsert(make_df((1, 20)), removed=make_df((1, 10), (2, 20)))
    table.upsert(make_df((2, 20)))
    assert (
        rows_of(table.read([10, 20])) == [(1, 20), (2, 20)]
        and get_file_mtimes(tmp_path / "t") == base_mtimes
    )

    table.upsert(make_df((4, 40)))
    expected = [(1, 20), (2, 20), (3, 30), (4, 40)]
    assert (
        rows_of(spark.read.parquet(str(tmp_path / "t")))
        == rows_of(table.read())
        == expected
    )
    assert get_file_mtimes(tmp_path / "t" / "day=30") == unaffected_mtimes


def test_appended_rows_are_read_without_join_and_superseded_by_later_changes(
    spark, tmp_path, as_if_huge
):
    def make_df(*rows):
        return spark.sql(f"VALUES {', '.join(map(str, rows))} AS t(id, value)")

    table = KeyedTable(
        TableFolder(spark, str(tmp_path)),
        "t",
        "id int, value string",
        ["id"],
        "id DIV 10",
        4,
    )
    table.commit(table.prepare(added=make_df((1, "a"), (2, "b"))))
    table.commit(table.prepare(added=make_df((11, "c"))))
    assert "Join" not in get_executed_plan(table.read())

    delta = table.prepare(
        make_df((2, "changed")), removed=make_df((11, "c")), added=make_df((3, "d"))
    )
    expected = [(1, "a"), (2, "changed"), (3, "d")]
    assert (
        rows_of(table.read()) == [(1, "a"), (2, "b"), (11, "c")]
        and rows_of(table.read(after=delta)) == expected
    )
    table.commit(delta)
    table.compact()
    table.upsert(make_df((11, "back")))
    assert rows_of(table.read()) == [*expected, (11, "back")]
