"""Test order correction merges and quarantine release against full loads and hand-computed results."""

import pytest

from fraudmart.definitions import load_sql_definition
from fraudmart.operators.upserts import KeyedTable, difference
from fraudmart.plans import transaction_merge
from fraudmart.plans.facts import with_natural_keys
from fraudmart.plans.release import release_quarantined_rows
from fraudmart.plans.transaction_merge import TransactionMerge
from fraudmart.plans.warehouse import Warehouse
from fraudmart.quality.checks import check_warehouse_constraints
from fraudmart.schemas.star import (
    DIM_LOCATION,
    DIMENSIONS,
    FACT_TRANSACTIONS,
    STAR_TABLES,
)
from fraudmart.sources.shop import read_tables
from tests.shops import make_three_order_shop, write_shop
from tests.support import assert_matches_sql, get_file_mtimes, rows_of, run_sql

CORRECTED_ORDERS_CTE = (
    f"WITH shop_orders AS ({load_sql_definition('corrected_orders')})"
)


def make_correction(row, correction_id, **changes):
    return (
        row
        | {
            "correction_id": correction_id,
            "corrected_at": f"2025-02-{correction_id:02}",
        }
        | changes
    )


def test_incremental_merge_matches_full_load_of_corrected_orders(spark, awkward):
    orders, corrections = read_tables(
        spark, awkward, "shop_orders", "order_corrections"
    )
    merger = TransactionMerge(spark)
    for parity in (0, 1):
        merger.merge(
            awkward,
            orders.filter(f"order_id & 1 = {parity}"),
            corrections.filter(f"correction_id & 1 = {parity}"),
        )

    tables = merger.warehouse.read_all([*DIMENSIONS, FACT_TRANSACTIONS])
    fact = with_natural_keys(tables["fact_transactions"], FACT_TRANSACTIONS, tables)
    for table, df in [
        (FACT_TRANSACTIONS, fact),
        *((table, tables[table.name]) for table in DIMENSIONS),
    ]:
        full_load_sql = f"SELECT * EXCLUDE ({table.id_column}) FROM ({load_sql_definition(f'load_{table.name}')})"
        assert_matches_sql(
            df.drop(table.id_column), awkward, f"{CORRECTED_ORDERS_CTE} {full_load_sql}"
        )
        assert df.select(table.id_column).distinct().count() == df.count()
    line_count = run_sql(
        awkward,
        f"{CORRECTED_ORDERS_CTE} FROM ({load_sql_definition('extract_transactions')})",
    ).num_rows
    assert (
        merger.warehouse.quarantine.read("fact_transactions").count()
        == line_count - fact.count()
    )


def test_quarantine_round_trip_preserves_surrogate_keys_and_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    shop_data = make_three_order_shop()
    # Order 100 supplies Jakarta's coordinates. Invalid coordinates quarantine the city and both of its orders.
    first_order = shop_data["shop_orders"][0]
    shop_data["order_corrections"] = [
        make_correction(first_order, 1, shipping_lat="999.9999999"),
        make_correction(first_order, 2, order_date="2025-01-09 09:00"),
    ]
    shop = write_shop(tmp_path / "shop", shop_data)
    target = tmp_path / "target"
    orders, corrections = read_tables(spark, shop, "shop_orders", "order_corrections")

    def merge_batch(condition):
        merger = TransactionMerge(spark, str(target))
        merger.merge(shop, orders, corrections.filter(condition))
        fact_rows = rows_of(
            merger.warehouse.read(FACT_TRANSACTIONS),
            "transaction_id",
            "date_key",
            "location_key",
        )
        return fact_rows, rows_of(
            merger.warehouse.read(DIM_LOCATION), "location_id", "city"
        )

    merge_batch("false")
    unaffected_mtimes = get_file_mtimes(
        target / "fact_transactions" / "date_key=20250104"
    )
    assert merge_batch("correction_id = 1") == (
        [(3, 20250104, 2), (4, 20250104, 2)],
        [(2, "Pontianak")],
    )
    quarantine = Warehouse(spark, str(target)).quarantine
    assert rows_of(
        quarantine.read("fact_transactions"), "order_id", "broken_rules"
    ) == [(order_id, ["unmatched:location_key"]) for order_id in (100, 100, 101)]

    def fail_on_fact_commit(table, delta, commit=KeyedTable.commit):
        return 1 / 0 if table._name == "fact_transactions" else commit(table, delta)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "commit", fail_on_fact_commit)
        merge_batch("correction_id = 2")
    expected_facts = [
        (1, 20250109, 1),
        (2, 20250109, 1),
        (3, 20250104, 2),
        (4, 20250104, 2),
        (5, 20250101, 1),
    ]
    assert merge_batch("correction_id = 2") == (
        expected_facts,
        [(1, "Jakarta"), (2, "Pontianak")],
    )
    assert (
        quarantine.read("fact_transactions").isEmpty()
        and quarantine.read("dim_location").isEmpty()
    )
    assert (
        get_file_mtimes(target / "fact_transactions" / "date_key=20250104")
        == unaffected_mtimes
    )

    all_mtimes = get_file_mtimes(target)
    merge_batch("true")
    assert get_file_mtimes(target) == all_mtimes


def test_new_order_lines_are_inserted_without_change_detection(
    spark, tmp_path, monkeypatch
):
    shop = write_shop(tmp_path / "shop", make_three_order_shop())
    compared_row_counts = []

    def spy_on_difference(before, after):
        if "transaction_id" in after.columns:
            compared_row_counts.append(before.count() + after.count())
        return difference(before, after)

    monkeypatch.setattr(transaction_merge, "difference", spy_on_difference)
    merger = TransactionMerge(spark)
    merger.merge(shop, *read_tables(spark, shop, "shop_orders", "order_corrections"))
    assert merger.warehouse.read(
        FACT_TRANSACTIONS
    ).count() == 5 and compared_row_counts == [0]
