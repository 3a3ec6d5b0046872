"""Test refresh behaviour on interruptions, failures, reruns and invalid input."""

import pytest
from fraudmart.plans.catalog import create_catalog_tables, register_tables
from fraudmart.plans.loads import load_dim_customer
from fraudmart.plans.warehouse import Warehouse
from fraudmart.schemas.shop import SHOP_TABLES
from fraudmart.schemas.star import FACT_TRANSACTIONS, STAR_TABLES
from tests.shops import make_three_order_shop, write_shop
from tests.support import get_file_mtimes, rows_of


@pytest.fixture
def shop(tmp_path):
    return write_shop(tmp_path / "shop", make_three_order_shop())


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


def make_flaky(func, num_failures):
    """Wrap ``func`` so its first ``num_failures`` calls fail. The wrapper's ``calls`` list records every attempt."""

    def wrapper(*args, **kwargs):
        wrapper.calls.append(args)
        if len(wrapper.calls) <= num_failures:
            raise OSError("storage is away")
        return func(*args, **kwargs)

    wrapper.calls = []
    return wrapper


def test_single_table_load_marks_refresh_incomplete(spark, shop, target):
    warehouse = Warehouse(spark, target)
    warehouse.progress.record("finished run", pending=[])
    assert warehouse.progress.is_complete()
    load_dim_customer(spark, shop, target)
    assert not warehouse.progress.is_complete()


def test_truncated_progress_file_is_treated_as_incomplete(spark, tmp_path):
    # Simulate a progress file truncated by an interrupted write.
    (tmp_path / "_refresh.json").write_text('{"run": "a", "pend')
    assert not Warehouse(spark, str(tmp_path)).progress.is_complete()


def test_catalog_setup_is_idempotent_and_does_not_modify_source(spark, shop):
    source_mtimes = get_file_mtimes(shop)
    create_catalog_tables(spark, shop, namespace="fresh")
    summary_df = create_catalog_tables(spark, shop, namespace="fresh")

    row_counts = {name: len(rows) for name, rows in make_three_order_shop().items()}
    expected = [
        ("source", name, len(table.fields), row_counts.get(name, 0))
        for name, table in SHOP_TABLES.items()
    ]
    expected += [
        ("warehouse", name, len(table.fields), 0) for name, table in STAR_TABLES.items()
    ]
    assert rows_of(summary_df.drop("table_comment")) == sorted(expected)
    assert all(comment for (comment,) in rows_of(summary_df, "table_comment"))
    assert get_file_mtimes(shop) == source_mtimes
