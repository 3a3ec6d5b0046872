"""Test the invalid rows that data quality checks write alongside their reports."""

import json

import pytest

from fraudmart.quality import checks, orders
from fraudmart.storage.folder import TableFolder
from tests.shops import make_records, make_three_order_shop, write_shop
from tests.support import rows_of


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    shop_data = make_three_order_shop()
    # The email addresses are synthetic test data.
    for customer, email in zip(
        shop_data["customers"], ("a@example.test", "A@example.test", "a@example.test")
    ):
        customer["email"] = email
    shop_data["shop_orders"][0] |= {
        "shipping_city": None,
        "is_flagged": None,
        "order_date": "2024-12-31 23:59:59",
    }
    shop_data["shop_orders"][1] |= {"customer_id": 9, "total_amount": 10**10}
    shop_data["order_items"][0] |= {"quantity": 0, "order_id": 7, "product_id": 7}
    shop_data["promo_usage"] = make_records(
        "usage_id promo_id order_id", (1, None, 100), (2, None, 100)
    )
    return write_shop(tmp_path_factory.mktemp("faulty"), shop_data)


@pytest.mark.parametrize(
    "check, table, expected",
    [
        (
            checks.check_required_values,
            "missing_values",
            [
                ("shop_orders", "missing:is_flagged", 100),
                ("shop_orders", "missing:shipping_city", 100),
            ],
        ),
        (
            checks.check_value_ranges,
            "values_out_of_range",
            [
                ("order_items", "out_of_range:quantity", 1),
                ("shop_orders", "out_of_range:order_date", 100),
            ],
        ),
        (
            checks.check_unique_keys,
            "repeated_keys",
            [("customers", "repeated:email", 1), ("customers", "repeated:email", 3)],
        ),
        (
            checks.check_references,
            "missing_parents",
            [
                ("order_items", "unmatched:order_id", 1),
                ("order_items", "unmatched:product_id", 1),
                ("shop_orders", "unmatched:customer_id", 101),
            ],
        ),
    ],
)
def test_check_writes_each_invalid_row_with_violated_rule(
    spark, faulty, tmp_path, check, table, expected
):
    check(spark, faulty, str(tmp_path))
    findings = rows_of(TableFolder(spark, str(tmp_path)).read(table))
    assert [
        (name, rule, next(iter(json.loads(row).values())))
        for name, rule, row in findings
    ] == expected


def test_nonconforming_orders_are_written_with_original_values(spark, faulty, tmp_path):
    orders.conform_order_types(spark, faulty, str(tmp_path))
    nonconforming_df = TableFolder(spark, str(tmp_path)).read("misfit_orders")
    assert rows_of(nonconforming_df, "order_id", "total_amount", "misfits") == [
        (101, 10**10, "total_amount")
    ]
