"""Small shop datasets for tests. All names, accounts and malformed strings are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fraudmart.schemas import Field, Table
from fraudmart.schemas.shop import CORRECTION_LOGS, EXPORTED_TABLES

Rows = dict[str, list[dict]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(10,7)": pa.decimal128(10, 7),
    "decimal(8,3)": pa.decimal128(8, 3),
}


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling omitted columns with valid defaults. Timestamps and decimals may be strings."""

    def resolve_value(row: dict, field: Field):
        fallback = (
            {"string": "x", "timestamp_ntz": "2025-01-01"}.get(field.type, 1)
            if field.required
            else None
        )
        value = row.get(
            field.name, fallback if field.default is None else field.default
        )
        if value is not None and field.type.startswith("decimal"):
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and field.type == "timestamp_ntz"
            else value
        )

    return pa.table(
        {
            f.name: pa.array(
                [resolve_value(row, f) for row in rows], _ARROW_TYPES[f.type]
            )
            for f in table.fields
        }
    )


def write_shop(output_dir: Path, rows_by_table: Rows) -> str:
    """Write all tables and correction logs as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in EXPORTED_TABLES.items():
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_three_order_shop() -> Rows:
    """Build a dataset small enough to verify by hand.

    The first order has two items, the second has no items or shipments, and the third has two shipments.
    """
    return {
        "customers": make_records(
            "customer_id full_name city bank_account is_active registered_at",
            (1, "Ani", "Jakarta", "A1", True, "2024-01-10 08:00"),
            (2, "Budi", None, None, True, "2024-12-30 23:59:59"),
            (3, "Citra", "Bandung", "A3", False, "2024-06-01"),
        ),
        "categories": make_records(
            "category_id category_name parent_category_id",
            (1, "Electronics", None),
            (2, "Phones", 1),
        ),
        "products": make_records(
            "product_id product_name category_id base_price",
            (10, "Phone", 2, 100),
            (11, "Cable", 1, 10),
            (12, "Unsold", 2, 50),
        ),
        "customer_devices": make_records(
            "device_id customer_id device_fingerprint device_type ip_address is_flagged",
            (1, 1, "fpA", "mobile", "10.0.1.5", False),
            (2, 2, "fpA", None, "10.0.9.9", True),
        ),
        "shop_orders": make_records(
            "order_id customer_id order_date total_amount discount_amount shipping_cost net_amount shipping_city "
            "shipping_province shipping_lat shipping_lng device_fingerprint ip_address is_flagged",
            (
                100,
                1,
                "2025-01-01 09:00",
                120,
                20,
                5,
                105,
                "Jakarta",
                "DKI",
                -6.2,
                106.8,
                "fpA",
                "10.0.2.2",
                False,
            ),
            (
                101,
                2,
                "2025-01-01 10:00",
                500,
                0,
                0,
                500,
                "Jakarta",
                "DKI",
                0,
                0,
                "fpB",
                "10.0.3.7",
                True,
            ),
            (
                102,
                1,
                "2025-01-04 08:00",
                10,
                0,
                5,
                15,
                "Pontianak",
                None,
                -0.02,
                109.3,
                None,
                None,
                False,
            ),
        ),
        "order_items": make_records(
            "order_item_id order_id product_id quantity unit_price",
            (1, 100, 10, 1, 100),
            (2, 100, 11, 2, 10),
            (3, 102, 11, 1, 10),
        ),
        "payments": make_records(
            "payment_id order_id payment_method payment_provider",
            (1, 100, "e_wallet", "P1"),
            (2, 101, "cod", None),
            (3, 102, "e_wallet", "P1"),
        ),
        "shipments": make_records("shipment_id order_id", (1, 100), (2, 102), (3, 102)),
        "product_reviews": make_records(
            "review_id product_id customer_id rating device_fingerprint ip_address is_flagged reviewed_at",
            (1, 10, 1, 5, "fpA", "10.0.1.5", False, "2025-01-05 10:00"),
            (2, 10, 3, 1, "fpC", "10.0.4.4", True, "2025-01-05 11:00"),
            (3, 12, 2, 5, "fpD", "10.0.5.5", True, "2025-01-05 12:00"),
            (4, 11, 2, 4, None, None, False, "2025-01-05 13:00"),
        ),
        "refund_records": make_records(
            "refund_id order_id customer_id refund_amount refund_category refund_to_account is_flagged processed_at",
            (1, 100, 1, 50, "other", "X9", True, "2025-01-06 09:00"),
            (2, 101, 2, 500, "not_received", "X9", False, "2025-01-07 09:00"),
            (3, 102, 1, 15, "wrong_item", "A1", False, "2025-01-06 10:00"),
        ),
    }


_EDGE_CASE_ROW_COUNTS = {
    "customers": 60,
    "categories": 14,
    "products": 12,
    "promo_codes": 12,
    "customer_devices": 90,
    "shop_orders": 300,
    "order_items": 500,
    "payments": 380,
    "shipments": 330,
    "product_reviews": 400,
    "refund_records": 250,
    "promo_usage": 300,
    "customer_corrections": 70,
    "order_corrections": 200,
    "review_corrections": 150,
    "refund_corrections": 150,
}

# Timestamps around the calendar boundaries, on a holiday, and in the US daylight saving time gap.
_BOUNDARY_TIMESTAMPS = (
    "2024-12-31 23:00",
    "2025-03-09 01:30",
    "2025-03-31",
    "2025-04-30 23:00",
    "2025-05-31",
    "2026-12-31",
)
_DELAYS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 0, 1, 2, 24)
    for micros in (0, 0, 1, -1)
]
_PLACES = [
    "Kota",
    "Kota",
    "kota",
    "Kota ",
    "Unknown",
    "None",
    "",
    "Café",
    "Café",
    "～",
    "\U0001f600",
]
_TEXTS = [
    "plain",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "back\\",
    '\\"',
    " pad ",
    "#1",
    "NA",
    "",
]
_ACCOUNTS = ["AC1", "AC1", "ac1", "AC1 ", "AC2", "fp1", ""]
_VALUES_BY_NAME = {
    "city": _PLACES,
    "shipping_city": _PLACES,
    "province": ["North", "South", "None"],
    "shipping_province": ["North", "South", "None"],
    "device_fingerprint": [f"fp{n}" for n in range(110)]
    + ["fp0"] * 30
    + ["", "FP0", "f" * 64, "f" * 65, *_PLACES],
    "device_type": ["mobile", "mobile", "desktop", None, "t" * 30, "t" * 31],
    "ip_address": [
        "10.0.0.1",
        "10.0.0.2",
        "10.0.1.1",
        "1.2.3.4.5",
        "10.0",
        "nan",
        "",
        "::1",
        "2001:db8::" + "f" * 40,
    ],
    "payment_method": [
        "credit_card",
        "bank_transfer",
        "virtual_account",
        "e_wallet",
        "cod",
    ]
    * 3
    + ["COD", "barter"],
    "payment_provider": ["P1", "P2", "None", ""],
    "payment_status": ["success", "success", "refunded", "failed", "SUCCESS"],
    "shipping_status": ["delivered", "delivered", "shipped"],
    "refund_status": ["approved", "processed", "pending"],
    "refund_category": ["not_received", "other", "Other"],
    "review_source": ["web", "api_import", "API_IMPORT"],
    "discount_type": ["percentage", "percentage", "fixed", "cashback"],
    "discount_value": ["12.5", "50", "0", "7.77"],
    "bank_account": _ACCOUNTS,
    "refund_to_account": _ACCOUNTS,
    "review_text": [
        "one two three four five",
        "ONE two\nthree  four five ",
        "one two three four",
        " ",
        *_TEXTS,
    ],
    "rating": [1, 2, 3, 4, 5] * 5 + [0, 6],
}
_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "bigint": [0],
    "int": [0, 1, 1, 2, 3, 9],
    "boolean": [True, False, False],
    "decimal(15,2)": ["100", "108", "108.01", "92", "0", "0.04", "-50", "400000"] * 6
    + ["9999999999.99", "10000000000", "-10000000000"],
    "decimal(10,7)": ["-6.2000005", "106.8", "0", "0.1", "-0.1000001", "95"] * 3
    + ["999.9999994", "-999.9999995"],
    "decimal(8,3)": ["1.5"],
}


def make_edge_case_shop(seed: int = 7) -> Rows:
    """Generate random rows that satisfy only the schema constraints: unique IDs and non-null required columns.

    Values are sampled from short lists of boundary cases, so ties, duplicates and near matches are common.
    Foreign keys are skewed: about a third reference one hot key (3% for order references outside the correction
    logs), and some are null or orphaned. Some rows are duplicated under a new ID.
    """
    rng = random.Random(seed)

    def generate_value(field: Field):
        if not field.required and rng.random() < 0.06:
            return None
        if field.parent:
            hot_key_share = 0.03 if field.parent == "shop_orders" else 0.33
            return (
                1
                if rng.random() < hot_key_share
                else rng.randint(-2, _EDGE_CASE_ROW_COUNTS[field.parent] - 1)
            )
        if field.type == "timestamp_ntz":
            return datetime.fromisoformat(
                rng.choice(_BOUNDARY_TIMESTAMPS)
            ) + rng.choice(_DELAYS)
        return rng.choice(
            _VALUES_BY_NAME.get(field.name) or _VALUES_BY_TYPE[field.type]
        )

    rows_by_table = {}
    for name, table in EXPORTED_TABLES.items():
        ids = rng.sample(
            range(-2, _EDGE_CASE_ROW_COUNTS[name] - 2), _EDGE_CASE_ROW_COUNTS[name]
        )
        rows_by_table[name] = [
            {table.id_column: row_id}
            | {field.name: generate_value(field) for field in table.fields[1:]}
            for row_id in ids
        ]
        rows_by_table[name] += [
            row | {table.id_column: 10_000 + n}
            for n, row in enumerate(rows_by_table[name][::25])
        ]
    for name, log in CORRECTION_LOGS.items():
        for row in rows_by_table[log.name]:
            row[EXPORTED_TABLES[name].id_column] = (
                1
                if rng.random() < 0.33
                else rng.randint(-9, _EDGE_CASE_ROW_COUNTS[name])
            )
    return rows_by_table
