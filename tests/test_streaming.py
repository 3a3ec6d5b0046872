"""Test streaming jobs against brute-force results, covering out-of-order rows, restarts and batch replay."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from fraudmart.schemas.shop import EXPORTED_TABLES
from fraudmart.sources.shop import read_stream, read_table
from fraudmart.storage.folder import TableFolder
from fraudmart.streaming import alerts, bursts, payments, summary
from tests.shops import to_arrow_table, make_edge_case_shop, make_records
from tests.support import sort_rows, rows_of


@pytest.fixture(scope="module")
def shop():
    return {
        name: to_arrow_table(EXPORTED_TABLES[name], rows).to_pylist()
        for name, rows in make_edge_case_shop().items()
    }


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes rows by table name, runs a job until caught up and returns its target path."""
    target = tmp_path / "target"

    def run(start_query, **rows_by_table):
        for name, rows in rows_by_table.items():
            landing = tmp_path / name
            landing.mkdir(exist_ok=True)
            pq.write_table(
                to_arrow_table(EXPORTED_TABLES[name], rows),
                landing / f"{len(list(landing.iterdir()))}.parquet",
            )
        streams = [
            read_stream(spark, str(tmp_path / name), name) for name in rows_by_table
        ]
        start_query(*streams, target=str(target)).awaitTermination()
        return str(target)

    return run


@pytest.fixture
def replay(feed, shop, tmp_path, as_if_huge):
    """Feed full tables in two shuffled halves, simulating a crash just before the first batch is committed."""

    def run(start_query, *table_names):
        shuffled = {
            name: random.Random(name).sample(shop[name], len(shop[name]))
            for name in table_names
        }
        feed(start_query, **{name: rows[0::2] for name, rows in shuffled.items()})
        for commit in tmp_path.glob("target/_checkpoints/*/commits/*"):
            commit.unlink()
        return feed(
            start_query, **{name: rows[1::2] for name, rows in shuffled.items()}
        )

    return run


def test_fraud_summary_counts_each_timestamped_event_once(spark, awkward, shop, replay):
    start_query = partial(
        summary.start_fraud_summary, customers=read_table(spark, awkward, "customers")
    )
    target = replay(start_query, "shop_orders", "product_reviews", "refund_records")

    cities = {row["customer_id"]: row["city"] for row in shop["customers"]}
    events = [
        (r, r["reviewed_at"], "ALL", "fake_review", 0) for r in shop["product_reviews"]
    ]
    for r in shop["shop_orders"]:
        events.append(
            (
                r,
                r["order_date"],
                r["shipping_city"],
                "transaction_fraud",
                r["net_amount"],
            )
        )
    for r in shop["refund_records"]:
        events.append(
            (
                r,
                r["processed_at"],
                cities.get(r["customer_id"]),
                "refund_abuse",
                r["refund_amount"],
            )
        )
    groups = defaultdict(list)
    for row, event_time, city, fraud_type, amount in events:
        if event_time:
            is_flagged = row["is_flagged"] is True
            key = (
                int(f"{event_time:%Y%m%d}"),
                "Unknown" if city is None else city,
                fraud_type,
            )
            groups[key].append((1, is_flagged, amount, amount * is_flagged))
    expected = [(*key, *map(sum, zip(*measures))) for key, measures in groups.items()]
    assert rows_of(
        summary.read_fraud_summary(spark, target).drop("fraud_rate")
    ) == sort_rows(expected)


def test_payment_matching_is_independent_of_arrival_order(spark, shop, replay):
    target = replay(payments.start_payment_matching, "shop_orders", "payments")

    expected = []
    for order in shop["shop_orders"]:
        ordered_at = order["order_date"]
        matches = [
            (payment["payment_id"], payment["paid_at"], payment["amount"])
            for payment in shop["payments"]
            if payment["order_id"] == order["order_id"]
            and payment["payment_status"] == "success"
            and payment["paid_at"]
            if ordered_at <= payment["paid_at"] <= ordered_at + timedelta(hours=24)
        ]
        for payment_id, paid_at, amount in matches or [(None, None, None)]:
            expected.append(
                (
                    order["order_id"],
                    payment_id,
                    ordered_at,
                    order["net_amount"],
                    paid_at,
                    amount,
                )
            )
    assert rows_of(payments.read_payment_matches(spark, target)) == sort_rows(expected)
    assert rows_of(
        spark.read.parquet(f"{target}/order_payment_matches").drop("part")
    ) == sort_rows(expected)


def test_running_query_retracts_unpaid_rows_for_any_order_date(spark, tmp_path):
    order_times = {
        day: datetime(2025, 1, 1, 23) + timedelta(days=day) for day in range(40)
    }
    payment_rows = [
        (day, day, "success", ordered_at + timedelta(hours=24))
        for day, ordered_at in order_times.items()
    ]
    rows_by_table = {
        "shop_orders": make_records("order_id order_date", *order_times.items()),
        "payments": make_records(
            "payment_id order_id payment_status paid_at", *payment_rows
        ),
    }
    for name in rows_by_table:
        (tmp_path / name).mkdir()
    target = str(tmp_path / "target")
    streams = [read_stream(spark, str(tmp_path / name), name) for name in rows_by_table]

    snapshots = []
    query = payments.start_payment_matching(
        *streams, target, interval="100 milliseconds"
    )
    try:
        for name, rows in rows_by_table.items():
            pq.write_table(
                to_arrow_table(EXPORTED_TABLES[name], rows), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(tmp_path / name / "rows.parquet")
            # The first call may return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            snapshots.append(
                rows_of(
                    payments.read_payment_matches(spark, target),
                    "order_id",
                    "payment_id",
                )
            )
    finally:
        query.stop()
    assert snapshots == [
        [(day, None) for day in order_times],
        [(day, day) for day in order_times],
    ]


def test_device_bursts_match_full_history_sessionization(spark, shop, replay):
    target = replay(bursts.start_device_bursts, "shop_orders")

    sessions_by_device = defaultdict(list)
    for order in sorted(shop["shop_orders"], key=lambda row: row["order_date"]):
        sessions = sessions_by_device[order["device_fingerprint"]]
        if not sessions or order["order_date"] - sessions[-1][-1][
            "order_date"
        ] > timedelta(minutes=60):
            sessions.append([])
        sessions[-1].append(order)
    expected = [
        (
            device,
            session[0]["order_date"],
            session[-1]["order_date"],
            len(session),
            len({order["customer_id"] for order in session} - {None}),
            sum(order["is_flagged"] is True for order in session),
            sum(order["net_amount"] for order in session),
        )
        for device, sessions in sessions_by_device.items()
        for session in sessions
        if device is not None and len(session) > 1
    ]
    result_df = bursts.read_device_bursts(spark, target)
    stored_df = spark.read.parquet(f"{target}/device_bursts")
    assert (
        rows_of(result_df)
        == rows_of(stored_df, *result_df.columns)
        == sort_rows(expected)
    )


def test_late_order_merges_two_long_bursts(spark, feed):
    def make_orders(*hours):
        rows = [(hour, "fp", datetime(2025, 1, 1, hour, 30)) for hour in hours]
        return make_records("order_id device_fingerprint order_date", *rows)

    def read_sizes(target):
        return rows_of(bursts.read_device_bursts(spark, target), "order_count")

    assert read_sizes(
        feed(
            bursts.start_device_bursts,
            shop_orders=make_orders(0, 2, 3, 4, 5, 7, 8, 9, 10, 11, 20),
        )
    ) == [(4,), (5,)]
    assert read_sizes(feed(bursts.start_device_bursts, shop_orders=make_orders(6))) == [
        (10,)
    ]
    assert read_sizes(feed(bursts.start_device_bursts, shop_orders=make_orders())) == [
        (10,)
    ]
    assert read_sizes(feed(bursts.start_device_bursts, shop_orders=make_orders(1))) == [
        (12,)
    ]


def test_burst_spanning_partitions_is_extended_at_both_ends(spark, feed):
    def make_hourly_orders(hours):
        rows = [
            (hour, "fp", datetime(2025, 1, 1) + timedelta(hours=hour)) for hour in hours
        ]
        return make_records("order_id device_fingerprint order_date", *rows)

    feed(bursts.start_device_bursts, shop_orders=make_hourly_orders(range(1, 900)))
    target = feed(bursts.start_device_bursts, shop_orders=make_hourly_orders([0, 900]))
    assert rows_of(spark.read.parquet(f"{target}/device_bursts"), "order_count") == [
        (901,)
    ]


@pytest.mark.parametrize("job", ["bursts", "payments", "promotions"])
def test_batch_with_late_row_reads_only_nearby_partitions(
    spark, feed, monkeypatch, job
):
    def run_batch(first_id, weeks):
        events = [
            (first_id + week, week, datetime(2025, 1, 4) + timedelta(weeks=week))
            for week in weeks
        ]
        rows = [(2 * key + offset, *rest) for key, *rest in events for offset in (0, 1)]
        orders = make_records(
            "order_id customer_id order_date device_fingerprint",
            *((*row, "fp") for row in rows),
        )
        if job == "bursts":
            return feed(bursts.start_device_bursts, shop_orders=orders)
        if job == "payments":
            return feed(
                payments.start_payment_matching, shop_orders=orders, payments=[]
            )
        promos = spark.sql("SELECT 1L AS promo_id, 1 AS usage_limit_per_user")
        usages = make_records(
            "order_id customer_id used_at promo_id", *((*row, 1) for row in rows)
        )
        return feed(
            partial(alerts.start_promo_limit_alerts, promos=promos), promo_usage=usages
        )

    run_batch(0, range(40))
    scanned_partitions = set()
    original_read_partitions = TableFolder.read_partitions

    def spy_read_partitions(folder, name, schema, column, values):
        scanned_partitions.update(values)
        return original_read_partitions(folder, name, schema, column, values)

    monkeypatch.setattr(TableFolder, "read_partitions", spy_read_partitions)
    run_batch(100, [5, 39])
    assert 2 <= len(scanned_partitions) <= 5


def test_promo_alerts_deduplicate_orders_and_handle_late_rows(
    spark, awkward, shop, replay
):
    start_query = partial(
        alerts.start_promo_limit_alerts,
        promos=read_table(spark, awkward, "promo_codes"),
    )
    target = replay(start_query, "promo_usage")

    limits = {
        promo["promo_id"]: promo["usage_limit_per_user"]
        for promo in shop["promo_codes"]
    }
    usage_times = defaultdict(lambda: defaultdict(list))
    for usage in shop["promo_usage"]:
        if None not in (
            limits.get(usage["promo_id"]),
            usage["customer_id"],
            usage["order_id"],
            usage["used_at"],
        ):
            usage_times[usage["promo_id"], usage["customer_id"]][
                usage["order_id"]
            ].append(usage["used_at"])
    expected = []
    for (promo, customer), orders in usage_times.items():
        if len(orders) > limits[promo]:
            breach_at, breach_order = sorted(
                (min(times), order) for order, times in orders.items()
            )[limits[promo]]
            expected.append((promo, customer, len(orders), breach_order, breach_at))
    assert rows_of(alerts.read_promo_limit_alerts(spark, target)) == sort_rows(expected)


def test_each_diverted_refund_alerts_exactly_once(spark, awkward, shop, replay):
    start_query = partial(
        alerts.start_refund_diversion_alerts,
        customers=read_table(spark, awkward, "customers"),
    )
    target = replay(start_query, "refund_records")

    accounts = {row["customer_id"]: row["bank_account"] for row in shop["customers"]}
    refunds = [
        (r["refund_id"], r["refund_to_account"], accounts.get(r["customer_id"]))
        for r in shop["refund_records"]
    ]
    expected = [
        (refund_id, dest, registered)
        for refund_id, dest, registered in refunds
        if None not in (dest, registered) and dest != registered
    ]
    alerts_df = alerts.read_refund_diversion_alerts(spark, target)
    assert rows_of(
        alerts_df, "refund_id", "refund_to_account", "customer_bank_account"
    ) == sort_rows(expected)
