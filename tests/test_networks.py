"""Test account network jobs against their recursive SQL definitions and brute-force graph searches."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from fraudmart.analytics.networks import (
    device_risk_propagation,
    flagged_device_hops,
    fraud_ring_components,
)
from fraudmart.definitions import load_sql_definition
from tests.shops import make_records, write_shop
from tests.support import assert_matches_sql, rows_of, fetch_sorted_sql_rows


@pytest.fixture(scope="module")
def chains(tmp_path_factory):
    """Link shuffled accounts into a chain with a flagged device at each end, a 400-hop chain with one, and a cycle."""
    accounts = random.Random(1).sample(range(-100, 1000), 438)
    short_chain = accounts[:31]
    long_chain = accounts[31:432]
    cycle = accounts[432:]
    edges = [
        (short_chain[0], "left", True),
        (short_chain[-1], "right", True),
        (long_chain[0], "far", True),
    ]
    for chain in (short_chain, long_chain, [*cycle, cycle[0]]):
        edges += [
            (account, f"after {pair[0]}", False)
            for pair in zip(chain, chain[1:])
            for account in pair
        ]
    rows = [(row_id, *edge) for row_id, edge in enumerate(edges)]
    shop_data = {
        "customer_devices": make_records(
            "device_id customer_id device_fingerprint is_flagged", *rows
        ),
        "shop_orders": make_records(
            "order_id customer_id device_fingerprint is_flagged", *rows
        ),
    }
    return write_shop(tmp_path_factory.mktemp("chains"), shop_data)


parametrize_shops = pytest.mark.parametrize(
    "source", ["sample", "awkward", "empty", "chains"], indirect=True
)


def run_job_and_check_rows(job, spark, source):
    result = job(spark, source)
    assert_matches_sql(result, source, load_sql_definition(job.__name__))
    return rows_of(result)


def group_users_by_value(source, column, *tables):
    users = defaultdict(set)
    for table in tables:
        for customer, value in fetch_sorted_sql_rows(
            source, f"SELECT customer_id, {column} FROM {table}"
        ):
            if customer is not None and value:
                users[value].add(customer)
    return users


def build_adjacency_map(groups):
    neighbours = defaultdict(set)
    for group in groups:
        for customer in group:
            neighbours[customer] |= group
    return neighbours


def compute_distances_from(start, neighbours):
    distances, queue = {start: 0}, [start]
    for customer in queue:
        for neighbour in neighbours[customer] - distances.keys():
            distances[neighbour] = distances[customer] + 1
            queue.append(neighbour)
    return distances


@parametrize_shops
def test_fraud_rings_match_connected_components(spark, source):
    device_users = group_users_by_value(
        source,
        "device_fingerprint",
        "customer_devices",
        "shop_orders",
        "product_reviews",
    )
    refund_account_users = group_users_by_value(
        source, "refund_to_account", "refund_records"
    )
    neighbours = build_adjacency_map(
        [*device_users.values(), *refund_account_users.values()]
    )
    flagged_counts = Counter(
        row[0]
        for row in fetch_sorted_sql_rows(
            source, "SELECT customer_id FROM shop_orders WHERE is_flagged"
        )
    )

    rings = {
        customer: compute_distances_from(customer, neighbours)
        for customer in sorted(neighbours)
    }
    expected = [
        (c, min(ring), len(ring), sum(flagged_counts[m] for m in ring))
        for c, ring in rings.items()
        if len(ring) > 1
    ]
    assert run_job_and_check_rows(fraud_ring_components, spark, source) == expected


@parametrize_shops
def test_hops_use_nearest_source_and_break_ties_by_lowest_id(spark, source):
    device_users = group_users_by_value(
        source, "device_fingerprint", "customer_devices", "shop_orders"
    )
    neighbours = build_adjacency_map(device_users.values())
    flagged_sql = f"SELECT device_fingerprint FROM ({load_sql_definition('best_registrations')}) WHERE is_flagged"

    paths = defaultdict(list)
    for origin in {
        customer
        for (device,) in fetch_sorted_sql_rows(source, flagged_sql)
        for customer in device_users[device]
    }:
        for customer, hops in compute_distances_from(origin, neighbours).items():
            paths[customer].append((hops, origin))
    expected = sorted(
        (customer, *min(candidates)) for customer, candidates in paths.items()
    )
    assert run_job_and_check_rows(flagged_device_hops, spark, source) == expected


@parametrize_shops
def test_risk_propagation_matches_ten_iterations_of_averaging(spark, source):
    device_users = group_users_by_value(source, "device_fingerprint", "shop_orders")
    rates_sql = "SELECT customer_id, avg((is_flagged IS TRUE)::INT) FROM shop_orders WHERE customer_id NOTNULL GROUP BY 1"
    base_risk = dict(fetch_sorted_sql_rows(source, rates_sql))
    user_devices = {
        customer: [
            device for device, users in device_users.items() if customer in users
        ]
        for customer in base_risk
    }

    risk = base_risk
    for _ in range(10):
        device_risk = {
            device: fmean(risk[customer] for customer in users)
            for device, users in device_users.items()
        }
        risk = {
            c: (
                (
                    base_risk[c]
                    + fmean(device_risk[device] for device in user_devices[c])
                )
                / 2
                if user_devices[c]
                else base_risk[c]
            )
            for c in base_risk
        }
    actual = run_job_and_check_rows(device_risk_propagation, spark, source)
    assert actual == [
        (c, pytest.approx(base_risk[c]), pytest.approx(risk[c], abs=1e-12))
        for c in sorted(base_risk)
    ]
    assert all(0 <= value <= 1 for _, _, value in actual)
