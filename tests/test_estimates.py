"""Test sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right

from fraudmart.analytics.estimates import (
    approx_amount_quantiles,
    approx_busy_subnets,
    approx_distinct_buyers,
)
from tests.support import rows_of, fetch_sorted_sql_rows


def test_distinct_counts_are_within_five_percent(spark, source):
    exact_rows = fetch_sorted_sql_rows(
        source,
        """SELECT 2 - bit_count(grouping(month, shipping_province)), month, shipping_province, count(*),
            count(DISTINCT customer_id), count(DISTINCT device_fingerprint), count(DISTINCT ip_address)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM shop_orders)
        GROUP BY ROLLUP (month, shipping_province) HAVING count(*) > 0""",
    )
    for approx_row, exact_row in zip(
        rows_of(approx_distinct_buyers(spark, source)), exact_rows, strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert all(
            abs(estimate - count) <= 0.05 * count
            for estimate, count in zip(approx_row[4:], exact_row[4:])
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, source):
    exact_rows = fetch_sorted_sql_rows(
        source,
        """SELECT 'order', is_flagged IS TRUE, list_sort(list(net_amount)) FROM shop_orders GROUP BY 2
        UNION ALL SELECT 'refund', is_flagged IS TRUE, list_sort(list(refund_amount)) FROM refund_records GROUP BY 2""",
    )
    for (*group, n, p50, p90, p99), (*expected_group, amounts) in zip(
        rows_of(approx_amount_quantiles(spark, source)), exact_rows, strict=True
    ):
        assert (group, n) == (expected_group, len(amounts))
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lowest_rank = bisect_left(amounts, estimate) + 1
            highest_rank = bisect_right(amounts, estimate)
            assert lowest_rank <= highest_rank
            assert (
                lowest_rank - (0.001 * n + 1)
                <= quantile * n
                <= highest_rank + (0.001 * n + 1)
            )


def test_busy_subnets_include_all_frequent_and_no_infrequent_subnets(spark, source):
    tables = ("shop_orders", "product_reviews", "promo_usage")
    addresses_sql = " UNION ALL ".join(
        f"SELECT ip_address FROM {table}" for table in tables
    )
    prefix_sql = "array_to_string(string_split(ip_address, '.')[1:3], '.')"
    exact_counts = dict(
        fetch_sorted_sql_rows(
            source,
            f"SELECT {prefix_sql}, count(*) FROM ({addresses_sql}) WHERE ip_address <> 'nan' GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())

    reported = rows_of(approx_busy_subnets(spark, source))
    assert {
        subnet for subnet, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in reported}
    for subnet, event_count, total_events in reported:
        assert total_events == total
        assert exact_counts[subnet] >= 0.004 * total
        assert abs(event_count - exact_counts[subnet]) <= 0.001 * total
