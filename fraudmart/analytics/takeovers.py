"""Account takeover detection for established accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from fraudmart.functions.nulls import all_not_null
from fraudmart.operators.joins import lookup
from fraudmart.operators.ordering import Running, with_running_aggregates
from fraudmart.sources.shop import Source, read_table
from fraudmart.storage.scratch import materialize

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "device_fingerprint",
    "shipping_city",
    "net_amount",
    "is_flagged",
)
_CUSTOMER_TIME_KEY = ("customer_id", "order_date")


def account_takeover_orders(
    spark: SparkSession, source: Source, min_earlier_orders: int = 3
) -> DataFrame:
    """Return orders where an established account uses both a new device and a new shipping city.

    Only strictly earlier orders count as history. ``earlier_device_accounts`` counts the other accounts that had
    already ordered from the device.
    """
    orders = (
        read_table(spark, source, "shop_orders")
        .filter(all_not_null("customer_id"))
        .select(*_ORDER_COLUMNS)
    )
    order_counts = materialize(orders.groupBy(*_CUSTOMER_TIME_KEY).count())
    prior_count = Running.sum("count").before()
    history_aggs = {
        "earlier_orders": prior_count,
        "previous_order_date": Running.max("order_date").before(),
    }
    history = with_running_aggregates(
        order_counts, ["customer_id"], ["order_date"], history_aggs
    ).drop("count")

    # Count each account from its first order on a device, which avoids self-joining orders by device.
    device_first_seen = materialize(_get_first_seen(orders, "device_fingerprint"))
    first_seen_counts = materialize(
        device_first_seen.groupBy("device_fingerprint", "order_date").count()
    )
    device_history = with_running_aggregates(
        first_seen_counts,
        ["device_fingerprint"],
        ["order_date"],
        {"accounts": prior_count},
    )

    for first_seen in (device_first_seen, _get_first_seen(orders, "shipping_city")):
        orders = lookup(orders, first_seen, first_seen.columns, "left_semi")
    suspect_orders = lookup(
        orders,
        history.filter(col("earlier_orders") >= min_earlier_orders),
        _CUSTOMER_TIME_KEY,
        "inner",
    )
    return lookup(
        suspect_orders, device_history, ["device_fingerprint", "order_date"], "inner"
    ).select(
        *_ORDER_COLUMNS,
        *history_aggs,
        zeroifnull("accounts").alias("earlier_device_accounts"),
    )


def _get_first_seen(orders: DataFrame, column: str) -> DataFrame:
    return (
        orders.filter(col(column) != "")
        .groupBy("customer_id", column)
        .agg(F.min("order_date").alias("order_date"))
    )
