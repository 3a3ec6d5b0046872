"""Anomaly detection for orders and line items, both individually and against the customer's history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, try_divide

from fraudmart.functions.nulls import all_not_null
from fraudmart.functions.signals import valid_coordinates
from fraudmart.operators.joins import lookup
from fraudmart.operators.ordering import Running, with_running_aggregates
from fraudmart.schemas.table import MONEY_TOTAL_TYPE
from fraudmart.sources.shop import Source, read_table, read_tables


def invalid_coordinate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose shipping coordinates are ``missing`` or whose latitude is ``near_zero``."""
    orders = read_table(spark, source, "shop_orders")
    reason = expr(
        "IF(shipping_lat IS NULL OR shipping_lng IS NULL, 'missing', 'near_zero') AS reason"
    )
    return orders.filter(~valid_coordinates("shipping_lat", "shipping_lng")).select(
        "order_id",
        "customer_id",
        "shipping_city",
        "shipping_lat",
        "shipping_lng",
        reason,
        "is_flagged",
    )


def shipping_city_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose shipping city differs from the customer's home city, where both are non-null."""
    orders, customers = read_tables(spark, source, "shop_orders", "customers")
    home_cities = customers.selectExpr("customer_id", "city AS home_city")
    return (
        lookup(orders, home_cities, "customer_id", "inner")
        .filter("shipping_city != home_city")
        .select(
            "order_id",
            "customer_id",
            "home_city",
            "shipping_city",
            "net_amount",
            "is_flagged",
        )
    )


def ghost_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that have no line items, with their amounts and the customer's name if available."""
    orders, items, customers = read_tables(
        spark, source, "shop_orders", "order_items", "customers"
    )
    orders_without_items = orders.join(
        items.select("order_id").distinct(), "order_id", "left_anti"
    )
    return lookup(
        orders_without_items,
        customers.select("customer_id", "full_name"),
        "customer_id",
    ).select(
        "order_id",
        "customer_id",
        "full_name",
        "order_date",
        "total_amount",
        "net_amount",
        "is_flagged",
    )


def price_anomalies(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal("0.08")
) -> DataFrame:
    """Return line items priced more than ``tolerance`` above or below the list price, using exact decimal arithmetic.

    ``deviation`` is relative to the list price, and is null when the list price is 0.
    """
    items, products = read_tables(spark, source, "order_items", "products")
    difference = col("unit_price") - col("base_price")
    deviation = try_divide(
        difference.cast("double"), col("base_price").cast("double")
    ).alias("deviation")
    return (
        lookup(
            items, products.select("product_id", "base_price"), "product_id", "inner"
        )
        .filter(F.abs(difference) > F.abs("base_price") * tolerance)
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            "unit_price",
            "base_price",
            deviation,
        )
    )


def order_velocity(
    spark: SparkSession, source: Source, hours: int = 24, min_orders: int = 3
) -> DataFrame:
    """Return orders whose customer placed at least ``min_orders`` in the trailing ``hours``, both bounds inclusive.

    A sliding window frame would re-aggregate the whole window for each order, which is slow for high-volume
    customers. Instead, each order emits three events against a running total: an increment and a read at order
    time, and a decrement ``hours`` later. At equal timestamps, reads sort after increments and before decrements.
    """
    orders = read_table(spark, source, "shop_orders").filter(
        all_not_null("customer_id")
    )
    events = orders.selectExpr(
        "customer_id",
        "order_id",
        f"""stack(
            3,
            order_date, 1, net_amount,
            order_date, 0, NULL,
            order_date + INTERVAL {hours:d} HOURS, -1, -net_amount
        ) AS (moment, change, amount)""",
    )
    count_col = f"orders_{hours}h"
    amount_col = f"amount_{hours}h"
    running_totals = with_running_aggregates(
        events,
        ["customer_id"],
        ["moment", desc("change"), "order_id"],
        {count_col: Running.sum("change"), amount_col: Running.sum("amount")},
    )
    return running_totals.filter(
        (col("change") == 0) & (col(count_col) >= min_orders)
    ).select(
        "order_id",
        "customer_id",
        col("moment").alias("order_date"),
        count_col,
        col(amount_col).cast(MONEY_TOTAL_TYPE),
    )


def amount_outliers(
    spark: SparkSession, source: Source, factor: int = 2, min_history: int = 3
) -> DataFrame:
    """Return orders whose net amount exceeds ``factor`` times the mean of the customer's prior orders.

    At least ``min_history`` prior orders are required. The comparison is cross-multiplied to keep it exact, and
    later orders never affect earlier results.
    """
    columns = ["order_id", "customer_id", "order_date", "net_amount"]
    orders = (
        read_table(spark, source, "shop_orders")
        .filter(all_not_null("customer_id"))
        .selectExpr(*columns, "1 AS one")
    )
    history = with_running_aggregates(
        orders,
        ["customer_id"],
        ["order_date", "order_id"],
        {"orders": Running.sum("one"), "spent": Running.sum("net_amount")},
    ).selectExpr(
        *columns, "orders - 1 AS prior_orders", "spent - net_amount AS prior_amount"
    )
    is_outlier = col("net_amount") * col("prior_orders") > col("prior_amount") * factor
    return history.filter((col("prior_orders") >= min_history) & is_outlier).selectExpr(
        *columns,
        "prior_orders",
        "CAST(prior_amount AS DOUBLE) / prior_orders AS prior_mean",
    )
