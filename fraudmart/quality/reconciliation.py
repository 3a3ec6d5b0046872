"""Reconcile orders against their items, payments, shipments, refunds and promotion redemptions.

The detail tables are unioned and aggregated per order before being joined to the orders. This avoids join
fan-out and lets all of them share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from fraudmart.functions.dates import date_key
from fraudmart.functions.measures import money_total, rate
from fraudmart.functions.nulls import is_true, non_null_and_unequal, all_not_null
from fraudmart.operators.joins import union_all
from fraudmart.sources.shop import Source, read_tables

# Statuses that count toward an order's paid and refunded totals, respectively.
SETTLED_PAYMENT_STATUSES = ("success", "refunded")
GRANTED_REFUND_STATUSES = ("approved", "processed")


def reconcile_order_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose item or payment totals do not match the order amounts, or whose refunds exceed payments.

    A total is null if the order has no matching rows. Missing items or payments alone are not a discrepancy.
    """
    orders, items, payments, refunds = read_tables(
        spark, source, "shop_orders", "order_items", "payments", "refund_records"
    )
    settled_payments = payments.filter(
        col("payment_status").isin(*SETTLED_PAYMENT_STATUSES)
    )
    granted_refunds = refunds.filter(
        col("refund_status").isin(*GRANTED_REFUND_STATUSES)
    )
    amounts = union_all(
        [
            items.selectExpr("order_id", "subtotal AS item_total"),
            settled_payments.selectExpr("order_id", "amount AS paid"),
            granted_refunds.selectExpr("order_id", "refund_amount AS refunded"),
        ]
    )
    totals = amounts.groupBy("order_id").agg(
        *(F.sum(name).alias(name) for name in amounts.columns[1:])
    )
    orders_with_totals = orders.select("order_id", "total_amount", "net_amount").join(
        totals, "order_id"
    )
    return orders_with_totals.withColumns(
        {
            "items_differ": non_null_and_unequal("item_total", "total_amount"),
            "payment_differs": non_null_and_unequal("paid", "net_amount"),
            "over_refunded": is_true(col("refunded") > zeroifnull("paid")),
        }
    ).filter("items_differ OR payment_differs OR over_refunded")


def reconcile_revenue_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Compare daily revenue and fraud rate at order grain with the same metrics at the fact table's line grain.

    Each order is weighted by its number of item, payment and shipment combinations. The weight is computed
    from row counts, so the fanned-out lines are never materialized.
    """
    detail_tables = ("order_items", "payments", "shipments")
    orders, *detail_dfs = read_tables(spark, source, "shop_orders", *detail_tables)
    details = union_all(
        df.selectExpr("order_id", f"1 AS {name}")
        for name, df in zip(detail_tables, detail_dfs)
    )
    line_count = expr(
        " * ".join(f"greatest(count({name}), 1)" for name in detail_tables)
    )
    weights = details.groupBy("order_id").agg(line_count.alias("lines"))

    weighted_orders = orders.join(weights, "order_id", "left").fillna({"lines": 1})
    daily_totals = weighted_orders.groupBy(
        date_key("order_date").alias("date_key")
    ).agg(
        count("*").alias("order_count"),
        F.sum("lines").alias("line_count"),
        money_total("net_amount").alias("order_revenue"),
        money_total(col("net_amount") * col("lines")).alias("line_revenue"),
        count_if("is_flagged").alias("flagged_orders"),
        F.sum(when(col("is_flagged"), col("lines"))).alias("flagged_lines"),
    )
    rates = {
        "order_fraud_rate": rate("flagged_orders", "order_count"),
        "line_fraud_rate": rate("flagged_lines", "line_count"),
    }
    return daily_totals.withColumns(rates).drop("flagged_orders", "flagged_lines")


def reconcile_promo_log(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize discrepancies per promotion between the orders and the redemption log used to enforce limits.

    A use is a distinct (order, promotion) pair. It is *unlogged* if it appears only in the orders, and
    *unbacked* if it appears only in the log; ``repeated_entries`` counts duplicate log rows. Each log row with a
    null ``order_id`` is a separate unbacked use, and rows with a null ``promo_id`` are grouped under null.
    """
    orders, usage = read_tables(spark, source, "shop_orders", "promo_usage")
    keys = ["promo_id", "order_id"]
    promo_orders = orders.filter(all_not_null("promo_id")).select(
        *keys, "discount_amount"
    )
    uses = (
        union_all([promo_orders, usage.select(*keys, "usage_id")])
        .groupBy(*keys, when(isnull("order_id"), col("usage_id")))
        .agg(
            bool_or(isnull("usage_id")).alias("is_ordered"),
            count("usage_id").alias("entries"),
            F.max("discount_amount").alias("discount"),
        )
    )
    return uses.groupBy("promo_id").agg(
        count("*").alias("uses"),
        count_if(col("entries") == 0).alias("unlogged_uses"),
        money_total(when(col("entries") == 0, col("discount"))).alias(
            "unlogged_discount"
        ),
        count_if(~col("is_ordered")).alias("unbacked_uses"),
        F.sum(greatest(col("entries") - 1, lit(0))).alias("repeated_entries"),
    )
