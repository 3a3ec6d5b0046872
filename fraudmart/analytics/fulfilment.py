"""Fraud signals in order payments and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from fraudmart.functions.measures import money_total, rate
from fraudmart.operators.joins import lookup
from fraudmart.sources.shop import Source, read_tables


def shared_payer_accounts(
    spark: SparkSession, source: Source, min_customers: int = 2
) -> DataFrame:
    """Return bank accounts and wallets with payment attempts on orders from at least ``min_customers`` customers."""
    payments, orders = read_tables(spark, source, "payments", "shop_orders")
    attempts = lookup(
        payments.filter("source_account != ''"),
        orders.select("order_id", "customer_id"),
        "order_id",
    )
    payer_stats = attempts.groupBy("source_account").agg(
        count_distinct("customer_id").alias("customer_count"),
        count("*").alias("payment_count"),
        count_if(col("payment_status") == "failed").alias("failed_payments"),
        count_if("is_flagged").alias("flagged_payments"),
        money_total("amount").alias("amount"),
    )
    return payer_stats.filter(col("customer_count") >= min_customers)


def courier_delivery_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Count shipments marked as delivered that have missing or inconsistent records, by courier and anomaly type."""
    shipments, orders = read_tables(spark, source, "shipments", "shop_orders")
    anomaly_rules = {
        "without_proof": "delivery_proof IS NULL",
        "without_time": "delivered_at IS NULL",
        "impossible_time": "delivered_at < greatest(shipped_at, order_date)",
        "without_live_order": "order_date IS NULL OR status = 'cancelled'",
    }
    deliveries = shipments.filter("shipping_status = 'delivered'")
    courier_stats = (
        lookup(
            deliveries, orders.select("order_id", "order_date", "status"), "order_id"
        )
        .groupBy("courier")
        .agg(
            count("*").alias("delivered"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in anomaly_rules.items()
            ),
            count_if(expr(" OR ".join(anomaly_rules.values()))).alias("doubtful"),
        )
    )
    return courier_stats.withColumn("doubtful_rate", rate("doubtful", "delivered"))
