"""Fraud metrics by product category. Line items must match an order and inherit that order's fraud flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, zeroifnull

from fraudmart.functions.measures import money_total, rate
from fraudmart.operators.hierarchy import ancestor_closure
from fraudmart.operators.joins import lookup, union_all
from fraudmart.sources.shop import Source, read_tables


def category_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Count flagged line items, flagged reviews and refunded orders by the product's direct category name.

    Categories with the same name are merged, and products without a known category form the null group.
    """
    items, orders, reviews, refunds = read_tables(
        spark, source, "order_items", "shop_orders", "product_reviews", "refund_records"
    )
    products, categories = read_tables(spark, source, "products", "categories")
    refunded_orders = (
        refunds.select("order_id")
        .distinct()
        .withColumn("refunded_order", col("order_id"))
    )
    order_outcomes = orders.select("order_id", "is_flagged").join(
        refunded_orders, "order_id", "left"
    )
    line_items = lookup(items, order_outcomes, "order_id", "inner")
    by_product = union_all(
        [
            line_items.groupBy("product_id", "refunded_order").agg(
                *_count_aggs("line_count", "flagged_lines")
            ),
            reviews.groupBy("product_id").agg(
                *_count_aggs("review_count", "flagged_reviews")
            ),
        ]
    )
    category_names = lookup(products, categories, "category_id", "inner").select(
        "product_id", "category_name"
    )
    count_cols = by_product.drop("product_id", "refunded_order").columns
    totals = (
        lookup(by_product, category_names, "product_id")
        .groupBy("category_name")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            count_distinct("refunded_order").alias("refunded_orders"),
        )
    )
    return totals.select(
        "category_name",
        "line_count",
        "flagged_lines",
        rate("flagged_lines", "line_count").alias("line_fraud_rate"),
        "review_count",
        "flagged_reviews",
        rate("flagged_reviews", "review_count").alias("review_fraud_rate"),
        "refunded_orders",
    )


def category_tree_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's root, depth and line item totals, including those of its descendants.

    ``root_id`` is null if the parent chain contains a cycle. Line items are pre-aggregated per category before
    the join to the ancestor closure, so they do not fan out with tree depth.
    """
    categories, products, items, orders = read_tables(
        spark, source, "categories", "products", "order_items", "shop_orders"
    )
    aggs = [
        F.sum("line_count").alias("line_count"),
        F.sum("flagged_lines").alias("flagged_lines"),
        money_total("amount").alias("amount"),
    ]
    line_items = lookup(
        items, orders.select("order_id", "is_flagged"), "order_id", "inner"
    )
    by_product = line_items.groupBy("product_id").agg(
        *_count_aggs("line_count", "flagged_lines"), F.sum("subtotal").alias("amount")
    )
    by_category = (
        by_product.join(products, "product_id")
        .groupBy(col("category_id").alias("node"))
        .agg(*aggs)
    )

    closure = ancestor_closure(categories, "category_id", "parent_category_id")
    subtree_totals = (
        closure.join(by_category, "node")
        .groupBy(col("ancestor").alias("category_id"))
        .agg(*aggs)
    )
    hierarchy = closure.groupBy(col("node").alias("category_id")).agg(
        F.max(when(col("is_root"), col("ancestor"))).alias("root_id"),
        (count("*") - 1).cast("int").alias("depth"),
    )
    return hierarchy.join(subtree_totals, "category_id", "left").fillna(
        0, subtree_totals.columns
    )


def _count_aggs(total_alias: str, flagged_alias: str) -> list[Column]:
    return [count("*").alias(total_alias), count_if("is_flagged").alias(flagged_alias)]
