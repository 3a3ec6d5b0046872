"""Supervised fraud models for orders, reviews and refunds, using the shop's flags as labels.

No feature uses the label of any row in the example's own table. Features are not point-in-time: they reflect the
exported snapshot, so an account, device or text counts as shared even if it only became shared after the event.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, expr, md5, unhex

from fraudmart.functions.nulls import all_not_null
from fraudmart.functions.signals import normalize_text
from fraudmart.models.classifier import TRAIN_BEFORE, build_examples, train_and_score
from fraudmart.operators.joins import lookup
from fraudmart.sources.shop import Source, read_tables

_DEVICE_FEATURES = {
    "device_flagged": "device_flagged",
    "device_shared": "device_shared",
    "device_unregistered": "device_registrations IS NULL",
    "device_registrations": "ln(device_registrations)",
}


def order_fraud_model(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on orders before ``train_before``, save the model, and score the rest."""
    return train_and_score(order_examples(spark, source), train_before, model_path)


def fake_review_model(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on reviews before ``train_before``, save the model, and score the rest, including undated reviews."""
    return train_and_score(review_examples(spark, source), train_before, model_path)


def refund_abuse_model(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on refund claims before ``train_before``, save the model, and score the rest, including undated claims."""
    return train_and_score(refund_examples(spark, source), train_before, model_path)


def order_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Build order examples with basket, price, shipping, time-of-day, customer and device features."""
    orders, items, products, customers, devices = read_tables(
        spark,
        source,
        "shop_orders",
        "order_items",
        "products",
        "customers",
        "customer_devices",
    )
    baskets = (
        lookup(items, products.select("product_id", "base_price"), "product_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            expr("min(try_divide(unit_price, base_price)) AS least_price_ratio"),
        )
    )
    enriched = _with_customer(_with_device(orders, devices), customers, "city").join(
        baskets, "order_id", "left"
    )
    features = {
        "no_items": "lines IS NULL",
        "basket_size": "ln(lines) / 2",
        "below_list_price": "least_price_ratio < 0.92",
        "far_below_list_price": "least_price_ratio < 0.7",
        "amount": "log10(1 + abs(net_amount)) / 2",
        "has_promo": "promo_id IS NOT NULL",
        "deep_discount": "discount_amount > 0.25 * total_amount",
        "latitude_near_zero": "abs(shipping_lat) <= 0.1",
        "coordinates_zero": "abs(shipping_lat) <= 0.1 AND abs(shipping_lng) <= 0.1",
        "shipped_elsewhere": "lower(trim(shipping_city)) != lower(trim(city))",
        "at_night": "hour(order_date) BETWEEN 1 AND 5",
        **_account_age_features("order_date"),
        **_DEVICE_FEATURES,
    }
    return build_examples(enriched, "order_id", "order_date", features)


def review_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Build review examples with rating, source, text, review burst, customer and device features."""
    reviews, customers, devices = read_tables(
        spark, source, "product_reviews", "customers", "customer_devices"
    )
    # Reduce the review text to a hash and a length before any join to avoid shuffling it.
    hashed_reviews = reviews.withColumn(
        "wording", unhex(md5(normalize_text("review_text")))
    ).selectExpr(
        "* EXCEPT (review_text, review_title)",
        "length(review_text) AS text_length",
        "review_text != lower(review_text) AND review_text = upper(review_text) AS shouts",
        "to_date(reviewed_at) AS day",
        "sign(rating - 3) AS leaning",
    )
    enriched = _with_group_size(hashed_reviews, ["wording"], "copies")
    enriched = _with_group_size(enriched, ["product_id", "day", "leaning"], "wave")
    features = {
        "one_star": "rating = 1",
        "two_stars": "rating = 2",
        "five_stars": "rating = 5",
        "unverified": "NOT is_verified",
        "no_order": "order_id IS NULL",
        "imported": "review_source = 'api_import'",
        "text_length": "ln(1 + text_length) / 5",
        "shouts": "shouts",
        "copied": "copies IS NOT NULL",
        "copied_at_length": "copies IS NOT NULL AND text_length >= 30",
        "in_wave": "wave >= 3",
        "wave_size": "ln(wave) / 2",
        **_account_age_features("reviewed_at"),
        **_DEVICE_FEATURES,
    }
    return build_examples(
        _with_customer(_with_device(enriched, devices), customers),
        "review_id",
        "reviewed_at",
        features,
    )


def refund_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Build refund examples from fields known at claim time, excluding status and processing details."""
    refunds, orders, customers = read_tables(
        spark, source, "refund_records", "shop_orders", "customers"
    )
    claims = refunds.drop("refund_status", "processed_by", "processed_at")
    purchases = orders.selectExpr(
        "order_id",
        "customer_id AS buyer_id",
        "net_amount",
        "is_flagged AS order_flagged",
    )
    accounts = (
        claims.filter(all_not_null("refund_to_account"))
        .groupBy("refund_to_account")
        .agg(expr("min(customer_id) < max(customer_id) AS account_shared"))
    )
    enriched = lookup(
        lookup(claims, accounts, "refund_to_account"), purchases, "order_id"
    )
    enriched = _with_customer(enriched, customers, "bank_account", "bank_name")
    features = {
        "other_account": "upper(trim(refund_to_account)) != upper(trim(bank_account))",
        "other_bank": "refund_to_bank != bank_name",
        "account_shared": "account_shared",
        "no_account_on_file": "bank_account IS NULL",
        "not_received": "refund_category = 'not_received'",
        "above_order_amount": "refund_amount > net_amount",
        "not_the_buyer": "customer_id != buyer_id",
        "order_flagged": "order_flagged",
        **_account_age_features("created_at"),
    }
    return build_examples(enriched, "refund_id", "created_at", features)


def _account_age_features(time_column: str) -> dict[str, str]:
    age = f"datediff(to_date({time_column}), to_date(registered_at))"
    return {f"account_under_{days}_days": f"{age} < {days}" for days in (4, 14, 30)}


def _with_customer(df: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    return lookup(
        df, customers.select("customer_id", "registered_at", *columns), "customer_id"
    )


def _with_device(df: DataFrame, devices: DataFrame) -> DataFrame:
    device_stats = devices.groupBy("device_fingerprint").agg(
        bool_or("is_flagged").alias("device_flagged"),
        expr("min(customer_id) < max(customer_id) AS device_shared"),
        count("*").alias("device_registrations"),
    )
    return lookup(df, device_stats, "device_fingerprint")


def _with_group_size(df: DataFrame, keys: list[str], output_column: str) -> DataFrame:
    """Add the number of rows with the same ``keys``; null for single-row groups and rows with a null key."""
    group_sizes = (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias(output_column))
    )
    return lookup(df, group_sizes.filter(col(output_column) > 1), keys)
