"""Detection of fake reviews and their impact on ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_count,
    sha2,
    struct,
    to_date,
    when,
)

from fraudmart.functions.nulls import is_true, all_not_null
from fraudmart.functions.signals import normalize_text
from fraudmart.operators.grouping import with_fraud_rate
from fraudmart.operators.joins import lookup
from fraudmart.operators.pairs import find_repeated_cooccurrences
from fraudmart.plans.dimensions import get_flagged_fingerprints
from fraudmart.sources.shop import Source, read_table, read_tables

LOW_RATINGS = (1, 2)
HIGH_RATINGS = (4, 5)


def review_bombing(
    spark: SparkSession, source: Source, min_low_reviews: int = 3
) -> DataFrame:
    """Return days on which a product received at least ``min_low_reviews`` one- or two-star ratings."""
    reviews = read_table(spark, source, "product_reviews").filter(
        all_not_null("product_id", "reviewed_at")
    )
    is_low_rating = col("rating").isin(*LOW_RATINGS)
    daily_stats = reviews.groupBy(
        "product_id", to_date("reviewed_at").alias("review_day")
    ).agg(
        count("*").alias("review_count"),
        count_if(is_low_rating).alias("low_reviews"),
        count_distinct(when(is_low_rating, col("customer_id"))).alias("low_reviewers"),
        count_if(is_low_rating & col("is_flagged")).alias("flagged_low_reviews"),
    )
    return daily_stats.filter(col("low_reviews") >= min_low_reviews)


def flagged_device_praise(spark: SparkSession, source: Source) -> DataFrame:
    """Return four- and five-star reviews posted from a device whose top-ranked registration is flagged."""
    reviews, registrations = read_tables(
        spark, source, "product_reviews", "customer_devices"
    )
    positive_reviews = reviews.filter(col("rating").isin(*HIGH_RATINGS)).select(
        "review_id",
        "product_id",
        "customer_id",
        "device_fingerprint",
        "rating",
        "reviewed_at",
        "is_flagged",
    )
    return lookup(
        positive_reviews,
        get_flagged_fingerprints(registrations),
        "device_fingerprint",
        "left_semi",
    )


def unverified_review_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraud rate and mean rating by review source and verified-purchase status."""
    keys = ["review_source", "is_verified"]
    group_stats = (
        read_table(spark, source, "product_reviews").groupBy(*keys).agg(*_rating_aggs())
    )
    return with_fraud_rate(group_stats).select(
        *keys, "n", "flagged", "fraud_rate", "mean_rating"
    )


def rating_distortion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the shift in mean rating caused by flagged reviews, for products that also have unflagged reviews."""
    reviews = read_table(spark, source, "product_reviews").filter(
        all_not_null("product_id")
    )
    unflagged_mean = avg(when(~is_true("is_flagged"), col("rating"))).alias(
        "clean_mean_rating"
    )
    product_stats = reviews.groupBy("product_id").agg(*_rating_aggs(), unflagged_mean)
    partially_flagged = product_stats.filter("flagged > 0 AND flagged < n")
    return partially_flagged.withColumn(
        "distortion", col("mean_rating") - col("clean_mean_rating")
    )


def reviews_without_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Return reviews marked as verified whose author had not ordered the product as of the review time.

    ``first_order_date`` is the date of the author's first subsequent order of the product, or null if there is none.
    """
    reviews, orders, items = read_tables(
        spark, source, "product_reviews", "shop_orders", "order_items"
    )
    join_keys = ["customer_id", "product_id"]
    purchases = lookup(
        items,
        orders.select("order_id", "customer_id", "order_date"),
        "order_id",
        "inner",
    )
    first_purchases = purchases.groupBy(*join_keys).agg(
        F.min("order_date").alias("first_order_date")
    )
    verified_reviews = reviews.filter("is_verified").filter(
        all_not_null(*join_keys, "reviewed_at")
    )
    # Most purchases are never reviewed. Drop them with a semi join that reuses the aggregation's partitioning.
    reviewed_purchases = first_purchases.join(
        verified_reviews.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return (
        lookup(verified_reviews, reviewed_purchases, join_keys)
        .filter("first_order_date IS NULL OR first_order_date > reviewed_at")
        .select(
            "review_id",
            *join_keys,
            "reviewed_at",
            "rating",
            "is_flagged",
            "first_order_date",
        )
    )


def copied_review_texts(
    spark: SparkSession, source: Source, min_customers: int = 2
) -> DataFrame:
    """Find review texts of any length posted by multiple accounts, ignoring case and spacing, with ``word_count``.

    Reviews are grouped by SHA-256 digest to avoid shuffling the full text. Use ``first_review_id`` to look it up.
    """
    reviews = read_table(spark, source, "product_reviews").withColumn(
        "wording", normalize_text("review_text")
    )
    text_stats = (
        reviews.filter(all_not_null("wording"))
        .groupBy(sha2("wording", 256).alias("text_digest"))
        .agg(
            F.min("review_id").alias("first_review_id"),
            F.max(regexp_count("wording", lit("[^ ]+"))).alias("word_count"),
            count_distinct("customer_id").alias("customer_count"),
            *_rating_aggs(),
        )
    )
    return text_stats.filter(col("customer_count") >= min_customers)


def coordinated_reviewer_pairs(
    spark: SparkSession, source: Source, min_products: int = 2
) -> DataFrame:
    """Return account pairs with matching reviews on at least ``min_products`` products.

    Reviews match if they cover the same product on the same day and are both positive or both negative.
    Each pair includes its first and last match date.
    """
    if min_products < 2:
        raise ValueError(
            "min_products must be at least 2: one agreement pairs up everyone who likes a bestseller"
        )
    reviews = read_table(spark, source, "product_reviews").filter(
        all_not_null("customer_id", "product_id", "reviewed_at")
    )
    event_key = struct(
        col("product_id").alias("topic"),
        to_date("reviewed_at").alias("day"),
        col("rating").isin(*HIGH_RATINGS).alias("is_praise"),
    )
    events = reviews.filter(col("rating").isin(*LOW_RATINGS, *HIGH_RATINGS)).select(
        col("customer_id").alias("member"), event_key.alias("event")
    )
    matches = find_repeated_cooccurrences(events).withColumnsRenamed(
        {"first": "customer_a", "second": "customer_b"}
    )
    pair_stats = matches.groupBy("customer_a", "customer_b").agg(
        count_distinct("event.topic").alias("shared_products"),
        F.min("event.day").alias("first_day"),
        F.max("event.day").alias("last_day"),
    )
    return pair_stats.filter(col("shared_products") >= min_products)


def _rating_aggs() -> list[Column]:
    return [
        count("*").alias("n"),
        count_if("is_flagged").alias("flagged"),
        avg("rating").alias("mean_rating"),
    ]
