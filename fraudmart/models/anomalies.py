"""Rank accounts by anomalous behaviour, without using fraud labels.

An account's *surprisal* for a behaviour is the negative log of its empirical tail probability: the fraction of
accounts with an equal or higher value. Its score is the sum of its surprisals (Li et al., "ECOD: Unsupervised outlier
detection using empirical cumulative distribution functions"). The method is non-parametric, so an outlier such as a
reseller cannot distort the scale for other accounts, and the largest surprisal explains the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, ln, struct, when

from fraudmart.analytics.refunds import with_diversion_flag
from fraudmart.operators.joins import lookup, union_all
from fraudmart.operators.ordering import with_global_row_number
from fraudmart.sources.shop import Source, read_tables
from fraudmart.storage.scratch import materialize

# Ratios are smoothed by adding 1 to the denominator, so a single event does not make an account an outlier.
BEHAVIOURS = {
    "orders_per_day": "orders / (datediff(last_order_day, first_order_day) + 7)",
    "night_orders": "night_orders / (orders + 1)",
    "orders_when_new": "orders_when_new / (orders + 1)",
    "shipped_elsewhere": "shipped_elsewhere / (orders + 1)",
    "promo_use": "redemptions / (orders + 1)",
    "unverified_reviews": "unverified_reviews / (reviews + 1)",
    "reviews_per_order": "reviews / (orders + 1)",
    "refunds_per_order": "refunds / (orders + 1)",
    "diverted_refunds": "diverted_refunds / (refunds + 1)",
}

# Behaviours are binned on a log scale with this many bins per factor of e. No count exceeds 2 ** 63,
# so each behaviour has fewer than 900 bins, regardless of the number of accounts.
_BINS_PER_LOG_UNIT = 20

_EVENT_COUNT_COLUMNS = ("orders", "redemptions", "reviews", "refunds")


def customer_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's ``anomaly_score``, ``anomaly_rank`` (most anomalous first) and ``top_behaviour``.

    Event counts are included to show how much evidence supports the score. An account with no activity scores 0
    and has a null ``top_behaviour``.
    """
    bin_exprs = (
        f"'{name}', floor({_BINS_PER_LOG_UNIT} * ln(1 + coalesce({expr}, 0)))"
        for name, expr in BEHAVIOURS.items()
    )
    binned_df = materialize(_aggregate_customer_activity(spark, source)).selectExpr(
        "customer_id",
        *_EVENT_COUNT_COLUMNS,
        f"stack({len(BEHAVIOURS)}, {', '.join(bin_exprs)}) AS (behaviour, rung)",
    )
    window = Window.partitionBy("behaviour")
    surprisal = ln(
        F.sum("count").over(window) / F.sum("count").over(window.orderBy(desc("rung")))
    )
    # Decimal sums are order-independent, which keeps the ranking deterministic.
    surprisal_df = (
        binned_df.groupBy("behaviour", "rung")
        .count()
        .withColumn("surprise", surprisal.cast("decimal(8,6)"))
    )

    top_behaviour = F.max(when(col("surprise") > 0, struct("surprise", "behaviour")))[
        "behaviour"
    ]
    scores_df = (
        binned_df.join(broadcast(surprisal_df), ["behaviour", "rung"])
        .groupBy("customer_id", *_EVENT_COUNT_COLUMNS)
        .agg(
            F.sum("surprise").cast("double").alias("anomaly_score"),
            top_behaviour.alias("top_behaviour"),
        )
    )
    ranked_df = with_global_row_number(
        scores_df, [desc("anomaly_score"), "customer_id"], "anomaly_rank"
    )
    return ranked_df.select(
        "customer_id",
        "anomaly_score",
        "anomaly_rank",
        "top_behaviour",
        *_EVENT_COUNT_COLUMNS,
    )


def _aggregate_customer_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of activity counts per account, using a single aggregation over all event types."""
    customers, orders, promo_usage, reviews, refunds = read_tables(
        spark,
        source,
        "customers",
        "shop_orders",
        "promo_usage",
        "product_reviews",
        "refund_records",
    )
    events_df = union_all(
        [
            customers.selectExpr("customer_id", "true AS is_account"),
            lookup(
                orders,
                customers.select("customer_id", "city", "registered_at"),
                "customer_id",
                "inner",
            ).selectExpr(
                "customer_id",
                "to_date(order_date) AS order_day",
                "hour(order_date) BETWEEN 1 AND 5 AS at_night",
                "datediff(to_date(order_date), to_date(registered_at)) < 7 AS when_new",
                "lower(trim(shipping_city)) != lower(trim(city)) AS elsewhere",
            ),
            promo_usage.select("customer_id", "usage_id"),
            reviews.selectExpr(
                "customer_id", "is_verified IS NOT TRUE AS is_unverified"
            ),
            with_diversion_flag(refunds, customers).select(
                "customer_id", "is_diverted"
            ),
        ]
    )
    agg_exprs = (
        "bool_or(is_account) AS is_account",
        "count(order_day) AS orders",
        "min(order_day) AS first_order_day",
        "max(order_day) AS last_order_day",
        "count_if(at_night) AS night_orders",
        "count_if(when_new) AS orders_when_new",
        "count_if(elsewhere) AS shipped_elsewhere",
        "count(usage_id) AS redemptions",
        "count(is_unverified) AS reviews",
        "count_if(is_unverified) AS unverified_reviews",
        "count(is_diverted) AS refunds",
        "count_if(is_diverted) AS diverted_refunds",
    )
    return (
        events_df.groupBy("customer_id")
        .agg(*map(F.expr, agg_exprs))
        .filter("is_account")
    )
