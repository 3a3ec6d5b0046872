"""Daily fraud summary for the dashboards, aggregated from the three fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fraudmart.functions.measures import combined_fraud_totals, fraud_totals, rate
from fraudmart.functions.signals import city_or_unknown
from fraudmart.operators.joins import lookup, union_all

# The three fraud_type values, and the placeholder city used for reviews.
TRANSACTION_FRAUD = "transaction_fraud"
FAKE_REVIEW = "fake_review"
REFUND_ABUSE = "refund_abuse"
ALL_CITIES = "ALL"


def build_fraud_summary(
    tables: Mapping[str, DataFrame], once_per_order: bool = False
) -> DataFrame:
    """Return one row per day, city and fraud type from the star schema ``tables``, keyed by name."""
    return union_all(
        [
            aggregate_daily_transaction_fraud(
                tables["fact_transactions"], tables["dim_location"], once_per_order
            ),
            aggregate_daily_fake_reviews(tables["fact_reviews"]),
            aggregate_daily_refund_abuse(
                tables["fact_refunds"], tables["dim_customer"]
            ),
        ]
    )


def aggregate_daily_transaction_fraud(
    transactions: DataFrame, locations: DataFrame, once_per_order: bool = False
) -> DataFrame:
    """Aggregate transactions by day and shipping city. Same-named cities in different provinces are grouped together.

    Each fact row repeats its order's amount, and the dashboards count and sum every row. Set
    ``once_per_order`` to deduplicate by order, which gives the actual revenue.
    """
    if once_per_order:
        order_columns = (
            "order_id",
            "date_key",
            "location_key",
            "net_amount",
            "is_flagged",
        )
        transactions = transactions.select(*order_columns).distinct()
    city_lookup_df = locations.selectExpr("location_id AS location_key", "city")
    return _format_summary_rows(
        _aggregate_by_day_and_city(
            transactions, "net_amount", city_lookup_df, "location_key"
        ),
        TRANSACTION_FRAUD,
    )


def aggregate_daily_fake_reviews(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews by day. Reviews have no location or amount."""
    df = reviews.withColumns({"city": lit(ALL_CITIES), "no_amount": lit(0)})
    return _format_summary_rows(
        df.groupBy("date_key", "city").agg(*fraud_totals("no_amount")), FAKE_REVIEW
    )


def aggregate_daily_refund_abuse(refunds: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate refunds by processing date and the customer's home city."""
    city_lookup_df = customers.selectExpr("customer_id AS customer_key", "city")
    return _format_summary_rows(
        _aggregate_by_day_and_city(
            refunds, "refund_amount", city_lookup_df, "customer_key"
        ),
        REFUND_ABUSE,
    )


def _aggregate_by_day_and_city(
    fact_df: DataFrame, amount_column: str, city_lookup_df: DataFrame, join_key: str
) -> DataFrame:
    # Pre-aggregate by surrogate key to avoid shuffling individual fact rows for the join.
    totals_df = fact_df.groupBy("date_key", join_key).agg(*fraud_totals(amount_column))
    joined_df = lookup(totals_df, city_lookup_df, join_key, "inner")
    return joined_df.groupBy("date_key", city_or_unknown("city").alias("city")).agg(
        *combined_fraud_totals()
    )


def _format_summary_rows(totals_df: DataFrame, fraud_type: str) -> DataFrame:
    return totals_df.withColumn("fraud_rate", rate("flagged", "n")).selectExpr(
        "date_key",
        "city",
        f"'{fraud_type}' AS fraud_type",
        "n AS total_transactions",
        "flagged AS flagged_transactions",
        "amount AS total_amount",
        "fraud_amount",
        "fraud_rate",
    )
