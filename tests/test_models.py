"""Test model scores for holdout performance, label leakage and robustness to bad input."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fraudmart.models.anomalies import customer_anomaly_scores
from fraudmart.models.classifier import score
from fraudmart.models.supervised import (
    fake_review_model,
    order_fraud_model,
    refund_abuse_model,
    refund_examples,
)
from fraudmart.schemas.shop import SHOP_TABLES
from fraudmart.sources.shop import read_table
from tests.shops import make_records, write_shop
from tests.support import rows_of, fetch_sorted_sql_rows

MODELS = [
    pytest.param(order_fraud_model, "shop_orders", "order_date", 0.75, id="orders"),
    pytest.param(
        fake_review_model, "product_reviews", "reviewed_at", 0.78, id="reviews"
    ),
    pytest.param(
        refund_abuse_model, "refund_records", "created_at", 0.72, id="refunds"
    ),
]


def compute_pairwise_auc(scored):
    """Return ROC AUC: the probability that a flagged row scores above an unflagged one, counting ties as half."""
    positives = [value for value, label in scored if label is True]
    negatives = [value for value, label in scored if label is False]
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def override_columns(spark, source, table, **columns):
    tables = {name: read_table(spark, source, name) for name in SHOP_TABLES}
    return tables | {
        table: tables[table].withColumns(
            {name: F.expr(expr) for name, expr in columns.items()}
        )
    }


@pytest.mark.parametrize("model, table, moment, least_accuracy", MODELS)
def test_holdout_auc_meets_threshold_without_label_leakage(
    spark, sample, model, table, moment, least_accuracy
):
    scored = rows_of(model(spark, sample))
    assert compute_pairwise_auc([row[1:] for row in scored]) >= least_accuracy

    flipped = override_columns(
        spark,
        sample,
        table,
        is_flagged=f"IF({moment} < DATE '2025-05-01', is_flagged, NOT is_flagged)",
    )
    assert [row[1] for row in rows_of(model(spark, flipped))] == [
        row[1] for row in scored
    ]


@pytest.mark.parametrize("model, table, moment, least_accuracy", MODELS)
def test_every_holdout_row_gets_valid_probability_on_edge_cases(
    spark, awkward, model, table, moment, least_accuracy
):
    scored = rows_of(model(spark, awkward))
    holdout_sql = f"SELECT #1, is_flagged FROM {table} WHERE ({moment} < DATE '2025-05-01') IS NOT TRUE"
    assert [(id, label) for id, _, label in scored] == fetch_sorted_sql_rows(
        awkward, holdout_sql
    )
    assert all(0 <= value <= 1 for _, value, _ in scored)


@pytest.mark.parametrize("label", ["true", "false", "NULL"])
def test_scores_are_constant_unless_training_data_has_both_classes(
    spark, sample, label
):
    scores = refund_abuse_model(
        spark, override_columns(spark, sample, "refund_records", is_flagged=label)
    )
    assert rows_of(scores.select("score").distinct()) == [(0.5,)]


def test_saved_model_reproduces_scores_and_ignores_refund_outcome(
    spark, sample, tmp_path
):
    scored = refund_abuse_model(spark, sample, str(tmp_path / "model"))
    masked_tables = override_columns(
        spark,
        sample,
        "refund_records",
        refund_status="'x'",
        processed_by="NULL",
        processed_at="NULL",
    )
    rescored = score(
        PipelineModel.load(str(tmp_path / "model")),
        refund_examples(spark, masked_tables),
    )
    assert set(rows_of(scored)) < set(rows_of(rescored))


def test_every_account_has_unique_rank_ordered_by_score(spark, source):
    ranked = rows_of(
        customer_anomaly_scores(spark, source),
        "anomaly_rank",
        "anomaly_score",
        "customer_id",
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: (-row[1], row[2]))
    assert sorted(row[2:] for row in ranked) == fetch_sorted_sql_rows(
        source, "SELECT customer_id FROM customers"
    )


def test_anomaly_scores_detect_flagged_accounts_without_labels(spark, sample):
    scores = dict(
        rows_of(customer_anomaly_scores(spark, sample), "customer_id", "anomaly_score")
    )
    labels = fetch_sorted_sql_rows(
        sample,
        "SELECT customer_id, avg(is_flagged::INT) >= 0.3 "
        "FROM shop_orders JOIN customers USING (customer_id) GROUP BY 1",
    )
    assert (
        compute_pairwise_auc([(scores[customer], label) for customer, label in labels])
        >= 0.8
    )

    unlabelled = {
        name: read_table(spark, sample, name).withColumn("is_flagged", lit(None))
        for name in SHOP_TABLES
    }
    assert (
        dict(
            rows_of(
                customer_anomaly_scores(spark, unlabelled),
                "customer_id",
                "anomaly_score",
            )
        )
        == scores
    )


def test_top_behaviour_identifies_most_anomalous_feature(spark, tmp_path):
    shop_data = {
        "customers": make_records("customer_id", *[(id,) for id in range(21)]),
        "shop_orders": make_records(
            "order_id customer_id", *[(id, id) for id in range(20)]
        ),
        "refund_records": make_records("refund_id customer_id", (1, 7), (2, 7)),
    }
    ranked = customer_anomaly_scores(spark, write_shop(tmp_path, shop_data))
    top_and_bottom = rows_of(
        ranked.filter("anomaly_rank IN (1, 21)"),
        "anomaly_rank",
        "customer_id",
        "top_behaviour",
    )
    assert top_and_bottom == [(1, 7, "refunds_per_order"), (21, 20, None)]
