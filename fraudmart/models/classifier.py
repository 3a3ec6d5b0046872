"""Train, save and apply the classifier used by the three supervised models.

An *example* is a row with an ID, the timestamp ``happened_at``, the label ``is_flagged`` and then its features.
Features are indicators and log transforms on a similar small scale, so one L2 penalty suits them all.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from fraudmart.functions.nulls import is_true, all_not_null
from fraudmart.storage.scratch import materialize, new_scratch_path

# Events before this date are used for training; the rest are scored.
TRAIN_BEFORE = date(2025, 5, 1)

# The L2 penalty has the weight of this many examples, so its effect decreases as the training set grows.
_PRIOR_STRENGTH = 2.0


def build_examples(
    df: DataFrame, id_column: str, time_column: str, features: Mapping[str, str]
) -> DataFrame:
    """Build examples from a mapping of feature names to numeric or boolean SQL expressions. Nulls become 0."""
    feature_exprs = (
        f"coalesce(CAST({expression} AS DOUBLE), 0) AS {name}"
        for name, expression in features.items()
    )
    return df.selectExpr(
        id_column, f"{time_column} AS happened_at", "is_flagged", *feature_exprs
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the labelled examples. If either class is missing, it predicts a constant score."""
    features = examples.columns[3:]
    labelled = examples.filter(all_not_null("is_flagged")).selectExpr(
        "CAST(is_flagged AS DOUBLE) AS label", *features
    )
    row_count, flagged_count = labelled.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if flagged_count in (0, row_count):
        labelled = examples.sparkSession.range(2).selectExpr(
            "id AS label", *(f"0D AS {name}" for name in features)
        )
    regression = LogisticRegression(
        regParam=_PRIOR_STRENGTH / max(row_count, 1), standardization=False, tol=1e-4
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=features, outputCol="features"), regression]
    ).fit(labelled)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's ID, predicted probability of being flagged (``score``) and label for evaluation.

    The model is applied as a plain column expression, so no vectors are built and no model is shipped to tasks.
    Coefficients are rounded because their last digits depend on task completion order during training.
    """
    assembler, regression = model.stages
    intercept, *weights = (
        round(float(value), 6)
        for value in (regression.intercept, *regression.coefficients)
    )
    log_odds = sum(
        (col(name) * weight for name, weight in zip(assembler.getInputCols(), weights)),
        lit(intercept),
    )
    return examples.select(
        examples.columns[0], (1 / (1 + exp(-log_odds))).alias("score"), "is_flagged"
    )


def train_and_score(
    examples: DataFrame, train_before: date, model_path: str | None
) -> DataFrame:
    """Train on the examples before ``train_before`` and score the rest, including those with no timestamp.

    The model is saved to ``model_path``, which must not exist yet. Reuse it with
    ``score(PipelineModel.load(path), examples)``.
    """
    examples = materialize(examples)
    is_training = is_true(col("happened_at") < train_before)
    model = train(examples.filter(is_training))
    model.save(model_path or new_scratch_path(examples.sparkSession, "model"))
    return score(model, examples.filter(~is_training))
