"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoff levels from lenient to strict, fixed before any labels are seen. Within each stratum,
such as a language, the levels are tested in order on the labelled documents. The null hypothesis is that applying
all rules at that level rejects more than ``max_false_rejection`` of the good documents, and a level is certified
if an exact binomial test rejects it. Testing stops at a stratum's first failure, and the error budget is split
across strata (fixed-sequence testing with a Bonferroni correction; Angelopoulos et al., "Learn then Test"). Strata
with too few labels to pass any test cannot be wrongly certified and are excluded from the correction (Tarone), so
rare languages do not reduce statistical power for the others.

A more lenient cutoff rejects fewer documents, so it inherits the guarantee. Each rule therefore uses the certified
level that misclassifies the fewest labelled documents, and is disabled where it gives no improvement.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    posexplode,
    size,
    try_divide,
)

from fraudmart.llm.rows import unpack_row, pack_row
from fraudmart.llm.text_measures import MEASURES, text_measures
from fraudmart.llm.workers import ship_library
from fraudmart.operators.joins import lookup
from fraudmart.storage.scratch import Scratch, materialize

NUM_CUTOFF_LEVELS = 32

# Documents that are too short or too repetitive are rejected regardless of the labels.
BASE_REJECT_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if the ratio of two measures exceeds a cutoff between ``lenient`` and ``strict``."""

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def value(self) -> Column:
        return coalesce(try_divide(self.numerator, self.denominator), lit(0.0))

    def ladder(self) -> list[float]:
        return np.geomspace(self.lenient, self.strict, NUM_CUTOFF_LEVELS).tolist()


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", lenient=2.0, strict=0.02),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.08),
    QualityRule("exclamations", "n_exclamations", "n_words", lenient=1.5, strict=0.02),
    QualityRule("digits", "n_digits", "word_chars", lenient=0.9, strict=0.08),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.25
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_words", lenient=0.5, strict=0.02),
    QualityRule("long_words", "word_chars", "n_words", lenient=40.0, strict=9.0),
    QualityRule("short_words", "n_words", "word_chars", lenient=0.9, strict=0.3),
)


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the columns of ``text_measures`` to every row."""
    ship_library(docs.sparkSession)
    measured = docs.select(pack_row(), text_measures("text").alias("measures"))
    return unpack_row(measured, **{name: col("measures")[name] for name in MEASURES})


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.03,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Calibrate rule cutoffs for each labelled ``stratum``.

    Returns one row per stratum with a map of ``cutoffs`` by rule, ``n_good``, ``n_bad`` and ``certified_rungs``.
    With probability ``confidence`` over the labelled sample, the cutoffs reject at most ``max_false_rejection`` of
    the good documents not already rejected by ``BASE_REJECT_CONDITION``, in all strata simultaneously. A stratum
    with too few labels to certify that bound gets no cutoffs. Null is treated as a separate stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Labels with nulls are ignored, conflicting
    labels for an id resolve to the minimum, and duplicate rows count once. Only counts per stratum, rule and cutoff
    level leave the tasks.
    """
    ship_library(measured.sparkSession)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .filter("good IS NOT NULL")
    )
    pass_counts = [_count_cutoffs_passed(rule) for rule in rules]
    scored = measured.filter(~expr(BASE_REJECT_CONDITION)).select(
        "doc_id",
        col(stratum).cast("string").alias("stratum"),
        array(*pass_counts).alias("passed"),
    )
    # The appended element represents all rules combined.
    by_rule = posexplode(array_append("passed", array_min("passed"))).alias(
        "rule", "rungs"
    )
    outcomes = (
        scored.distinct().join(doc_labels, "doc_id").select("stratum", "good", by_rule)
    )

    with Scratch() as scratch:
        histogram = scratch.store(
            outcomes.groupBy("stratum", "good", "rule", "rungs").count()
        )
        good_counts = (
            histogram.filter("good AND rule = 0")
            .groupBy("stratum")
            .agg(F.sum("count").alias("n_good"))
        )
        testable_strata = good_counts.filter(
            F.pow(1 - max_false_rejection, "n_good") <= 1 - confidence
        )
        alpha = (1 - confidence) / max(testable_strata.count(), 1)
        cutoffs = histogram.groupBy("stratum").applyInArrow(
            lambda counts: _choose_cutoffs(counts, rules, max_false_rejection, alpha),
            "stratum string, cutoffs map<string, double>, n_good long, n_bad long, certified_rungs long",
        )
        return materialize(cutoffs)


def apply_cutoffs(
    measured: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add ``base_failed``, the names of the ``failed_rules``, and ``kept`` to every row.

    A value equal to its cutoff passes. Null and empty texts fail the base check, which is the only check applied
    to strata without cutoffs. Long texts are not truncated, duplicate rows get the same result, and empty input
    yields empty output. Other columns pass through unless an added column has the same name.
    """
    rows = measured.select(
        pack_row(),
        col(stratum).cast("string").alias("stratum"),
        expr(BASE_REJECT_CONDITION).alias("base_failed"),
        create_map(
            *(column for rule in rules for column in (lit(rule.name), rule.value()))
        ).alias("ratios"),
    )
    evaluated = lookup(
        rows, cutoffs.select("stratum", "cutoffs"), "stratum"
    ).withColumn(
        "failed",
        expr(
            "map_keys(map_filter(ratios, (rule, ratio) -> ratio > try_element_at(cutoffs, rule)))"
        ),
    )
    passes_all_checks = expr("NOT base_failed AND size(failed) = 0")
    return unpack_row(
        evaluated,
        base_failed=col("base_failed"),
        failed_rules=col("failed"),
        kept=passes_all_checks,
    )


def binomial_tail(max_events: int, trials: int, rate: float) -> float:
    """Return the exact binomial CDF at ``max_events``. ``rate`` must be strictly between 0 and 1."""
    events = np.arange(1, max_events + 1)
    log_ratios = np.log((trials - events + 1) / events) + math.log(rate / (1 - rate))
    log_terms = trials * math.log1p(-rate) + np.concatenate(
        [[0.0], np.cumsum(log_ratios)]
    )
    return float(np.exp(log_terms).sum())


def certified_rungs(
    rejection_counts: Sequence[int],
    n_good: int,
    max_false_rejection: float,
    alpha: float,
) -> int:
    """Count consecutive cutoff levels, from the most lenient, that pass the binomial test at significance ``alpha``."""
    for level, count in enumerate(rejection_counts):
        if binomial_tail(count, n_good, max_false_rejection) > alpha:
            return level
    return len(rejection_counts)


def _count_cutoffs_passed(rule: QualityRule) -> Column:
    return size(F.filter(lit(rule.ladder()), lambda cutoff: rule.value() <= cutoff))


def _choose_cutoffs(
    counts: pa.Table,
    rules: Sequence[QualityRule],
    max_false_rejection: float,
    alpha: float,
) -> pa.Table:
    histogram = np.zeros((2, len(rules) + 1, NUM_CUTOFF_LEVELS + 1), np.int64)
    bin_indices = tuple(
        counts[name].to_numpy().astype(np.intp) for name in ("good", "rule", "rungs")
    )
    histogram[bin_indices] = counts["count"].to_numpy()
    bad_rejected, good_rejected = np.cumsum(histogram, axis=2)
    n_bad = bad_rejected[-1, -1]
    n_good = good_rejected[-1, -1]
    n_certified = certified_rungs(
        good_rejected[-1, :NUM_CUTOFF_LEVELS], n_good, max_false_rejection, alpha
    )

    cutoffs = []
    for rule, gains in zip(rules, (bad_rejected - good_rejected)[:, :n_certified]):
        if gains.max(initial=0) > 0:
            # Break ties with the middle level, which leaves the widest margin on both sides.
            best_levels = np.flatnonzero(gains == gains.max())
            cutoffs.append(
                (rule.name, rule.ladder()[best_levels[len(best_levels) // 2]])
            )
    columns = {
        "stratum": counts["stratum"][:1],
        "cutoffs": pa.array([cutoffs], pa.map_(pa.string(), pa.float64())),
        "n_good": [n_good],
        "n_bad": [n_bad],
        "certified_rungs": [n_certified],
    }
    return pa.table(columns)
