"""Probability calibration: measure and correct the score distortion caused by class weights."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.operators.metrics import RUN_KEYS
from seasonkeep.operators.skew import Slices
from seasonkeep.session import register_module_by_value
from seasonkeep.sources.scratch import materialize

SCORE_BINS = 10

register_module_by_value(__name__)


def score_bin() -> Column:
    """Bucket ``predicted_churn`` into equal-width bins 0 to 9; a score of 1 falls in the last."""
    bin_sql = f"int(least(floor(predicted_churn * {SCORE_BINS}), {SCORE_BINS - 1}))"
    return expr(bin_sql).alias("score_bin")


def calibration_bins(
    cases: DataFrame, group_cols: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute mean predicted churn, observed churn rate and Brier score for each score bin."""
    per_case = "/ sum(churners + renewers)"
    squared_errors = (
        "churners * pow(1 - predicted_churn, 2) + renewers * pow(predicted_churn, 2)"
    )
    return cases.groupBy(*group_cols, score_bin()).agg(
        *named_expressions(
            cases="sum(churners + renewers)",
            mean_predicted=f"sum(predicted_churn * (churners + renewers)) {per_case}",
            churn_rate=f"sum(churners) {per_case}",
            brier_score=f"sum({squared_errors}) {per_case}",
        )
    )


def calibrated_scores(
    cases: DataFrame, group_cols: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Fit an isotonic regression of churn on score, returning a row per group and distinct score.

    Adjacent scores are pooled until their churn rates are monotonic. The result is independent of
    pooling order, so a large group is first pooled within each slice, and only the remaining pools
    are merged in a single task. Their rates are distinct fractions, which bounds a slice of n
    cases to about n^(2/3) pools; in practice it is closer to n^(1/3).
    """
    points = materialize(
        cases.groupBy(*group_cols, "predicted_churn").agg(
            *named_expressions(
                cases="sum(churners + renewers)", churners="sum(churners)"
            )
        )
    )
    slices = Slices.measure(points, group_cols, ["predicted_churn"])
    fitted = _fit_isotonic_by_group(slices.assign(points), slices.columns)
    if slices.any_hot:
        fitted = _pool_across_slices(materialize(fitted), group_cols, slices)
    return fitted.select(*group_cols, "predicted_churn", "cases", "calibrated_churn")


def _pool_across_slices(
    fitted: DataFrame, group_cols: Sequence[str], slices: Slices
) -> DataFrame:
    fitted = fitted.withColumn("pool", struct(*slices.columns, "calibrated_churn"))
    pools = fitted.groupBy(*group_cols, "pool").agg(
        *named_expressions(
            predicted_churn="min(predicted_churn)",
            cases="sum(cases)",
            churners="sum(churners)",
        )
    )
    rates = _fit_isotonic_by_group(pools, group_cols).select("pool", "calibrated_churn")
    return fitted.drop("calibrated_churn").join(rates, "pool")


def _fit_isotonic_by_group(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    schema = points.withColumn("calibrated_churn", lit(None).cast("double")).schema
    return points.groupBy(*group_cols).applyInArrow(_with_pooled_rates, schema)


def _with_pooled_rates(points: pa.Table) -> pa.Table:
    points = points.sort_by("predicted_churn")
    rates = _pool_adjacent_violators(
        points["churners"].to_numpy(), points["cases"].to_numpy()
    )
    return points.append_column("calibrated_churn", pa.array(rates))


def _pool_adjacent_violators(churners: np.ndarray, cases: np.ndarray) -> np.ndarray:
    """Return the non-decreasing rates closest to ``churners / cases`` (Ayer et al., 1955)."""
    # Pool whole runs of non-increasing rates in vectorised passes to keep the Python loop short.
    starts = np.arange(len(cases))
    while True:
        rates = np.add.reduceat(churners, starts) / np.add.reduceat(cases, starts)
        starts = starts[np.r_[True, rates[1:] > rates[:-1]]]
        if len(starts) > 0.9 * len(rates):
            break

    pools: list[tuple[int, int, int]] = []
    totals = [
        np.add.reduceat(x, starts).tolist()
        for x in (churners, cases, np.ones_like(cases))
    ]
    for events, weight, size in zip(*totals):
        while pools and pools[-1][0] * weight >= events * pools[-1][1]:
            prev_pool = pools.pop()
            events = events + prev_pool[0]
            weight = weight + prev_pool[1]
            size = size + prev_pool[2]
        pools.append((events, weight, size))
    events, weights, size = np.array(pools).T
    return np.repeat(events / weights, size)
