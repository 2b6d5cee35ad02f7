"""Approximate ranking metrics and thresholds from fixed-width score bins, for routine monitoring.

Only per-bin totals are shuffled, regardless of the number of scores. Binning loses the score order
within each bin, but the bin counts give a worst-case error bound. If a run's scores are
concentrated in so few bins that the bound exceeds the tolerance, the run is recomputed exactly.
The tolerances therefore hold for any score distribution.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, max_by, struct

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.functions.ratios import f_beta
from seasonkeep.operators.metrics import RUN_KEYS, cumulative_counts, ranking_metrics
from seasonkeep.operators.ordered import with_window_totals
from seasonkeep.operators.skew import filter_by_keys
from seasonkeep.sources.scratch import materialize

NUM_SCORE_BINS = 4_096


def approx_ranking_metrics(
    cases: DataFrame, auc_tolerance: float = 0.005, precision_tolerance: float = 0.01
) -> DataFrame:
    """Compute ROC AUC and average precision per run, within the given absolute tolerances."""
    # Precision at a churner is highest if the bin's churners rank first, lowest if they rank last.
    max_precision = (
        "running_churners / (running_churners + running_renewers - renewers)"
    )
    min_precision = (
        "1 - running_renewers / (running_churners - churners + 1 + running_renewers)"
    )
    within_tolerance = f"""
        sum(if(is_mixed, churners / 2 * renewers, 0))
            <= {auc_tolerance}D * sum(churners) * sum(renewers)
        AND sum(if(is_mixed AND churners > 0, churners * (({max_precision}) - ({min_precision})), 0))
            <= {precision_tolerance}D * sum(churners)"""

    def summarise(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*RUN_KEYS).agg(
            *_total_count_exprs(),
            *ranking_metrics(),
            *named_expressions(within_tolerance=within_tolerance),
        )

    return _summarise_with_exact_fallback(cases, summarise)


def approx_best_threshold(cases: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Find a threshold per run with F2 within ``tolerance`` of the optimum. Counts are exact."""
    tp = col("running_churners")
    fp = col("running_renewers")
    churners = col("total_churners")
    f2_score = f_beta(tp, fp, churners)
    # Upper bound for any threshold within a bin: flag all of its churners and none of its renewers.
    f2_upper_bound = f_beta(
        tp, expr("running_renewers - if(is_mixed, renewers, 0)"), churners
    )
    operating_point = struct(
        *named_expressions(chosen_threshold="predicted_churn"),
        tp.alias("tp"),
        fp.alias("fp"),
        f2_score.alias("f2_score"),
    )

    def summarise(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy(*RUN_KEYS)
            .agg(
                *_total_count_exprs(),
                max_by(
                    operating_point, struct(f2_score, -col("predicted_churn"))
                ).alias("best"),
                (F.max(f2_upper_bound) - F.max(f2_score) <= tolerance).alias(
                    "within_tolerance"
                ),
            )
            .select(*RUN_KEYS, "cases", "churners", "best.*", "within_tolerance")
        )

    return _summarise_with_exact_fallback(cases, summarise)


def _total_count_exprs() -> list[Column]:
    return named_expressions(cases="sum(churners + renewers)", churners="sum(churners)")


def _summarise_with_exact_fallback(
    cases: DataFrame, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarise each run from binned counts, using exact counts for runs outside the tolerance."""
    summary = materialize(summarise(_compute_binned_counts(cases)))
    fallback_runs = summary.filter("NOT within_tolerance").select(*RUN_KEYS)
    if not fallback_runs.isEmpty():
        exact_counts = cumulative_counts(filter_by_keys(cases, fallback_runs), RUN_KEYS)
        exact_summary = summarise(exact_counts.withColumn("is_mixed", lit(False)))
        summary = summary.filter("within_tolerance").unionByName(exact_summary)
    return summary.drop("within_tolerance")


def _compute_binned_counts(cases: DataFrame) -> DataFrame:
    """Compute binned ``cumulative_counts``, representing each bin by its minimum score."""
    bin_counts = cases.groupBy(
        *RUN_KEYS, *named_expressions(band=f"floor(predicted_churn * {NUM_SCORE_BINS})")
    ).agg(
        *named_expressions(
            predicted_churn="min(predicted_churn)",
            is_mixed="min(predicted_churn) < max(predicted_churn)",
            churners="sum(churners)",
            renewers="sum(renewers)",
        )
    )
    score_desc_window = Window.partitionBy(*RUN_KEYS).orderBy(desc("band"))
    return with_window_totals(bin_counts, score_desc_window, ["churners", "renewers"])
