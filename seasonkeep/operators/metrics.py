"""Exact evaluation metrics for churn scores, with churn as the positive class.

The operators take *cases*: rows with a ``predicted_churn`` score, its ``threshold``, and the counts
of ``churners`` and ``renewers`` with that score. Scores are never rounded or binned.
``group_cols`` lists the columns to group by, such as the scoring run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.functions.ratios import RECALL_BETA, f_beta, ratio
from seasonkeep.operators.ordered import with_running_totals
from seasonkeep.operators.skew import Slices
from seasonkeep.schemas import CUSTOMER_KEY, LABEL

RUN_KEYS = ("scored_at",)
IS_FLAGGED = "predicted_churn >= threshold"
CONFUSION_COUNTS = ("tp", "fn", "fp", "tn")

# Avoids division by zero in the threshold search when precision and recall are both 0.
_SEARCH_EPSILON = 1e-9

_CONFUSION_EXPRS = {
    "tp": f"sum(if({IS_FLAGGED}, churners, 0))",
    "fn": f"sum(if({IS_FLAGGED}, 0, churners))",
    "fp": f"sum(if({IS_FLAGGED}, renewers, 0))",
    "tn": f"sum(if({IS_FLAGGED}, 0, renewers))",
}


def build_cases_from_history(
    scores: DataFrame, guests: DataFrame, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Join historical scores to the outcomes in ``guests``, keeping its ``segment_cols``.

    Duplicate guest rows are pre-aggregated into counts, so they all contribute without join
    fan-out. With ``segment_cols`` a customer can have several outcome rows, so duplicate scores
    are pre-aggregated too.
    """
    outcomes = (
        guests.filter(col(LABEL).isNotNull())
        .groupBy(CUSTOMER_KEY, *segment_cols)
        .agg(
            *named_expressions(
                churners=f"count_if(NOT {LABEL})", renewers=f"count_if({LABEL})"
            )
        )
    )
    slices = Slices.measure(scores, [CUSTOMER_KEY])
    if not segment_cols:
        return slices.join(scores, outcomes)
    cases = slices.join(
        scores.groupBy(*scores.columns).agg(*named_expressions(_copies="count(*)")),
        outcomes,
    )
    weighted_counts = {
        name: col(name) * col("_copies") for name in ("churners", "renewers")
    }
    return cases.withColumns(weighted_counts).drop("_copies")


def build_labelled_cases(scored_df: DataFrame) -> DataFrame:
    """Build cases from scored rows that include the label column, dropping unlabelled rows."""
    return scored_df.filter(col(LABEL).isNotNull()).selectExpr(
        "*", f"bigint(NOT {LABEL}) AS churners", f"bigint({LABEL}) AS renewers"
    )


def cumulative_counts(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count cases per distinct score, with ``running_*`` totals of cases at or above that score."""
    confusion_exprs = _CONFUSION_EXPRS if "threshold" in cases.columns else {}
    score_counts = cases.groupBy(*group_cols, "predicted_churn").agg(
        *named_expressions(
            churners="sum(churners)", renewers="sum(renewers)", **confusion_exprs
        )
    )
    counts_with_sort_key = score_counts.selectExpr("*", "-predicted_churn AS _safety")
    return with_running_totals(
        counts_with_sort_key, group_cols, ["_safety"], ["churners", "renewers"]
    )


def precision_recall_curve(
    cases: DataFrame, group_cols: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute precision, recall and false positive rate using each distinct score as a threshold."""
    return _compute_curve_points(cases, group_cols).drop(
        "total_churners", "total_renewers"
    )


def _compute_curve_points(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return cumulative_counts(cases, group_cols).select(
        *group_cols,
        *named_expressions(
            cutoff="predicted_churn",
            tp="running_churners",
            fp="running_renewers",
            churn_precision="running_churners / (running_churners + running_renewers)",
        ),
        ratio("running_churners", "total_churners").alias("churn_recall"),
        ratio("running_renewers", "total_renewers").alias("false_positive_rate"),
        "total_churners",
        "total_renewers",
    )


def best_threshold(
    cases: DataFrame, group_cols: Sequence[str] = RUN_KEYS, beta: float = RECALL_BETA
) -> DataFrame:
    """Return the threshold that maximises F-beta (the lowest if tied), along with its counts."""
    precision = col("churn_precision")
    recall = col("churn_recall")
    f_score = (
        (1 + beta**2)
        * precision
        * recall
        / (beta**2 * precision + recall + _SEARCH_EPSILON)
    )
    operating_point = struct(
        *named_expressions(best_threshold="cutoff", flagged="tp + fp"),
        precision,
        recall,
        f_beta(col("tp"), col("fp"), col("total_churners"), beta).alias("f2_score"),
        "tp",
        "fp",
        "total_churners",
        "total_renewers",
    )
    best_point = max_by(operating_point, struct(f_score, -col("cutoff")))
    return (
        _compute_curve_points(cases, group_cols)
        .groupBy(*group_cols)
        .agg(best_point.alias("best"))
        .select(*group_cols, "best.*")
    )


def confusion_matrix(
    cases: DataFrame, group_cols: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return the confusion matrix as four rows per group, including zero-count cells."""
    cells = "'churn', 'churn', tp, 'churn', 'renew', fn, 'renew', 'churn', fp, 'renew', 'renew', tn"
    counts = cases.groupBy(*group_cols).agg(*named_expressions(**_CONFUSION_EXPRS))
    return counts.selectExpr(
        *group_cols, f"stack(4, {cells}) AS (actual, predicted, cases)"
    )


def threshold_metrics(tp: str, fn: str, fp: str, tn: str) -> list[Column]:
    """Build accuracy, recall, precision and F2 expressions from the confusion count columns."""
    positives = expr(f"{tp} + {fn}")
    return [
        ratio(expr(f"{tp} + {tn}"), expr(f"{tp} + {fn} + {fp} + {tn}")).alias(
            "accuracy"
        ),
        ratio(tp, positives).alias("churn_recall"),
        ratio(tp, expr(f"{tp} + {fp}")).alias("churn_precision"),
        f_beta(col(tp), col(fp), positives).alias("f2_score"),
    ]


def ranking_metrics() -> list[Column]:
    """Build ROC AUC and average precision aggregates over ``cumulative_counts`` output.

    AUC gives ties half weight and is null unless both classes are present. Average precision is the
    mean precision at each churner's score, which differs from MLlib's interpolated ``areaUnderPR``.
    """
    return named_expressions(
        roc_auc="""try_divide(
            sum(renewers * (running_churners - churners / 2)),
            double(sum(churners)) * sum(renewers))""",
        avg_precision="""coalesce(try_divide(
            sum(churners * (running_churners / (running_churners + running_renewers))),
            sum(churners)), 0)""",
    )


def metrics_report(cases: DataFrame, group_cols: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Report confusion counts and metrics at the threshold, plus ROC AUC and average precision.

    If ``group_cols`` is empty, the report always has one row, even for empty input.
    """
    count_exprs = named_expressions(
        **{name: f"coalesce(sum({name}), 0)" for name in CONFUSION_COUNTS}
    )
    return (
        cumulative_counts(cases, group_cols)
        .groupBy(*group_cols)
        .agg(*count_exprs, *ranking_metrics())
        .select(
            *group_cols,
            *CONFUSION_COUNTS,
            *threshold_metrics(*CONFUSION_COUNTS),
            "roc_auc",
            "avg_precision",
        )
    )


def legacy_metrics_report(
    cases: DataFrame, group_cols: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Report legacy metrics that compare the churn flag directly with the renewal label.

    This inverts the meaning of every prediction. Use it only to reconcile older reports.
    """
    return metrics_report(cases, group_cols).select(
        *group_cols,
        *threshold_metrics(tp="fn", fn="tp", fp="tn", tn="fp"),
        *named_expressions(
            roc_auc="1 - roc_auc",
            avg_precision="avg_precision",
            confusion_matrix="array(array(fn, tp), array(tn, fp))",
        ),
    )


def gains_by_decile(
    cases: DataFrame, group_cols: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute cumulative gains and lift per score decile, with the highest risk in decile 1.

    Tied cases share a decile, so some deciles may be missing.
    """
    higher_risk_count = "running_churners + running_renewers - churners - renewers"
    decile = (
        f"int(1 + 10 * ({higher_risk_count}) div (total_churners + total_renewers))"
    )
    churn_rate = expr("sum(churners) / sum(churners + renewers)")
    overall_rate = expr("max(total_churners / (total_churners + total_renewers))")
    return (
        cumulative_counts(cases, group_cols)
        .groupBy(*group_cols, *named_expressions(decile=decile))
        .agg(
            *named_expressions(
                cases="sum(churners + renewers)",
                churners="sum(churners)",
                min_score="min(predicted_churn)",
            ),
            ratio(F.max("running_churners"), F.max("total_churners")).alias(
                "cumulative_recall"
            ),
            ratio(churn_rate, overall_rate).alias("lift"),
        )
    )
