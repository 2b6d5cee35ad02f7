"""Model performance and churn risk queries over historical scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from seasonkeep.operators import calibration, grid_metrics, metrics, risk
from seasonkeep.sources.inputs import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_history")


def _read_cases(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    guests = read_table(spark, data_dir, "guests")
    return metrics.build_cases_from_history(_read_scores(spark, data_dir), guests, by)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false positive rate at every threshold for each run."""
    return metrics.precision_recall_curve(_read_cases(spark, data_dir))


def best_f2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F2 for each run."""
    return metrics.best_threshold(_read_cases(spark, data_dir)).select(
        *metrics.RUN_KEYS,
        "best_threshold",
        "flagged",
        "churn_precision",
        "churn_recall",
        "f2_score",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by actual and predicted outcome for each run."""
    return metrics.confusion_matrix(_read_cases(spark, data_dir))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, recall, precision, F2, ROC AUC and average precision for each run."""
    return metrics.metrics_report(_read_cases(spark, data_dir))


def legacy_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-run metrics treating the flag as a renewal, to reconcile legacy reports."""
    return metrics.legacy_metrics_report(_read_cases(spark, data_dir))


def metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by run and home state to identify where the model misses churners."""
    group_cols = [*metrics.RUN_KEYS, "guest_state"]
    return metrics.metrics_report(
        _read_cases(spark, data_dir, "guest_state"), group_cols
    ).selectExpr(
        *group_cols,
        "tp + fn + fp + tn AS cases",
        "tp + fn AS churners",
        "tp + fp AS flagged",
        "churn_recall",
        "churn_precision",
        "f2_score",
        "roc_auc",
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains by risk decile to show how many churners a campaign would reach."""
    return metrics.gains_by_decile(_read_cases(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates by score bin."""
    return calibration.calibration_bins(_read_cases(spark, data_dir))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from each run's scores to observed churn probabilities."""
    return calibration.calibrated_scores(_read_cases(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-run ROC AUC within 0.005 and average precision within 0.01, without sorting."""
    return grid_metrics.approx_ranking_metrics(_read_cases(spark, data_dir))


def approx_f2_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a threshold for each run with F2 within 0.005 of the optimum, without sorting."""
    return grid_metrics.approx_best_threshold(_read_cases(spark, data_dir))


def flag_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one at-risk decision per customer from the latest run."""
    return risk.get_latest_run_decisions(_read_scores(spark, data_dir))


def outreach_list(
    spark: SparkSession, data_dir: str, per_state: int = risk.OUTREACH_PER_STATE
) -> DataFrame:
    """Return each home state's top at-risk customers by churn score, with their last visit."""
    guests = read_table(spark, data_dir, "guests")
    visits = read_table(spark, data_dir, "visits")
    return risk.outreach_list(_read_scores(spark, data_dir), guests, visits, per_state)


def expected_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast renewals by home state for each run."""
    return risk.forecast_renewals(
        _read_scores(spark, data_dir), read_table(spark, data_dir, "guests")
    )


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by risk status transition between consecutive runs."""
    return risk.count_risk_transitions(_read_scores(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score distribution drift between runs, without requiring labels."""
    return risk.compute_score_drift(_read_scores(spark, data_dir))
