from datetime import datetime

import numpy as np
import pytest

from seasonkeep.operators import metrics
from seasonkeep.operators.calibration import calibrated_scores
from seasonkeep.plans import monitoring
from seasonkeep.sources.inputs import create_dataframe
from tests.compare import run_sql

CASE_SCHEMA = """
    scored_at timestamp_ntz, predicted_churn double, threshold double, churners long, renewers long
"""


@pytest.fixture(scope="module")
def sixteen_cases(spark):
    churners = [0.9, 0.8, 0.6, 0.35, 0.05]
    renewers = [0.7, 0.6, 0.4, 0.3, 0.25, 0.2, 0.18, 0.15, 0.12, 0.1, 0.05]
    run_ts = datetime(2024, 1, 1)
    rows = [(run_ts, x, 0.35, 1, 0) for x in churners] + [
        (run_ts, x, 0.35, 0, 1) for x in renewers
    ]
    return create_dataframe(spark, rows, CASE_SCHEMA)


def test_metrics_match_hand_calculated_values(sixteen_cases):
    report = metrics.metrics_report(sixteen_cases).first()
    expected = (4, 1, 3, 8, 3 / 4, 4 / 5, 4 / 7, 20 / 27, 8 / 11, 1951 / 2800)
    assert report[1:] == pytest.approx(expected)


def test_legacy_metrics_match_hand_calculated_values(sixteen_cases):
    report = metrics.legacy_metrics_report(sixteen_cases).first()
    assert report[1:7] == pytest.approx(
        (1 / 4, 1 / 5, 1 / 9, 5 / 29, 3 / 11, 1951 / 2800)
    )
    assert report.confusion_matrix == [[1, 4], [8, 3]]


def test_best_threshold_depends_on_beta(sixteen_cases):
    assert metrics.best_threshold(sixteen_cases).first().best_threshold == 0.35
    assert metrics.best_threshold(sixteen_cases, beta=0.5).first().best_threshold == 0.8


def reference_isotonic_regression(churners, cases):
    """Compute isotonic regression using the max-min formula over weighted interval means."""
    events = np.r_[0, np.cumsum(churners)]
    weights = np.r_[0, np.cumsum(cases)]
    return [
        ((events[i:] - events[:i, None]) / (weights[i:] - weights[:i, None]))
        .min(1)
        .max()
        for i in range(1, len(events))
    ]


def test_calibration_matches_reference_on_edge_case_data(spark, odd_dir):
    score_counts = run_sql(
        odd_dir,
        """SELECT scored_at, predicted_churn, count(*) AS cases,
                  count(*) FILTER (NOT renewal_in_subsequent_season) AS churners
           FROM score_history JOIN guests USING (customer_key)
           WHERE renewal_in_subsequent_season IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    ).to_pandas()
    expected = [
        rate
        for _, run in score_counts.groupby("scored_at")
        for rate in reference_isotonic_regression(run.churners.values, run.cases.values)
    ]
    actual = sorted(monitoring.calibrated_scores(spark, odd_dir).collect())
    assert [row.cases for row in actual] == list(score_counts.cases)
    assert [row.calibrated_churn for row in actual] == pytest.approx(expected)


@pytest.mark.parametrize("trend", [0.5, -0.5])
def test_calibration_pools_across_slice_boundaries(spark, as_if_large, trend):
    rng = np.random.default_rng(3)
    scores = np.linspace(0, 1, 400)
    cases = rng.integers(1, 4, 400)
    churners = rng.binomial(cases, 0.5 + trend * (scores - 0.5))
    rows = [
        (datetime(2024, 1, 1), score, 0.5, events, total - events)
        for score, events, total in zip(
            scores.tolist(), churners.tolist(), cases.tolist()
        )
    ]
    actual = sorted(
        calibrated_scores(create_dataframe(spark, rows, CASE_SCHEMA)).collect()
    )
    expected = reference_isotonic_regression(churners, cases)
    assert [row.calibrated_churn for row in actual] == pytest.approx(expected)
