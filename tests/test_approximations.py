"""Check that approximate results stay within their stated tolerance of the exact results."""

import math

import numpy as np
import pytest

from seasonkeep.operators import grid_metrics, metrics
from seasonkeep.operators.distributions import compute_quantiles
from seasonkeep.operators.usage import find_pooled_accounts
from seasonkeep.plans import monitoring, monitoring_sql, quality, usage, usage_sql
from seasonkeep.plans.features_sql import CUSTOMER_FEATURES_SQL
from seasonkeep.plans.quality_sql import NUMERIC_FEATURES
from tests.compare import run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_one_percent_in_rank(estimate, values, quantile):
    sorted_values = np.sort(values)
    max_rank = len(values) - 1
    lower = math.floor((quantile - 0.01) * max_rank)
    upper = math.ceil((quantile + 0.01) * max_rank)
    return sorted_values[lower] <= estimate <= sorted_values[upper]


def assert_ranking_metrics_close(estimates, exact):
    assert len(estimates) == len(exact)
    for estimate, expected in zip(estimates, exact):
        assert estimate["churners"] == expected["tp"] + expected["fn"]
        assert estimate["cases"] == sum(
            expected[name] for name in metrics.CONFUSION_COUNTS
        )
        assert estimate["roc_auc"] == pytest.approx(expected["roc_auc"], abs=0.005)
        assert estimate["avg_precision"] == pytest.approx(
            expected["avg_precision"], abs=0.01
        )


def test_approx_profile_quartiles_and_outlier_counts(spark, data_dir):
    features = run_sql(data_dir, CUSTOMER_FEATURES_SQL).to_pandas()
    profile = quality.approx_numeric_profile(spark, data_dir).collect()
    assert {row.feature for row in profile} == set(NUMERIC_FEATURES)
    for row in profile:
        values = features[row.feature].dropna()
        iqr_margin = 1.5 * (row.q3 - row.q1) + 1e-9
        assert row.value_rows == len(values)
        assert is_within_one_percent_in_rank(row.q1, values, 0.25)
        assert is_within_one_percent_in_rank(row.q3, values, 0.75)
        assert (
            row.outlier_rows
            == (~values.between(row.q1 - iqr_margin, row.q3 + iqr_margin)).sum()
        )


def test_approx_quantiles_on_high_cardinality_and_all_null_columns(spark):
    df = spark.range(500_000).selectExpr("sqrt(id) AS rising", "int(NULL) AS blank")
    blank, rising = sorted(
        compute_quantiles(df, df.columns, {"q1": 0.25}, exact=False).collect()
    )
    assert blank == ("blank", 500_000, None)
    assert rising.q1**2 / 500_000 == pytest.approx(0.25, abs=0.005)


def test_grid_metrics_within_tolerance_on_score_history(spark, data_dir):
    exact = (
        run_sql(data_dir, monitoring_sql.METRICS_REPORT_SQL)
        .sort_by("scored_at")
        .to_pylist()
    )
    estimates = sorted(monitoring.approx_ranking_metrics(spark, data_dir).collect())
    assert_ranking_metrics_close(estimates, exact)

    curves = run_sql(data_dir, monitoring_sql.PRECISION_RECALL_CURVE_SQL).to_pandas()
    threshold_rows = monitoring.approx_f2_threshold(spark, data_dir).collect()
    assert len(threshold_rows) == len(exact)
    for row in threshold_rows:
        curve = curves[curves.scored_at == row.scored_at]
        flagged = curve[curve.cutoff >= row.chosen_threshold]
        assert (row.tp, row.fp) == (flagged.tp.max(), flagged.fp.max())
        best_f2 = (5 * curve.tp / (4 * row.churners + curve.tp + curve.fp)).max()
        assert best_f2 - 0.005 <= row.f2_score <= best_f2 + 1e-12


def test_grid_metrics_within_tolerance_when_run_scores_fall_in_one_bin(spark):
    cases = spark.range(40_000).selectExpr(
        "id % 2 AS scored_at",
        "if(id % 2 = 0, id / 40000, 0.5 + id * 1e-12) AS predicted_churn",
        "bigint(pmod(hash(id), 40000) < id) AS churners",
        "1 - churners AS renewers",
    )
    exact = sorted(
        metrics.metrics_report(cases.selectExpr("*", "0.5 AS threshold")).collect()
    )
    assert_ranking_metrics_close(
        sorted(grid_metrics.approx_ranking_metrics(cases).collect()), exact
    )

    exact_f2 = [row.f2_score for row in sorted(metrics.best_threshold(cases).collect())]
    approx_f2 = [
        row.f2_score
        for row in sorted(grid_metrics.approx_best_threshold(cases).collect())
    ]
    assert approx_f2 == pytest.approx(exact_f2, abs=0.005)


def test_approx_distinct_customers_per_resort_and_month(spark, data_dir):
    exact = {
        (row["resort_key"], row["start_month"]): row
        for row in run_sql(data_dir, usage_sql.EXACT_RESORT_REACH_SQL).to_pylist()
    }
    estimates = usage.approx_resort_reach(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row.resort_key, row.start_month]
        assert row.visit_rows == expected["visit_rows"]
        assert row.customers == pytest.approx(expected["customers"], rel=0.05, abs=2)


def test_finds_pooled_accounts_regardless_of_partition_distribution(spark):
    purchases = spark.range(100_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 100 = 0 THEN -1 WHEN id BETWEEN 50001 AND 51020 THEN -2
                WHEN id % 250 = 1 THEN -3 ELSE id % 3000 END AS customer_key"""
    )
    actual = sorted(find_pooled_accounts(purchases).collect())
    assert actual == [(-2, 1010, 100_000), (-1, 1000, 100_000)]
