"""Check that every query with a SQL equivalent matches its DuckDB reference result."""

import pytest

from seasonkeep.plans import (
    features,
    features_sql,
    files,
    files_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    usage,
    usage_sql,
)
from tests.compare import assert_same_rows, run_sql

QUERIES = {
    name: (query, getattr(sql_module, f"{name.upper()}_SQL"))
    for plan_module, sql_module in [
        (features, features_sql),
        (files, files_sql),
        (monitoring, monitoring_sql),
        (quality, quality_sql),
        (scoring, scoring_sql),
        (usage, usage_sql),
    ]
    for name, query in vars(plan_module).items()
    if hasattr(sql_module, f"{name.upper()}_SQL")
}


def assert_query_matches_sql(spark, name, data_dir):
    query, sql = QUERIES[name]
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "customer_features",
        "file_load_report",
        "numeric_profile",
        "metrics_report",
        "outreach_list",
        "evaluate_latest_model",
    ],
)
def test_matches_sql_on_full_season(spark, medium_dir, name):
    assert_query_matches_sql(spark, name, medium_dir)


@pytest.mark.parametrize(
    "name",
    [
        "visit_purchase_detail",
        "trip_gaps",
        "customer_features",
        "monthly_feature_snapshots",
        "incremental_feature_refresh",
        "resort_trip_mix",
        "metrics_by_state",
        "precision_recall_curve",
    ],
)
def test_matches_sql_with_hot_keys_sliced_and_broadcast_disabled(
    spark, odd_dir, as_if_large, name
):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "constraint_tests",
        "join_losses",
        "data_audit",
        "numeric_profile",
        "feature_correlations",
        "evaluate_latest_model",
        "register_retuned_model",
        "compare_registered_models",
        "loss_by_tree_count",
        "monthly_feature_snapshots",
    ],
)
def test_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
