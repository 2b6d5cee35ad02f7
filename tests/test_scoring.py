import json
import math
import random
from dataclasses import replace
from datetime import datetime
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from seasonkeep.errors import RegistryError
from seasonkeep.jobs import apply
from seasonkeep.models.comparison import compare_models
from seasonkeep.models.ensemble import TreeEnsemble
from seasonkeep.models.explain import churn_reasons, shapley_importance
from seasonkeep.models.scoring import with_scores
from seasonkeep.operators.features import customer_features
from seasonkeep.plans import scoring, scoring_sql
from seasonkeep.plans.features import read_features
from seasonkeep.schemas import LABEL
from seasonkeep.sources.inputs import read_season, read_table
from seasonkeep.sources.registry import REGISTRY, Registry, get_latest_model
from seasonkeep.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.seasons import make_random_model


@pytest.fixture(scope="module")
def features(spark, odd_dir):
    return materialize(read_features(spark, odd_dir))


@pytest.fixture(scope="module")
def registry(spark, odd_dir):
    return read_table(spark, odd_dir, REGISTRY)


def predict_margin(model: TreeEnsemble, row: dict) -> float:
    """Return the raw margin for one row, using the model's fill values for missing or null inputs."""
    inputs = model.fill | {
        name: value for name, value in row.items() if value is not None
    }
    margin = model.base
    for tree in model.trees:
        node = tree[0]
        while "leaf" not in node:
            value = inputs[node["feature"]]
            goes_left = (
                value <= node["cut"] if "cut" in node else value == node["equals"]
            )
            node = tree[node["left" if goes_left else "right"]]
        margin += node["leaf"]
    return margin


def test_stored_predictions_match_sql_reference(spark, odd_dir):
    predictions = scoring.score_customers(spark, odd_dir)
    actual = predictions.selectExpr(
        "bigint(customer_key)",
        "predicted_churn",
        "int(predicted_churn >= threshold) AS at_risk",
        "model_id",
    )
    assert_same_rows(actual, run_sql(odd_dir, scoring_sql.LIVE_SCORES_SQL))

    sample_flags = {
        str(key): flag for key, flag in scoring.demo_sample(spark, odd_dir).collect()
    }
    for row in predictions.collect():
        assert row.predicted_churn == 1 - row.predicted_renewal
        assert (row.scored_at, row.model_id) == (scoring.RUN_TIME, "z_2")
        assert row.sample_flag == sample_flags[row.customer_key]


def test_scoring_overwrites_predictions_unless_registry_is_empty(
    warehouse, features, registry
):
    apply.score_customers(warehouse, features, registry, datetime(2025, 1, 1))
    apply.score_customers(
        warehouse, features.drop(LABEL), registry, datetime(2025, 1, 2)
    )
    with pytest.raises(RegistryError):
        apply.score_customers(
            warehouse, features, registry.limit(0), datetime(2025, 1, 3)
        )
    runs = apply.predictions_table(warehouse).read().groupBy("scored_at").count()
    assert runs.collect() == [(datetime(2025, 1, 2), features.count())]


def test_scores_tree_with_more_than_256_nodes(spark):
    tree = []
    for split_value in range(150):
        split = {
            "feature": "id",
            "cut": split_value,
            "left": len(tree) + 1,
            "right": len(tree) + 2,
        }
        tree += [split, {"leaf": split_value / 64}]
    model = TreeEnsemble({"id": 0}, -1.0, [[*tree, {"leaf": -800.0}]])
    scores = [
        row.predicted_renewal for row in with_scores(spark.range(151), model).collect()
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(1 - x / 64)) for x in range(150)] + [0]
    )


@pytest.fixture(scope="module")
def five_input_model():
    inputs = ("age", "total_trips", "avg_gap_days", "total_lessons")
    return TreeEnsemble(**make_random_model(random.Random(5), trees=5, inputs=inputs))


def reference_shapley_values(model: TreeEnsemble, row: dict) -> dict[str, float]:
    """Return each feature's contribution to the margin, averaged over all feature permutations."""
    perms = list(permutations(model.fill))
    totals = dict.fromkeys(model.fill, 0.0)
    for perm in perms:
        margins = [
            predict_margin(model, {x: row[x] for x in perm[:n]})
            for n in range(len(perm) + 1)
        ]
        for name, contribution in zip(perm, np.diff(margins)):
            totals[name] += contribution
    return {name: total / len(perms) for name, total in totals.items()}


def test_shapley_importance_matches_brute_force_reference(features, five_input_model):
    values = pd.DataFrame(
        reference_shapley_values(five_input_model, x) for x in features.collect()
    )
    values["total_rentals"] = 0
    unused_input_model = replace(
        five_input_model, fill=five_input_model.fill | {"total_rentals": 1}
    )
    actual = shapley_importance(features, unused_input_model).collect()
    assert {row.feature: row[1:] for row in actual} == {
        name: pytest.approx((x.abs().mean(), x.mean())) for name, x in values.items()
    }


@pytest.mark.parametrize("threshold", [0.45, 1])
def test_churn_reasons_are_the_most_negative_contributions(
    features, five_input_model, threshold
):
    expected = []
    for row in features.collect():
        churn = 1 - 1 / (1 + math.exp(-predict_margin(five_input_model, row.asDict())))
        values = (
            reference_shapley_values(five_input_model, row)
            if churn >= threshold
            else {}
        )
        top_reasons = [
            name for name in sorted(values, key=values.get)[:2] if values[name] < 0
        ]
        for rank, name in enumerate(top_reasons, start=1):
            expected.append(
                (row.customer_key, round(churn, 9), rank, name, round(values[name], 9))
            )

    actual = churn_reasons(features, five_input_model, threshold, reasons=2).collect()
    assert bool(actual) == (threshold < 1)
    assert sorted(expected) == sorted(
        (key, round(churn, 9), rank, name, round(value, 9))
        for key, churn, rank, name, value in actual
    )


def test_backtest_evaluates_point_in_time_features(spark, odd_dir, warehouse, registry):
    months = sorted(scoring.early_season_backtest(spark, odd_dir).collect())
    snapshot = customer_features(
        read_season(spark, odd_dir).loaded_before(datetime(2024, 2, 1))
    )
    expected = apply.evaluate_latest(warehouse, snapshot, registry).drop(
        "model_id", "threshold"
    )
    assert [month.as_of.month for month in months] == [1, 2, 3, 4, 5]
    assert [months[1][name] for name in expected.columns] == pytest.approx(
        [*expected.first()]
    )


def test_latest_model_shapley_values_sum_to_margin_minus_baseline(spark, small_dir):
    model = get_latest_model(read_table(spark, small_dir, REGISTRY)).ensemble
    margins = [
        predict_margin(model, row.asDict())
        for row in read_features(spark, small_dir).collect()
    ]
    actual = scoring.shapley_importance(spark, small_dir).collect()
    assert len(actual) == 25
    total = sum(row.mean_contribution for row in actual)
    assert total == pytest.approx(np.mean(margins) - predict_margin(model, {}))


def test_shapley_values_are_null_on_empty_input(spark, empty_dir):
    actual = scoring.shapley_importance(spark, empty_dir).collect()
    assert [row[1:] for row in actual] == [(None, None)] * 25


def test_multi_pass_model_comparison_matches_sql(odd_dir, features, registry):
    expected = run_sql(odd_dir, scoring_sql.COMPARE_REGISTERED_MODELS_SQL)
    assert_same_rows(compare_models(features, registry, per_pass=3), expected)


def test_retuning_registers_one_model_and_is_idempotent(
    spark, odd_dir, warehouse, registry
):
    first_run = scoring.register_retuned_model(
        spark, odd_dir, warehouse_dir=warehouse.root
    )
    second_run = scoring.register_retuned_model(
        spark, odd_dir, warehouse_dir=warehouse.root
    )
    assert first_run.count() == second_run.count() == registry.count() + 1
    assert second_run.where("is_new").isEmpty()

    original = get_latest_model(registry)
    retuned = get_latest_model(Registry(warehouse).rows())
    assert (retuned.model_id, retuned.ensemble) == (
        "z_20250106_090000",
        original.ensemble,
    )
    (tp, fn), (fp, _) = json.loads(retuned.metrics)["confusion_matrix"]
    assert retuned.f2_score == pytest.approx(5 * tp / (5 * tp + 4 * fn + fp))
    with pytest.raises(RegistryError, match="already registered"):
        Registry(warehouse).append(retuned)
