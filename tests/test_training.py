import inspect
import json

import numpy as np
import pytest
from seasonkeep.models.segments import SEGMENT_FEATURES, customer_segments
from seasonkeep.plans import quick_training
from seasonkeep.plans.features_sql import CUSTOMER_FEATURES_SQL
from seasonkeep.schemas import CUSTOMER_KEY, LABEL
from tests.compare import run_sql


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic customers whose label depends only on ``signal`` and ``guest_state``."""
    return spark.range(600).selectExpr(
        f"id AS {CUSTOMER_KEY}",
        "nullif(pmod(hash(id, 1), 11), 10) AS signal",
        "pmod(hash(id, 2), 7) AS noise",
        "1 AS constant",
        "get(array('CO', 'UT', \"d'Or\"), pmod(hash(id, 3), 4)) AS guest_state",
        f"coalesce(signal, 5) > 3 AND NOT guest_state <=> 'UT' AS {LABEL}",
    )


@pytest.fixture(scope="module")
def season_features(medium_dir):
    return run_sql(medium_dir, CUSTOMER_FEATURES_SQL).to_pandas()


def with_features(df, season_features):
    return df.toArrow().to_pandas().merge(season_features.drop_duplicates(CUSTOMER_KEY))


def roc_auc(scores, labels):
    pairwise_diffs = scores.values[labels == 0, None] - scores.values[labels == 1]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def beats_trip_count_baseline(pdf):
    return roc_auc(pdf.predicted_churn, pdf.label) > roc_auc(
        -pdf.total_trips, pdf.label
    )


def test_boosted_model_beats_trip_count_baseline_on_holdout(
    spark, medium_dir, season_features
):
    scored = with_features(
        quick_training.boosted_churn_model(spark, medium_dir), season_features
    )
    assert scored.predicted_churn.between(0, 1).all()
    assert beats_trip_count_baseline(scored.query("split == 'holdout'"))


def test_cross_validated_scores_beat_trip_count_baseline(
    spark, medium_dir, season_features
):
    scores_df = quick_training.cross_validated_scores(spark, medium_dir)
    scored = with_features(scores_df, season_features)
    assert scored[CUSTOMER_KEY].is_unique
    assert beats_trip_count_baseline(scored)


@pytest.mark.parametrize("points", [1, 3, 5])
def test_low_cardinality_input_yields_one_segment_per_distinct_point(spark, points):
    value_expr = f"array(0, 1000, 1001, 1002, 9000000)[id % {points}]"
    columns = [
        f"id AS {CUSTOMER_KEY}",
        *[f"{value_expr} AS {name}" for name in SEGMENT_FEATURES],
    ]
    rows = customer_segments(spark.range(15).selectExpr(*columns)).collect()
    assert {row.segment for row in rows} == set(range(1, points + 1))
    assert [row.distance for row in rows] == pytest.approx([0] * 15)
