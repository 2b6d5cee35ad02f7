"""Check that skew handling distributes hot keys across tasks without changing results."""

import re
from itertools import accumulate, groupby

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasonkeep.operators import trips
from seasonkeep.operators.features import features_of
from seasonkeep.operators.ordered import with_running_totals, top_n_per_group, with_lag
from seasonkeep.operators.skew import (
    MAX_SLICE_ROWS_SETTING,
    SLICE,
    Slices,
    broadcast_if_small,
    salted_join,
)
from seasonkeep.plans import features
from seasonkeep.session import session_settings
from seasonkeep.sources.inputs import create_dataframe, read_season
from tests.compare import assert_same_rows, physical_plan


def test_hot_customer_key_is_sliced_evenly(spark):
    # The hot key's visits share one start time, so date-based partitioning could not split them.
    visits = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id div 6) AS customer_key",
        "id AS visit_key",
        "TIMESTAMP_NTZ '2024-01-06' AS visit_start_date",
        "TIMESTAMP_NTZ '2024-01-07' AS visit_end_date",
    )
    slices = trips.plan_visit_slices(visits)
    slice_sizes = slices.assign(visits).groupBy(*slices.columns).count()
    assert len(slices.cuts) == 1
    assert slice_sizes.agg(F.max("count")).first()[0] < 45_000


def test_duplicate_rows_of_hot_key_are_salted(spark):
    duplicates = spark.range(400_000, numPartitions=64).selectExpr("7 AS key")
    slice_sizes = (
        Slices.measure(duplicates, ["key"]).assign(duplicates).groupBy(SLICE).count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 100_000


def test_max_slice_rows_applies_to_uniformly_distributed_keys(spark):
    uniform_df = spark.range(200_000).selectExpr("id % 20 AS key", "id AS place")
    assert not Slices.measure(uniform_df, ["key"], ["place"]).any_hot
    with session_settings(spark, {MAX_SLICE_ROWS_SETTING: "500"}):
        slices = Slices.measure(uniform_df, ["key"], ["place"])
    slice_sizes = slices.assign(uniform_df).groupBy(*slices.columns).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 1_000


def test_salted_refresh_prunes_unused_purchase_columns(spark, odd_dir, as_if_large):
    season = read_season(spark, odd_dir)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(features_of(season, season.guests.select("customer_key")))
    assert SLICE in plan
    assert set(re.findall(r"purchases\.parquet.*ReadSchema: (.*)", plan)) == {
        "struct<customer_key:bigint,purchase_product:string>"
    }


def test_slicing_is_noop_without_hot_keys(spark):
    uniform_df = spark.range(400_000).selectExpr("id % 1000 AS key")
    assert Slices.measure(uniform_df, ["key"]).assign(uniform_df) is uniform_df


def test_salted_joins_match_unsalted_joins(spark, as_if_large):
    left = spark.range(300).selectExpr(
        "nullif(least(id % 9, 5), 0) AS key", "id % 4 AS value"
    )
    right = create_dataframe(
        spark, [(5, "a"), (5, "b"), (1, "c"), (None, "d")], "key long, name string"
    )
    assert Slices.measure(left, ["key"]).any_hot
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(
            salted_join(left, right, ["key"], how), left.join(right, "key", how)
        )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    amounts=st.dictionaries(
        st.tuples(
            st.sampled_from(["hot", "hot", None, ""]), st.none() | st.integers(-99, 99)
        ),
        st.integers(0, 5),
        min_size=40,
    )
)
def test_sliced_window_functions_match_python_reference(spark, as_if_large, amounts):
    rows = [(*key, amount) for key, amount in amounts.items()]
    rows.sort(key=lambda row: (str(row[0]), row[1] is None, row[1]))
    expected_totals, expected_lags = set(), set()
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        cumsums = list(accumulate(row[2] for row in group))
        expected_totals |= {
            (*row, cumsum, cumsums[-1]) for row, cumsum in zip(group, cumsums)
        }
        expected_lags |= {
            (*row, prev_row[2]) for row, prev_row in zip(group, [(None,) * 3, *group])
        }

    df = create_dataframe(spark, rows, "key string, place long, amount long")
    assert (
        set(with_running_totals(df, ["key"], ["place"], ["amount"]).collect())
        == expected_totals
    )
    assert set(with_lag(df, ["key"], ["place"], ["amount"]).collect()) == expected_lags


def test_join_keeps_null_key_visit_when_purchases_are_skewed_on_null(
    spark, as_if_large
):
    visits = create_dataframe(spark, [(7, None)], "customer_key long, visit_key long")
    purchases = spark.range(99).selectExpr(
        "7L AS customer_key",
        "bigint(NULL) AS visit_key",
        "id AS purchase_key",
        "'Food' AS purchase_product",
    )
    assert trips.join_visit_purchases(visits, purchases).collect() == [
        (7, None, None, None)
    ]


def test_aqe_skew_join_splits_unsalted_sides_of_detail_joins(spark, worked_dir):
    season = read_season(spark, worked_dir)
    filler_df = spark.range(30_000, numPartitions=8)
    guests = season.guests.union(filler_df.selectExpr("2", "hash(id)", "true", "'CO'"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, skew_join_conf):
        detail_df = trips.visit_purchase_detail(**season.tables() | {"guests": guests})
        assert detail_df.toArrow().num_rows == 30_011
        assert physical_plan(detail_df).count("SortMergeJoin(skew=true)") == 2


def test_top_n_is_unchanged_above_window_group_limit_threshold(spark, as_if_large):
    df = spark.range(90).selectExpr("id % 2 AS key", "-id AS place")
    top_n_df = top_n_per_group(df, ["key"], ["place"], 5)
    assert "WindowGroupLimit" in physical_plan(top_n_df)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert set(top_n_per_group(df, ["key"], ["place"], 5).collect()) == set(
            top_n_df.collect()
        )


def test_join_side_above_size_limit_is_not_broadcast(spark, as_if_large):
    joined_df = spark.range(9).join(broadcast_if_small(spark.range(3)), "id")
    assert "Broadcast" not in physical_plan(joined_df)


def test_feature_plan_shuffles_visits_once_and_has_no_python_udfs(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(features.customer_features(spark, small_dir))
    # One shuffle for visits, one for purchase counts and three for the much smaller guests table.
    assert plan.count("Exchange hashpartitioning") == 5
    assert plan.count("REPARTITION_BY_COL") == 1
    assert not any(
        token in plan for token in ("Python", "Cartesian", "NestedLoop", "loaded_at")
    )
