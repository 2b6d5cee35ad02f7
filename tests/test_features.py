from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import functions as F

from seasonkeep.jobs import refresh
from seasonkeep.operators.features import customer_features, build_feature_snapshots
from seasonkeep.operators.skew import (
    MAX_SLICE_ROWS_SETTING,
    MIN_SLICE_ROWS_SETTING,
    SLICE,
)
from seasonkeep.plans import features
from seasonkeep.plans.features_sql import CUSTOMER_FEATURES_SQL
from seasonkeep.session import session_settings
from seasonkeep.sources.inputs import read_season
from tests.compare import assert_same_rows, physical_plan, run_sql

# Hand-calculated features for customers 1, 2, 3 and 5 in the example season.
EXPECTED_FEATURES = {
    "customer_key": [1, 2, 3, 5],
    "renewal_in_subsequent_season": [True, False, True, False],
    "age": [34, 51, 28, 62],
    "guest_state": ["CO", "CA", None, "UT"],
    "min_trip_length": [1, 2, 1, 1],
    "max_trip_length": [4, 2, 2, 5],
    "avg_trip_length": [8 / 3, 2, 1.5, 8 / 3],
    "total_days_on_mountain": [8, 2, 3, 8],
    "total_days_in_state": [7, 0, 3, 6],
    "total_days_out_of_state": [1, 2, 0, 2],
    "total_trips": [3, 1, 2, 3],
    "total_trips_in_state": [2, 0, 2, 2],
    "total_trips_out_of_state": [1, 1, 0, 1],
    "pct_trips_out_of_state": [1 / 3, 1, 0, 1 / 3],
    "biggest_gap_days": [46, None, 1, 8],
    "smallest_gap_days": [6, None, 1, -4],
    "avg_gap_days": [26, None, 1, 2],
    "total_rentals": [2, 0, 0, 0],
    "total_lessons": [1, 1, 0, 0],
    "is_single_trip_customer": [0, 1, 0, 0],
    "total_trips_out_of_state_nonzero": [1, 1, 0, 1],
    "total_days_out_of_state_nonzero": [1, 1, 0, 1],
    "pct_trips_out_of_state_nonzero": [1, 1, 0, 1],
    "total_lessons_nonzero": [1, 1, 0, 0],
    "biggest_gap_days_filled": [46, 0, 1, 8],
    "smallest_gap_days_filled": [6, 0, 1, -4],
    "avg_gap_days_filled": [26, 0, 1, 2],
}


def test_features_match_hand_calculated_values(spark, worked_dir):
    table = (
        features.customer_features(spark, worked_dir).toArrow().sort_by("customer_key")
    )
    assert list(table.to_pydict().items()) == list(EXPECTED_FEATURES.items())


def test_weekend_flag_uses_trip_start_date(spark, worked_dir):
    weekend_trips = features.distinct_trips(spark, worked_dir).filter("is_weekend = 1")
    assert {trip.visit_key for trip in weekend_trips.collect()} == {102, 201, 503}


def test_customer_aggregates_are_registered_as_sql_views(spark, worked_dir):
    for query in (
        features.customer_trips,
        features.customer_purchases,
        features.customer_features,
    ):
        query(spark, worked_dir)
    counts = spark.sql(
        """SELECT (SELECT count(*) FROM customer_trips), (SELECT count(*) FROM customer_purchases),
                  (SELECT count(*) FROM customer_features)"""
    )
    assert tuple(counts.first()) == (4, 4, 4)


def test_features_ignore_row_order_and_partitioning(spark, odd_dir):
    season = read_season(spark, odd_dir)
    shuffled = {
        name: table.repartition(5).sortWithinPartitions(F.hash(*table.columns))
        for name, table in season.tables().items()
    }
    actual = customer_features(replace(season, **shuffled))
    assert_same_rows(actual, run_sql(odd_dir, CUSTOMER_FEATURES_SQL))


def test_features_with_too_many_resorts_to_broadcast(spark, odd_dir):
    season = read_season(spark, odd_dir)
    extra_resorts = spark.range(1_000, 12_000).selectExpr("id", "'Far'", "string(id)")
    actual = customer_features(
        replace(season, resorts=season.resorts.union(extra_resorts))
    )
    assert_same_rows(actual, run_sql(odd_dir, CUSTOMER_FEATURES_SQL))


def test_snapshot_rebuild_overwrites_only_requested_date(spark, worked_dir, warehouse):
    season = read_season(spark, worked_dir)
    april = date(2024, 4, 1)
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    refresh.store_snapshots(warehouse, season, [april, may, june])
    refresh.store_snapshots(
        warehouse, replace(season, guests=season.guests.limit(1)), [may]
    )
    refresh.store_snapshots(
        warehouse, replace(season, guests=season.guests.limit(0)), [june]
    )

    snapshots = warehouse.read(refresh.SNAPSHOTS_TABLE)
    assert dict(snapshots.groupBy("as_of").count().collect()) == {april: 4, may: 1}


def test_refresh_writes_only_affected_customers_and_is_idempotent(
    spark, odd_dir, warehouse
):
    since = datetime(2024, 5, 10)
    season = read_season(spark, odd_dir)
    warehouse.features().replace(customer_features(season.loaded_before(since)))

    refreshed_df = refresh.refresh_features(warehouse, season, since)
    written_df = spark.read.parquet(f"{warehouse.features().path}/00000002.*")
    assert (
        0
        < written_df.count()
        == refreshed_df.filter("refresh_action != 'kept'").count()
    )
    assert written_df.count() < refreshed_df.count()

    rerun_df = refresh.refresh_features(warehouse, season, since)
    assert_same_rows(
        rerun_df.drop("refresh_action"), run_sql(odd_dir, CUSTOMER_FEATURES_SQL)
    )


def test_snapshot_partitions_scale_with_date_count_without_changing_rows(
    spark, worked_dir
):
    season = read_season(spark, worked_dir)
    dates = features.SNAPSHOT_DATES
    expected = build_feature_snapshots(season, dates).toArrow()
    small_partition_conf = {
        MAX_SLICE_ROWS_SETTING: str(
            max(season.visits.count(), season.purchases.count())
        ),
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, small_partition_conf):
        partitions = [
            build_feature_snapshots(season, dates[-n:]).rdd.getNumPartitions()
            for n in (2, 5)
        ]
        assert partitions == [2, 5]
        assert_same_rows(build_feature_snapshots(season, dates), expected)


def test_slicing_hot_customer_keys_preserves_snapshot_rows(spark, odd_dir):
    season = read_season(spark, odd_dir)
    dates = features.SNAPSHOT_DATES
    expected = build_feature_snapshots(season, dates).toArrow()
    max_slice_rows = max(season.visits.count(), season.purchases.count()) // 4
    small_slice_conf = {
        MIN_SLICE_ROWS_SETTING: "1",
        MAX_SLICE_ROWS_SETTING: str(max_slice_rows),
    }
    with session_settings(spark, small_slice_conf):
        snapshots = build_feature_snapshots(season, dates)
        assert SLICE in physical_plan(snapshots)
        assert_same_rows(snapshots, expected)


def test_feature_table_uses_requested_partition_count(spark, odd_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = customer_features(read_season(spark, odd_dir), partitions=11)
        assert features_df.rdd.getNumPartitions() == 11
        assert_same_rows(features_df, run_sql(odd_dir, CUSTOMER_FEATURES_SQL))
