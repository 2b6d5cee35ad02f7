"""Queries that build trips and customer features from a season's visits and purchases."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from seasonkeep.jobs import refresh
from seasonkeep.operators import features, trips
from seasonkeep.sources.inputs import read_season, read_table, read_trip_tables
from seasonkeep.sources.warehouse import Warehouse, publish_view

SNAPSHOT_DATES = tuple(date(2024, month, 1) for month in range(1, 6))
REFRESH_FROM = datetime(2024, 4, 15)


def visit_purchase_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit to its guest, resort state and purchases."""
    purchases = read_table(spark, data_dir, "purchases")
    return trips.visit_purchase_detail(*read_trip_tables(spark, data_dir), purchases)


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct trips with trip length, out-of-state and weekend flags."""
    return trips.build_distinct_trips(*read_trip_tables(spark, data_dir))


def trip_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each trip and the customer's previous trip."""
    return trips.trip_gaps(*read_trip_tables(spark, data_dir))


def merged_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping trips into stays to avoid double-counting days."""
    return trips.merge_overlapping_trips(distinct_trips(spark, data_dir))


def customer_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-customer trip features and publish the ``customer_trips`` view."""
    return publish_view(
        trips.build_customer_trip_features(*read_trip_tables(spark, data_dir)),
        "customer_trips",
    )


def customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals and lessons per customer and publish the ``customer_purchases`` view."""
    purchase_counts = features.customer_purchases(
        read_table(spark, data_dir, "purchases")
    )
    return publish_view(purchase_counts, "customer_purchases")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 27-column customer feature table and publish the ``customer_features`` view."""
    return publish_view(read_features(spark, data_dir), "customer_features")


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for downstream queries without publishing a view."""
    return features.customer_features(read_season(spark, data_dir))


def monthly_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[date] = SNAPSHOT_DATES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build feature snapshots as of the start of each month and store them by date."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    return refresh.store_snapshots(warehouse, read_season(spark, data_dir), dates)


def incremental_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime = REFRESH_FROM,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge data loaded at or after ``since`` into a feature table built from earlier loads."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    season = read_season(spark, data_dir)
    if not warehouse.features().exists():
        warehouse.features().replace(
            features.customer_features(season.loaded_before(since))
        )
    return refresh.refresh_features(warehouse, season, since)
