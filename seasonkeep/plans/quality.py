"""Data quality queries that validate the input tables and audit the feature table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seasonkeep.jobs import repair
from seasonkeep.operators import audit, constraints, correlations, drift, profiles
from seasonkeep.operators import features as feature_tables
from seasonkeep.operators.skew import estimate_num_partitions
from seasonkeep.operators.trips import get_active_guests
from seasonkeep.plans.features import SNAPSHOT_DATES, read_features
from seasonkeep.sources.inputs import read_season, read_table, read_trip_tables
from seasonkeep.sources.scratch import materialize, stored
from seasonkeep.sources.warehouse import Warehouse


def constraint_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 22 not-null and uniqueness tests; ``jobs.checks.enforce_constraints`` enforces them."""
    return constraints.constraint_tests(read_season(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting versions."""
    return constraints.find_season_duplicate_keys(read_season(spark, data_dir))


def repair_source_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the input tables deduplicated by key and report how every row was handled."""
    return repair.repair_tables(
        Warehouse.open(spark, warehouse_dir), read_season(spark, data_dir)
    )


def join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and purchases with no matching guest, resort or visit."""
    return constraints.join_losses(read_season(spark, data_dir))


def unscored_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pass holders excluded from scoring, with the reason for each."""
    return constraints.find_unscored_guests(read_season(spark, data_dir))


def data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the training features; ``jobs.checks.require_audit_passed`` raises on failure."""
    return audit.data_audit(stored(read_features(spark, data_dir), "features"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each feature column."""
    return profiles.null_profile(read_features(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of renewed, churned and unlabelled feature rows."""
    return profiles.label_balance(get_active_guests(*read_trip_tables(spark, data_dir)))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows with missing demographics or purchases."""
    purchases = read_table(spark, data_dir, "purchases")
    return profiles.compute_join_coverage(read_features(spark, data_dir), purchases)


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows by home state, flagging the ten most frequent states and rare states."""
    guests = get_active_guests(*read_trip_tables(spark, data_dir))
    return profiles.profile_categories(guests, "guest_state")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label correlation, exact quartiles, outlier and zero rates per numeric feature."""
    profile = profiles.numeric_profile(read_features(spark, data_dir))
    return profile.select(
        "feature", "corr_with_target", "leaks", "q1", "q3", "outlier_pct", "zero_pct"
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile outliers using approximate quartiles to avoid shuffling feature values."""
    profile = profiles.numeric_profile(
        materialize(read_features(spark, data_dir)), exact=False
    )
    return profile.select(
        "feature", "value_rows", "q1", "q3", "outlier_rows", "outlier_pct"
    )


def outlier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and feature values counted as outliers."""
    return profiles.outlier_values(materialize(read_features(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric features to identify redundant features."""
    return correlations.feature_correlations(read_features(spark, data_dir))


def input_drift(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Measure monthly feature drift against the full-season baseline to assess early scores."""
    season = read_season(spark, data_dir)
    num_partitions = estimate_num_partitions(spark, season.visits.count())
    baseline = feature_tables.customer_features(season, num_partitions)
    return drift.compute_input_drift(
        feature_tables.build_feature_snapshots(season, dates), baseline, dates
    )
