"""Queries on observed renewal rates and resort usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seasonkeep.operators import usage
from seasonkeep.sources.inputs import read_season, read_table, read_trip_tables

SEASON_OPENS = date(2023, 11, 17)
SEASON_CLOSES = date(2024, 4, 21)


def renewal_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewal rates by home state, age decade and single-trip flag, with all subtotals."""
    return usage.compute_renewal_by_segment(*read_trip_tables(spark, data_dir))


def renewal_by_home_resort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewal rates by each customer's most visited resort."""
    return usage.compute_renewal_by_home_resort(*read_trip_tables(spark, data_dir))


def resort_daily_guests(
    spark: SparkSession,
    data_dir: str,
    opens: date = SEASON_OPENS,
    closes: date = SEASON_CLOSES,
) -> DataFrame:
    """Count the customers present at each resort on each day of the season."""
    visits = read_table(spark, data_dir, "visits")
    resorts = read_table(spark, data_dir, "resorts")
    return usage.count_resort_daily_guests(visits, resorts, opens, closes)


def resort_trip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekend, out-of-state, rental and lesson visits per resort and month."""
    return usage.resort_trip_mix(read_season(spark, data_dir))


def approx_resort_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per resort and month, with totals."""
    visits = read_table(spark, data_dir, "visits")
    resorts = read_table(spark, data_dir, "resorts")
    return usage.estimate_resort_reach(visits, resorts)


def approx_pooled_accounts(
    spark: SparkSession, data_dir: str, share: float = usage.POOLED_ACCOUNT_SHARE
) -> DataFrame:
    """Find accounts with a disproportionate share of all purchases (heavy hitters)."""
    return usage.find_pooled_accounts(read_table(spark, data_dir, "purchases"), share)
