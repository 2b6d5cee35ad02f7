"""Queries that apply, evaluate and explain registered models."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seasonkeep.functions.sampling import sample_flag
from seasonkeep.jobs import apply, publish, train
from seasonkeep.models import comparison, explain, response
from seasonkeep.operators.features import build_feature_snapshots
from seasonkeep.operators.metrics import build_labelled_cases, metrics_report
from seasonkeep.operators.trips import get_active_guests
from seasonkeep.plans.features import SNAPSHOT_DATES, read_features
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.sources.inputs import read_season, read_table, read_trip_tables
from seasonkeep.sources.registry import REGISTRY, Registry, get_latest_model
from seasonkeep.sources.scratch import new_scratch_path
from seasonkeep.sources.warehouse import Warehouse

# Default run timestamp, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 1, 6, 9)


def score_customers(
    spark: SparkSession,
    data_dir: str,
    scored_at: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Score every customer with the latest model and overwrite the prediction table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    registry = read_table(spark, data_dir, REGISTRY)
    return apply.score_customers(
        warehouse, read_features(spark, data_dir), registry, scored_at
    )


def publish_reporting_tables(
    spark: SparkSession,
    data_dir: str,
    scored_at: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish features, predictions and a customer report as plain Parquet; return the report."""
    features = read_features(spark, data_dir)
    registry = read_table(spark, data_dir, REGISTRY)
    output_path = output_dir or new_scratch_path(spark, "reporting")
    return publish.publish_reporting_tables(features, registry, output_path, scored_at)


def evaluate_latest_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest model on the full feature table and store the metrics."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    registry = read_table(spark, data_dir, REGISTRY)
    return apply.evaluate_latest(warehouse, read_features(spark, data_dir), registry)


def register_retuned_model(
    spark: SparkSession,
    data_dir: str,
    trained_at: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Copy the registry, append the latest model with a retuned threshold and list all entries."""
    registry = Registry(Warehouse.open(spark, warehouse_dir))
    registry.start_from(read_table(spark, data_dir, REGISTRY))
    new_model_id = train.register_retuned(
        registry, read_features(spark, data_dir), trained_at
    )
    is_new = col("model_id").eqNullSafe(new_model_id).alias("is_new")
    return registry.rows().select(
        "model_id", "trained_at", "model_name", "threshold", "f2_score", is_new
    )


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all training runs with metric and hyperparameter columns, flagging the latest model."""
    return comparison.registry_history(read_table(spark, data_dir, REGISTRY))


def compare_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered models on the same customers to check whether the latest is best."""
    registry = read_table(spark, data_dir, REGISTRY)
    return comparison.compare_models(read_features(spark, data_dir), registry)


def loss_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's loss and F2 by tree count to check whether fewer trees suffice."""
    model = get_latest_model(read_table(spark, data_dir, REGISTRY))
    return explain.loss_by_tree_count(
        read_features(spark, data_dir), model.ensemble, model.threshold
    )


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global Shapley feature importance for the latest model."""
    model = get_latest_model(read_table(spark, data_dir, REGISTRY))
    return explain.shapley_importance(read_features(spark, data_dir), model.ensemble)


def churn_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the latest model's churn score on individual features."""
    model = get_latest_model(read_table(spark, data_dir, REGISTRY))
    return response.response_curves(
        read_features(spark, data_dir), model.ensemble, model.threshold
    )


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three top churn-driving features per at-risk customer, to tailor offers."""
    model = get_latest_model(read_table(spark, data_dir, REGISTRY))
    return explain.churn_reasons(
        read_features(spark, data_dir), model.ensemble, model.threshold
    )


def early_season_backtest(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = SNAPSHOT_DATES
) -> DataFrame:
    """Backtest the latest model on monthly snapshots to find how early scoring becomes useful."""
    model = get_latest_model(read_table(spark, data_dir, REGISTRY))
    cases = build_labelled_cases(
        build_feature_snapshots(read_season(spark, data_dir), dates)
    )
    return metrics_report(apply.score_with_model(cases, model), ["as_of"])


def demo_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored customers, flagging a reproducible 20% random sample for demos."""
    guests, visits, resorts = read_trip_tables(spark, data_dir)
    customers = get_active_guests(
        guests.select(CUSTOMER_KEY), visits, resorts
    ).distinct()
    return customers.withColumn("sample_flag", sample_flag(CUSTOMER_KEY))
