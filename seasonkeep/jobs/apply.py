"""Evaluation and batch scoring jobs that apply the live model without retraining it."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from seasonkeep.functions.expressions import timestamp_ntz_literal
from seasonkeep.functions.sampling import sample_flag
from seasonkeep.models.scoring import with_scores
from seasonkeep.operators.metrics import (
    CONFUSION_COUNTS,
    build_labelled_cases,
    metrics_report,
)
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.sources.registry import RegisteredModel, get_latest_model
from seasonkeep.sources.tables import KeyedTable, Table
from seasonkeep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

METRICS_TABLE = "model_metrics"
PREDICTIONS_TABLE = "predictions"


def metrics_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest evaluation metrics for each model."""
    return warehouse.keyed_table(METRICS_TABLE, "model_id")


def predictions_table(warehouse: Warehouse) -> Table:
    """Return the table holding the predictions from the latest scoring run."""
    return warehouse.table(PREDICTIONS_TABLE)


def score_with_model(features: DataFrame, model: RegisteredModel) -> DataFrame:
    """Add a registered model's probabilities, ``threshold`` and ``model_id`` to the features."""
    return with_scores(features, model.ensemble).withColumns(
        {"threshold": lit(model.threshold), "model_id": lit(model.model_id)}
    )


def to_prediction_rows(scored_df: DataFrame, scored_at: datetime) -> DataFrame:
    """Project the output of ``score_with_model`` to the predictions table schema."""
    return scored_df.select(
        col(CUSTOMER_KEY).cast("string"),
        "predicted_renewal",
        "predicted_churn",
        "threshold",
        timestamp_ntz_literal(scored_at).alias("scored_at"),
        sample_flag(CUSTOMER_KEY).alias("sample_flag"),
        "model_id",
    )


def evaluate_latest(
    warehouse: Warehouse, features: DataFrame, registry: DataFrame
) -> DataFrame:
    """Evaluate the live model at its stored threshold and upsert the result into the metrics table.

    Uses all labelled rows, including training rows; pass a holdout set for an unbiased estimate.
    """
    model = get_latest_model(registry)
    metrics_df = metrics_report(
        score_with_model(build_labelled_cases(features), model), []
    ).select(
        lit(model.model_id).alias("model_id"),
        lit(model.threshold).alias("threshold"),
        *CONFUSION_COUNTS,
        "churn_precision",
        "churn_recall",
        "f2_score",
        "roc_auc",
        "avg_precision",
    )
    table = metrics_table(warehouse)
    table.upsert(metrics_df)
    log.info("stored the evaluation of %s in %s", model.model_id, table.path)
    return table.read().filter(col("model_id") == model.model_id)


def score_customers(
    warehouse: Warehouse, features: DataFrame, registry: DataFrame, scored_at: datetime
) -> DataFrame:
    """Overwrite the predictions table with the live model's scores and return the stored rows.

    The threshold is stored but not applied, and ``sample_flag`` marks a 20% demo sample of
    customers. On failure, the existing predictions are left unchanged.
    """
    model = get_latest_model(registry)
    table = predictions_table(warehouse)
    table.replace(to_prediction_rows(score_with_model(features, model), scored_at))
    log.info("stored the predictions of %s in %s", model.model_id, table.path)
    return table.read()
