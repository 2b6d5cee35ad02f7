"""History and comparison reports for all models in a registry."""

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lead,
    posexplode,
    row_number,
    try_parse_json,
    try_variant_get,
)

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.models.scoring import renewal_probabilities
from seasonkeep.operators.metrics import build_labelled_cases, metrics_report
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.registry import RegisteredModel, get_latest_model
from seasonkeep.sources.scratch import materialize

MODELS_PER_PASS = 16

# Report columns extracted from JSON, mapped to (source column, JSON path, data type).
_JSON_FIELDS = {
    "churn_recall": ("metrics", "$.churn_recall", "double"),
    "roc_auc": ("metrics", "$.roc_auc", "double"),
    "avg_precision": ("metrics", "$.avg_precision", "double"),
    "missed_churners": ("metrics", "$.confusion_matrix[0][1]", "bigint"),
    "n_estimators": ("hyperparameters", "$.n_estimators", "int"),
    "learning_rate": ("hyperparameters", "$.learning_rate", "double"),
    "max_depth": ("hyperparameters", "$.max_depth", "int"),
    "colsample_bytree": ("hyperparameters", "$.colsample_bytree", "double"),
}

_COMPARISON_SCHEMA = """
    model_id string, trained_at timestamp_ntz, flagged bigint, churn_recall double,
    churn_precision double, f2_score double, roc_auc double, disagreements bigint
"""


def registry_history(registry: DataFrame) -> DataFrame:
    """Return all training runs, numbered chronologically, with JSON fields extracted as columns.

    Missing or malformed fields are null.
    """
    # An unpartitioned window is safe: the registry has one row per run regardless of data size.
    run_window = Window.orderBy("trained_at", "model_id")
    return registry.select(
        "model_id",
        "trained_at",
        row_number().over(run_window).alias("run_no"),
        lead("model_id").over(run_window).isNull().alias("is_latest"),
        "f2_score",
        (col("f2_score") - lag("f2_score").over(run_window)).alias("f2_change"),
        *[
            try_variant_get(try_parse_json(source), path, data_type).alias(name)
            for name, (source, path, data_type) in _JSON_FIELDS.items()
        ],
    )


def compare_models(
    features: DataFrame, registry: DataFrame, per_pass: int = MODELS_PER_PASS
) -> DataFrame:
    """Evaluate every registered model on the same labelled rows, each at its own threshold.

    ``disagreements`` counts the rows a model classifies differently from the live model. Models
    are loaded in batches of ``per_pass``, and each batch is scored in one pass over the features.
    """
    reports = [create_dataframe(features.sparkSession, [], _COMPARISON_SCHEMA)]
    if not registry.isEmpty():
        live_model = get_latest_model(registry)
        cases = materialize(build_labelled_cases(features))
        runs = (RegisteredModel(**row.asDict()) for row in registry.toLocalIterator())
        while models := list(islice(runs, per_pass)):
            reports.append(_compare_model_batch(cases, live_model, models))
    return reduce(DataFrame.unionByName, reports)


def _compare_model_batch(
    cases: DataFrame, live_model: RegisteredModel, models: list[RegisteredModel]
) -> DataFrame:
    runs = create_dataframe(
        cases.sparkSession,
        [
            (index, run.model_id, run.trained_at, run.threshold)
            for index, run in enumerate(models)
        ],
        "model int, model_id string, trained_at timestamp_ntz, threshold double",
    )
    scores = renewal_probabilities([run.ensemble for run in (live_model, *models)])
    counts_by_score = materialize(
        cases.select("churners", "renewers", scores.alias("renewal"))
        .select(
            "*",
            (1 - col("renewal")[0] >= live_model.threshold).alias("live_flag"),
            posexplode(F.slice("renewal", 2, len(models))).alias(
                "model", "predicted_renewal"
            ),
        )
        .join(broadcast(runs), "model")
        .groupBy(
            "model",
            "threshold",
            *named_expressions(predicted_churn="1 - predicted_renewal"),
        )
        .agg(
            *named_expressions(
                churners="sum(churners)",
                renewers="sum(renewers)",
                disagreements="count_if((1 - predicted_renewal >= threshold) != live_flag)",
            )
        )
    )
    disagreements = counts_by_score.groupBy("model").agg(
        *named_expressions(disagreements="sum(disagreements)")
    )
    metrics = metrics_report(counts_by_score, ["model"]).join(disagreements, "model")
    return runs.join(metrics, "model", "left").selectExpr(
        "model_id",
        "trained_at",
        "coalesce(tp + fp, 0) AS flagged",
        *[
            f"coalesce({x}, 0) AS {x}"
            for x in ("churn_recall", "churn_precision", "f2_score")
        ],
        "roc_auc",
        "coalesce(disagreements, 0) AS disagreements",
    )
