"""Append-only model registry with one row per training run. The latest model is the active one."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from seasonkeep.errors import RegistryError
from seasonkeep.models.ensemble import TreeEnsemble
from seasonkeep.schemas import table_schema
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.warehouse import Warehouse

REGISTRY = "model_registry"

# Metrics stored as JSON in each registry row, along with the confusion matrix.
STORED_METRICS = (
    "accuracy",
    "churn_recall",
    "churn_precision",
    "roc_auc",
    "avg_precision",
    "f2_score",
)


@dataclass(frozen=True)
class RegisteredModel:
    """A registry entry. The serialized model is stored inline, so it can never be missing."""

    model_id: str
    model_name: str
    trained_at: datetime
    threshold: float
    f2_score: float
    metrics: str
    hyperparameters: str
    model_blob: bytes

    @cached_property
    def ensemble(self) -> TreeEnsemble:
        """The deserialized tree ensemble used for scoring."""
        return TreeEnsemble.from_blob(self.model_blob)


def model_id(name: str, trained_at: datetime) -> str:
    """Build a model ID from the name and training timestamp, at second precision."""
    return "_".join([name, trained_at.strftime("%Y%m%d_%H%M%S")])


def serialize_metrics(report: Mapping) -> str:
    """Serialize a ``metrics_report`` row to registry JSON, with churn as the positive class."""
    metrics = {name: report[name] for name in STORED_METRICS}
    metrics["confusion_matrix"] = [
        [report["tp"], report["fn"]],
        [report["fp"], report["tn"]],
    ]
    return json.dumps(metrics)


def get_latest_entry(registry_df: DataFrame) -> DataFrame:
    """Return the latest row by ``trained_at``, then ``model_id``, regardless of name or score."""
    return registry_df.orderBy(desc("trained_at"), desc("model_id")).limit(1)


def get_latest_model(registry_df: DataFrame) -> RegisteredModel:
    """Return the latest model, or raise ``RegistryError`` if the registry is empty."""
    row = get_latest_entry(registry_df).first()
    if row is None:
        raise RegistryError("the registry is empty: train a model first")
    return RegisteredModel(**row.asDict())


class Registry:
    """The model registry table of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._table = warehouse.table(REGISTRY, table_schema(REGISTRY))

    def rows(self) -> DataFrame:
        """Return all training runs, or an empty DataFrame if none are registered."""
        return self._table.read()

    def __contains__(self, entry_id: str) -> bool:
        return self._table.exists() and not self.run(entry_id).isEmpty()

    def run(self, entry_id: str) -> DataFrame:
        """Return the registry filtered to the given model ID."""
        return self.rows().filter(col("model_id") == entry_id)

    def require_unused(self, entry_id: str) -> None:
        """Raise ``RegistryError`` if the model ID is already registered."""
        if entry_id in self:
            raise RegistryError(f"the model id {entry_id} is already registered")

    def append(self, model: RegisteredModel) -> None:
        """Append a run, creating the registry if needed. Existing rows are never rewritten."""
        self.require_unused(model.model_id)
        row = [getattr(model, field.name) for field in fields(model)]
        self._table.append(create_dataframe(self._spark, [row], table_schema(REGISTRY)))

    def start_from(self, seed_df: DataFrame) -> None:
        """Seed this registry with another registry's runs, unless it already exists."""
        if not self._table.exists():
            self._table.append(seed_df)
