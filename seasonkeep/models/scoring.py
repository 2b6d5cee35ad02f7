"""Batch inference with stored models. Scoring maps over Arrow batches and needs no shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode

from seasonkeep.functions.expressions import quoted
from seasonkeep.models.ensemble import TreeEnsemble


def input_expressions(*models: TreeEnsemble) -> list[str]:
    """Return SQL expressions that cast the models' input columns to their expected types."""
    dtypes = {
        name: dtype for model in models for name, dtype in model.input_types().items()
    }
    return [
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in dtypes.items()
    ]


def renewal_probabilities(models: Sequence[TreeEnsemble]) -> Column:
    """Return an array column with each model's predicted renewal probability."""

    @arrow_udf("array<double>")
    def predict(inputs: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(inputs)
        scores = np.column_stack([model.renewal_probability(batch) for model in models])
        offsets = np.arange(0, scores.size + 1, len(models), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, scores.ravel())

    return predict(expr(f"struct({', '.join(input_expressions(*models))})"))


def renewal_probability_by_choice(
    models: Sequence[TreeEnsemble], model_idx: Column
) -> Column:
    """Return each row's renewal probability from the model at its zero-based ``model_idx``."""

    @arrow_udf("double")
    def predict(model_indices: pa.Array, inputs: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(inputs)
        scores = np.full(batch.num_rows, np.nan)
        for index, model in enumerate(models):
            mask = model_indices.to_numpy() == index
            scores[mask] = model.renewal_probability(batch.filter(mask))
        return pa.array(scores)

    return predict(model_idx, expr(f"struct({', '.join(input_expressions(*models))})"))


def with_scores(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``predicted_renewal`` and ``predicted_churn``. The label column is not used."""
    scored_df = features.withColumn(
        "predicted_renewal", renewal_probabilities([model])[0]
    )
    return scored_df.selectExpr("*", "1 - predicted_renewal AS predicted_churn")


def scores_by_model(
    features: DataFrame, models: Sequence[TreeEnsemble], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one ``predicted_churn`` row per feature row and zero-based ``model`` index."""
    return features.select(
        *keep_cols,
        posexplode(renewal_probabilities(models)).alias("model", "predicted_renewal"),
    ).selectExpr(*keep_cols, "model", "1 - predicted_renewal AS predicted_churn")
