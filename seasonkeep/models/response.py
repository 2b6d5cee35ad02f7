"""Partial dependence: how a model's mean score varies with one feature, holding the rest fixed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.models.ensemble import SplitTests, TreeEnsemble, leaf_values, logistic
from seasonkeep.models.scoring import input_expressions
from seasonkeep.session import register_module_by_value
from seasonkeep.sources.inputs import create_dataframe

register_module_by_value(__name__)

_BANDS_SCHEMA = "feature string, band int, lower_cut double, upper_cut double"
_TOTALS_SCHEMA = (
    "feature string, band long, band_rows long, rows long, churn double, flagged long"
)


def response_curves(
    features: DataFrame, model: TreeEnsemble, threshold: float
) -> DataFrame:
    """Compute partial dependence, with one row per numeric feature and band.

    A band is the interval between two consecutive split thresholds. ``band_rows`` counts the rows
    whose value falls in the band after imputation. ``mean_churn`` and ``flagged`` are computed over
    all rows with the feature set to a value in the band. Feature rows are never shuffled.
    """
    cuts_by_feature = {
        name: _split_thresholds(name, *model.trees)
        for name, dtype in model.input_types().items()
        if dtype == "double"
    }

    def aggregate_by_band(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = SplitTests(batch, model.fill)
            leaves = [leaf_values(tree, splits) for tree in model.trees]
            for name, cuts in cuts_by_feature.items():
                churn = 1 - logistic(
                    _margins_by_band(model, splits, leaves, name, cuts)
                )
                band_idx = np.searchsorted(
                    cuts, batch[name].fill_null(model.fill[name])
                )
                yield pa.record_batch(
                    {
                        "feature": [name] * len(churn),
                        "band": np.arange(1, len(churn) + 1),
                        "band_rows": np.bincount(band_idx, minlength=len(churn)),
                        "rows": np.full(len(churn), batch.num_rows),
                        "churn": churn.sum(axis=1),
                        "flagged": (churn >= threshold).sum(axis=1),
                    }
                )

    all_bands = [
        (name, band, *bounds)
        for name, cuts in cuts_by_feature.items()
        for band, bounds in enumerate(zip([None, *cuts], [*cuts, None]), start=1)
    ]
    return (
        features.selectExpr(*input_expressions(model))
        .mapInArrow(aggregate_by_band, _TOTALS_SCHEMA)
        .unionByName(
            create_dataframe(features.sparkSession, all_bands, _BANDS_SCHEMA), True
        )
        .groupBy("feature", *named_expressions(band="int(band)"))
        .agg(
            *named_expressions(
                lower_cut="max(lower_cut)",
                upper_cut="max(upper_cut)",
                band_rows="coalesce(sum(band_rows), 0)",
                mean_churn="try_divide(sum(churn), sum(rows))",
                flagged="coalesce(sum(flagged), 0)",
            )
        )
    )


def _split_thresholds(name: str, *trees: list[dict]) -> list[float]:
    split_nodes = [node for tree in trees for node in tree if "cut" in node]
    return sorted(
        {float(node["cut"]) for node in split_nodes if node["feature"] == name}
    )


def _margins_by_band(
    model: TreeEnsemble,
    splits: SplitTests,
    leaves: list[np.ndarray],
    name: str,
    cuts: list[float],
) -> np.ndarray:
    """Return the margins as an array of shape (bands, rows).

    Each tree is re-evaluated only at its own split thresholds, and the deltas are accumulated.
    """
    deltas = np.zeros((len(cuts) + 1, splits.rows))
    deltas[0] = model.base
    for tree, original_leaves in zip(model.trees, leaves):
        tree_cuts = _split_thresholds(name, tree)
        perturbed = (splits.with_input(name, value) for value in [*tree_cuts, np.inf])
        values = (
            [leaf_values(tree, x) for x in perturbed]
            if tree_cuts
            else [original_leaves]
        )
        deltas[0] += values[0]
        for band, before, after in zip(
            np.searchsorted(cuts, tree_cuts) + 1, values, values[1:]
        ):
            deltas[band] += after - before
    return deltas.cumsum(axis=0)
