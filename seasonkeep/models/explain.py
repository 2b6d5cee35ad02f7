"""Model explainability: metrics by tree count and Shapley feature contributions.

Feature rows are never shuffled: tasks pre-aggregate them to one row per tree or per feature.
"""

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.functions.ratios import f_beta
from seasonkeep.models.ensemble import SplitTests, TreeEnsemble, logistic
from seasonkeep.models.scoring import input_expressions
from seasonkeep.operators.distributions import append_null_row
from seasonkeep.operators.splits import labelled_rows
from seasonkeep.schemas import CUSTOMER_KEY, LABEL
from seasonkeep.session import register_module_by_value

register_module_by_value(__name__)

REASONS_PER_CUSTOMER = 3

# Round contributions before ranking so that leaves which cancel out are not reported as reasons.
_DECIMALS = 12

# Maps each feature on a root-to-leaf path to a mask of the rows that satisfy its splits and a
# flag for whether its fill value does.
_Path = dict[str, tuple[np.ndarray, bool]]


def loss_by_tree_count(
    features: DataFrame, model: TreeEnsemble, threshold: float
) -> DataFrame:
    """Compute log loss and F2 on the labelled rows using only the first ``tree_count`` trees."""

    def aggregate_staged_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(_drop_placeholder_rows, batches):
            churned = ~batch[LABEL].to_numpy(zero_copy_only=False)
            loss_sign = np.where(churned, 1.0, -1.0)
            totals = []
            for tree_count, margin in enumerate(model.staged_margins(batch)):
                flagged = 1 - logistic(margin) >= threshold
                loss = np.maximum(margin * loss_sign, 0) + np.log1p(
                    np.exp(-np.abs(margin))
                )
                totals.append(
                    {
                        "tree_count": tree_count,
                        "rows": batch.num_rows,
                        "churners": np.count_nonzero(churned),
                        "loss": loss.sum(),
                        "tp": np.count_nonzero(flagged & churned),
                        "fp": np.count_nonzero(flagged & ~churned),
                    }
                )
            yield pa.RecordBatch.from_pylist(totals)

    input_df = append_null_row(
        labelled_rows(features).selectExpr(LABEL, *input_expressions(model))
    )
    schema = "tree_count long, rows long, churners long, loss double, tp long, fp long"
    return (
        input_df.mapInArrow(aggregate_staged_metrics, schema)
        .filter("tree_count > 0")
        .groupBy(*named_expressions(tree_count="int(tree_count)"))
        .agg(
            *named_expressions(log_loss="try_divide(sum(loss), sum(rows))"),
            f_beta(F.sum("tp"), F.sum("fp"), F.sum("churners")).alias("f2_score"),
        )
    )


def shapley_importance(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compute each feature's mean absolute and mean signed exact Shapley value.

    Positive values favour renewal. An excluded feature takes its fill value, so a row's
    contributions sum to its margin minus that of a baseline row of fill values (baseline Shapley;
    Sundararajan and Najmi, 2020).
    """

    def sum_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(_drop_placeholder_rows, batches):
            contributions = shapley_values(model, batch)
            yield pa.record_batch(
                {
                    "feature": list(contributions),
                    "rows": [batch.num_rows] * len(contributions),
                    "absolute": [
                        np.abs(column).sum() for column in contributions.values()
                    ],
                    "signed": [column.sum() for column in contributions.values()],
                }
            )

    return (
        append_null_row(features.selectExpr(*input_expressions(model)))
        .mapInArrow(
            sum_contributions,
            "feature string, rows long, absolute double, signed double",
        )
        .groupBy("feature")
        .agg(
            *named_expressions(
                mean_abs_contribution="try_divide(sum(absolute), sum(rows))",
                mean_contribution="try_divide(sum(signed), sum(rows))",
            )
        )
    )


def churn_reasons(
    features: DataFrame,
    model: TreeEnsemble,
    threshold: float,
    reasons: int = REASONS_PER_CUSTOMER,
) -> DataFrame:
    """Return the features that contribute most to churn for each at-risk row, strongest first.

    ``contribution`` is the Shapley value in log-odds of renewal, so it is always negative.
    """
    feature_names = pa.array(model.fill.keys())

    def select_top_reasons(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            churn = 1 - model.renewal_probability(batch)
            batch = batch.filter(churn >= threshold)
            churn = churn[churn >= threshold]
            values = np.column_stack([*shapley_values(model, batch).values()]).round(
                _DECIMALS
            )
            feature_idx = np.argsort(values, axis=1, kind="stable")[:, :reasons]
            values = np.take_along_axis(values, feature_idx, axis=1)
            row_idx, rank_idx = np.nonzero(values < 0)
            yield pa.record_batch(
                {
                    CUSTOMER_KEY: batch[CUSTOMER_KEY].take(row_idx),
                    "predicted_churn": churn[row_idx],
                    "reason_rank": (rank_idx + 1).astype(np.int32),
                    "feature": feature_names.take(feature_idx[row_idx, rank_idx]),
                    "contribution": values[row_idx, rank_idx],
                }
            )

    return features.selectExpr(
        f"bigint({CUSTOMER_KEY})", *input_expressions(model)
    ).mapInArrow(
        select_top_reasons,
        f"{CUSTOMER_KEY} long, predicted_churn double, reason_rank int, feature string,"
        " contribution double",
    )


def shapley_values(model: TreeEnsemble, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Compute each feature's Shapley value for every row in a batch.

    A coalition reaches a leaf when it contains the p features for which only the row's value
    satisfies the path, and none of the q for which only the fill value does. The p features share
    ``leaf / comb(p + q, p)`` equally and the q features share its negative. Contributions are
    summed over all leaves.
    """
    splits = SplitTests(batch, model.fill)
    baseline = SplitTests(pa.RecordBatch.from_pylist([{}], batch.schema), model.fill)
    contributions = {name: np.zeros(splits.rows) for name in model.fill}
    for tree in model.trees:
        for leaf, path in _paths_to_leaves(tree, 0, {}, splits, baseline):
            required = {
                name: mask
                for name, (mask, fill_match) in path.items()
                if not fill_match
            }
            rows = (
                np.flatnonzero(np.logical_and.reduce([*required.values()]))
                if required
                else ...
            )
            excluded = {
                name: ~mask[rows]
                for name, (mask, fill_match) in path.items()
                if fill_match
            }
            p, q = len(required), sum(excluded.values())
            payoff = np.array(
                [leaf / comb(p + n, p) for n in range(len(excluded) + 1)]
            )[q]
            for name in required:
                contributions[name][rows] += payoff / p
            penalty = payoff / np.maximum(q, 1)
            for name, is_excluded in excluded.items():
                contributions[name][rows] -= penalty * is_excluded
    return contributions


def _paths_to_leaves(
    tree: list[dict],
    node_idx: int,
    path: _Path,
    splits: SplitTests,
    baseline: SplitTests,
) -> Iterator[tuple[float, _Path]]:
    node = tree[node_idx]
    if "leaf" in node:
        yield node["leaf"], path
        return
    name = node["feature"]
    goes_left = splits.goes_left(node)
    fill_goes_left = bool(baseline.goes_left(node)[0])
    for child, mask, fill_match in (
        (node["left"], goes_left, fill_goes_left),
        (node["right"], ~goes_left, not fill_goes_left),
    ):
        if name in path:
            mask = mask & path[name][0]
            fill_match = fill_match and path[name][1]
        yield from _paths_to_leaves(
            tree, child, path | {name: (mask, fill_match)}, splits, baseline
        )


def _drop_placeholder_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.filter(batch["is_row"])
