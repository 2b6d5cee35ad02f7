"""Correlations between all numeric features, using pairwise-complete observations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, when

from seasonkeep.functions.expressions import (
    named_expressions,
    quoted,
    string_array_literal,
)
from seasonkeep.functions.ratios import ratio
from seasonkeep.operators.distributions import get_numeric_features, append_null_row
from seasonkeep.session import register_module_by_value

HIGH_CORRELATION_THRESHOLD = 0.9

_MOMENTS = ("rows", "mean_a", "mean_b", "squares_a", "squares_b", "products")
_MOMENT_SCHEMA = "a bigint, b bigint, " + ", ".join(
    f"{name} double" for name in _MOMENTS
)

register_module_by_value(__name__)


def feature_correlations(
    features: DataFrame, threshold: float = HIGH_CORRELATION_THRESHOLD
) -> DataFrame:
    """Compute Pearson's r for each pair of numeric features to 4 decimals, or 0 if undefined.

    A single pass reduces each partition to centred moments per column pair, and only those are
    shuffled. MLlib's ``Correlation`` is unsuitable because it cannot exclude nulls pairwise.
    """
    columns = sorted(get_numeric_features(features))
    cast_exprs = [
        f"double({quoted(name)}) AS x{index}" for index, name in enumerate(columns)
    ]
    moments = (
        append_null_row(features)
        .selectExpr(*cast_exprs)
        .mapInArrow(_compute_partition_moments, _MOMENT_SCHEMA)
    )

    # Shifting by one partition's means keeps the sums small, and zero for a constant column.
    pair_window = Window.partitionBy("a", "b")
    shifts = {
        f"shift_{side}": col(f"mean_{side}")
        - F.min(when(col("rows") > 0, col(f"mean_{side}"))).over(pair_window)
        for side in "ab"
    }
    totals = (
        moments.withColumns(shifts)
        .groupBy("a", "b")
        .agg(
            *named_expressions(
                pair_rows="bigint(sum(rows))",
                squares_a=_pooled_moment_sql("squares_a", "shift_a", "shift_a"),
                squares_b=_pooled_moment_sql("squares_b", "shift_b", "shift_b"),
                products=_pooled_moment_sql("products", "shift_a", "shift_b"),
            )
        )
    )
    correlation = F.round(
        ratio("products", expr("sqrt(greatest(squares_a * squares_b, 0))")), 4
    )
    return totals.select(
        get(string_array_literal(columns), col("a").cast("int")).alias("feature_a"),
        get(string_array_literal(columns), col("b").cast("int")).alias("feature_b"),
        "pair_rows",
        correlation.alias("correlation"),
        (F.abs(correlation) > threshold).alias("redundant"),
    )


def _pooled_moment_sql(moment_col: str, x: str, y: str) -> str:
    """Return SQL for a pooled centred sum: the within-partition plus between-partition terms."""
    return (
        f"sum({moment_col} + rows * {x} * {y})"
        f" - try_divide(sum(rows * {x}) * sum(rows * {y}), sum(rows))"
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments, with one row per column pair."""
    acc = None
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        batch_moments = _compute_batch_moments(values)
        acc = batch_moments if acc is None else _merge_moments(acc, batch_moments)
    if acc is not None:
        counts, means, squares, products = acc
        a, b = np.triu_indices(len(counts), k=1)
        moments = [counts, means, means.T, squares, squares.T, products]
        yield pa.record_batch(
            [a, b, *[m[a, b] for m in moments]], names=["a", "b", *_MOMENTS]
        )


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute pairwise counts, means, and centred sums of squares and cross-products.

    Entry [a, b] describes column a over the rows where b is also non-null. Columns with the same
    null mask are processed together using matrix products.
    """
    not_null = ~np.isnan(values)
    cols_by_mask: dict[bytes, list[int]] = {}
    for index, mask in enumerate(not_null):
        cols_by_mask.setdefault(mask.tobytes(), []).append(index)

    moments = np.zeros((4, len(values), len(values)))
    for cols_a in cols_by_mask.values():
        for cols_b in cols_by_mask.values():
            pair_mask = not_null[cols_a[0]] & not_null[cols_b[0]]
            if pair_mask.any():
                means, centred = _centre(values[cols_a][:, pair_mask])
                block_idx = np.ix_(cols_a, cols_b)
                moments[0][block_idx] = pair_mask.sum()
                moments[1][block_idx] = means
                moments[2][block_idx] = np.square(centred).sum(axis=1, keepdims=True)
                moments[3][block_idx] = (
                    centred @ _centre(values[cols_b][:, pair_mask])[1].T
                )
    return moments


def _centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return means and deviations, shifting by the first value so constants give exact zeros."""
    offsets = values - values[:, :1]
    mean_offsets = offsets.mean(axis=1, keepdims=True)
    return values[:, :1] + mean_offsets, offsets - mean_offsets


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two batches (Chan, Golub and LeVeque, 1979)."""
    counts = left[0] + right[0]
    right_weight = right[0] / np.maximum(counts, 1)
    delta = right[1] - left[1]
    weighted_delta = left[0] * right_weight * delta
    return np.array(
        [
            counts,
            left[1] + right_weight * delta,
            left[2] + right[2] + weighted_delta * delta,
            left[3] + right[3] + weighted_delta * delta.T,
        ]
    )
