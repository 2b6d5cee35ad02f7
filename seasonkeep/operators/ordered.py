"""Skew-tolerant ordered window operations.

A standard window sorts each group in a single task. These operators split large groups into slices
(see ``skew``), apply the window per slice, and propagate totals or values across slice boundaries
using a table with one row per slice. Rows are sorted ascending with nulls last, and the ordering
columns must uniquely identify each row within its group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from seasonkeep.operators.skew import SLICE, Slices
from seasonkeep.sources.scratch import materialize

_PARTITION_KEY = "_part"
_GLOBAL_GROUP = "_all"


def ordered_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    """Build a window with the same ordering as ``Slices``: ascending, with nulls last."""
    return Window.partitionBy(*partition_cols).orderBy(
        *[asc_nulls_last(name) for name in order_cols]
    )


def with_window_totals(
    df: DataFrame, window: WindowSpec, count_cols: Sequence[str]
) -> DataFrame:
    """Add the ``with_running_totals`` columns using a standard window. Use only for small groups."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {f"running_{name}": F.sum(name).over(running_window) for name in count_cols}
        | {f"total_{name}": F.sum(name).over(total_window) for name in count_cols}
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<count>``, up to and including each row, and the group's ``total_<count>``."""
    if not group_cols:
        return with_running_totals(
            _with_global_group(df), [_GLOBAL_GROUP], order_cols, count_cols
        ).drop(_GLOBAL_GROUP)
    df = materialize(df)
    slices = Slices.measure(df, group_cols, order_cols)
    if not slices.any_hot:
        return with_window_totals(
            df, ordered_window(group_cols, order_cols), count_cols
        )

    sliced_df = _with_partition_key(slices.assign(df), slices)
    slice_totals = sliced_df.groupBy(_PARTITION_KEY).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    slice_offsets = with_window_totals(
        slice_totals, _cross_slice_window(group_cols), count_cols
    ).selectExpr(
        _PARTITION_KEY,
        *[f"running_{name} - {name} AS running_{name}" for name in count_cols],
        *[f"total_{name}" for name in count_cols],
    )
    running_window = ordered_window([_PARTITION_KEY], order_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_exprs = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in count_cols
    }
    return (
        sliced_df.join(slice_offsets, _PARTITION_KEY)
        .withColumns(running_exprs)
        .drop(_PARTITION_KEY)
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group."""
    totals = with_running_totals(
        df.withColumn("_rows", lit(1)), group_cols, order_cols, ["_rows"]
    )
    return totals.drop("_rows", "total__rows").withColumnRenamed(
        "running__rows", "rank"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank``."""
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the limit per partition before shuffling, avoiding skew.
        df = df.withColumn(
            "rank", row_number().over(ordered_window(group_cols, order_cols))
        )
    else:
        df = with_rank(df, group_cols, order_cols)
    return df.filter(col("rank") <= limit)


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row, or null for the first row of a group."""
    if not group_cols:
        return with_lag(
            _with_global_group(df), [_GLOBAL_GROUP], order_cols, columns
        ).drop(_GLOBAL_GROUP)
    df = materialize(df)
    slices = Slices.measure(df, group_cols, order_cols)
    return with_lag_in_slices(slices.assign(df), slices, order_cols, columns)


def with_lag_in_slices(
    sliced_df: DataFrame,
    slices: Slices,
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add the ``with_lag`` columns to rows already assigned to slices, which may avoid a shuffle."""
    value_struct = struct(*columns)
    slice_window = ordered_window(slices.columns, order_cols)
    lagged_df = sliced_df.withColumn("_previous", lag(value_struct).over(slice_window))
    if slices.any_hot:
        is_slice_end = slices.is_hot() & lead(SLICE).over(slice_window).isNull()
        lagged_df = materialize(
            _with_partition_key(
                lagged_df.withColumn("_ends_slice", is_slice_end), slices
            )
        )
        boundary_values = lagged_df.filter("_ends_slice").select(
            _PARTITION_KEY,
            lag(value_struct).over(_cross_slice_window(slices.keys)).alias("_carried"),
        )
        lagged_df = (
            lagged_df.join(
                broadcast(boundary_values), _PARTITION_KEY, "left"
            )  # One row per collected slice boundary.
            .withColumn("_previous", coalesce("_previous", "_carried"))
            .drop(_PARTITION_KEY, "_ends_slice", "_carried")
        )
    lag_exprs = {f"previous_{name}": col("_previous")[name] for name in columns}
    return lagged_df.withColumns(lag_exprs).drop("_previous")


def _with_global_group(df: DataFrame) -> DataFrame:
    """Add a constant group key so that a large ungrouped table is sliced like any other group."""
    return df.withColumn(_GLOBAL_GROUP, lit(0))


def _with_partition_key(sliced_df: DataFrame, slices: Slices) -> DataFrame:
    """Combine the group and slice columns into a struct for use as a null-safe join key."""
    return sliced_df.withColumn(_PARTITION_KEY, struct(*slices.columns)).drop(SLICE)


def _cross_slice_window(group_cols: Sequence[str]) -> WindowSpec:
    return ordered_window(
        [f"{_PARTITION_KEY}.{name}" for name in group_cols],
        [f"{_PARTITION_KEY}.{SLICE}"],
    )
