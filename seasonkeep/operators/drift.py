"""Feature drift between snapshots and the completed-season baseline."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.operators.distributions import (
    get_categorical_features,
    get_numeric_features,
    unpivot_features,
    append_null_row,
)
from seasonkeep.operators.ordered import with_running_totals
from seasonkeep.sources.scratch import stored

_BASELINE = "baseline"


def compute_input_drift(
    snapshots: DataFrame, baseline: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute snapshot and baseline null rates and a 0-1 ``distance`` per ``as_of`` and ``feature``.

    Numeric features use the Kolmogorov-Smirnov statistic and categorical features use total
    variation distance. Both are exact, ignore nulls, and are null if either dataset has no non-null
    values. Value counts for all dates are computed in one aggregation.
    """
    snapshot_dates = {
        f"day{index}": as_of for index, as_of in enumerate(sorted(set(dates)))
    }
    dataset_filters = {
        dataset: f"as_of <=> DATE '{as_of}'"
        for dataset, as_of in snapshot_dates.items()
    }
    dataset_filters[_BASELINE] = "is_row AND as_of IS NULL"
    combined_df = snapshots.unionByName(baseline, allowMissingColumns=True)
    padded_df = append_null_row(stored(combined_df, "snapshots"))

    def compute_drift(
        columns: list[str], value_type: str, distance_template: str
    ) -> DataFrame:
        count_exprs = {
            dataset: f"count_if({predicate} AND value IS NOT NULL)"
            for dataset, predicate in dataset_filters.items()
        }
        count_exprs |= {
            f"rows_{dataset}": f"count_if({predicate})"
            for dataset, predicate in dataset_filters.items()
        }
        grouped = unpivot_features(
            padded_df, columns, ["as_of", "is_row"], value_type
        ).groupBy("feature", "value")
        totals = with_running_totals(
            grouped.agg(*named_expressions(**count_exprs)),
            ["feature"],
            ["value"],
            list(dataset_filters),
        )
        drift_structs = [
            struct(
                lit(as_of).alias("as_of"),
                *named_expressions(
                    null_share=_null_rate_sql(dataset),
                    baseline_null_share=_null_rate_sql(_BASELINE),
                    distance=distance_template.format(
                        _proportion_diff_sql("running_", dataset),
                        _proportion_diff_sql("", dataset),
                    ),
                ),
            )
            for dataset, as_of in snapshot_dates.items()
        ]
        return totals.groupBy("feature").agg(array(*drift_structs).alias("results"))

    drift_specs = [
        (get_numeric_features(baseline), "double", "max({0})"),
        (
            get_categorical_features(baseline),
            "string",
            "if(sum({1}) > 2, 1D, sum({1}) / 2)",
        ),
    ]
    drift_df = reduce(
        DataFrame.union, [compute_drift(*spec) for spec in drift_specs if spec[0]]
    )
    return drift_df.select("feature", inline("results")).select(
        "as_of", "feature", "null_share", "baseline_null_share", "distance"
    )


def _null_rate_sql(dataset: str) -> str:
    return f"try_divide(sum(rows_{dataset} - {dataset}), sum(rows_{dataset}))"


def _proportion_diff_sql(prefix: str, dataset: str) -> str:
    proportions = [
        f"try_divide({prefix}{name}, total_{name})" for name in (dataset, _BASELINE)
    ]
    return f"abs({proportions[0]} - {proportions[1]})"
