"""Data quality profiles of the feature table: nulls, label balance, categories, outliers, leakage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, zeroifnull

from seasonkeep.functions.expressions import named_expressions, quoted
from seasonkeep.functions.ratios import percent, ratio
from seasonkeep.operators.distributions import (
    compute_quantiles_from_counts,
    get_numeric_features,
    compute_quantiles,
    compute_value_distribution,
    unpivot_features,
    value_counts,
    append_null_row,
)
from seasonkeep.operators.ordered import with_rank
from seasonkeep.operators.skew import salted_join
from seasonkeep.schemas import CUSTOMER_KEY, LABEL
from seasonkeep.sources.scratch import materialize

TOP_CATEGORIES = 10
COVERAGE_EXPRS = {
    "total_rows": "count(*)",
    "missing_demographics": "count_if(age IS NULL)",
    "missing_purchases": "count_if(total_rentals IS NULL)",
}

_QUARTILES = {"q1": 0.25, "q3": 0.75}
# Outliers must exceed an IQR fence by more than this, so rounding error is never flagged.
_FENCE_TOLERANCE = "1e-9D"
_IS_LOW_OUTLIER = f"value < lower_fence - {_FENCE_TOLERANCE}"
_IS_HIGH_OUTLIER = f"value > upper_fence + {_FENCE_TOLERANCE}"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for report warnings and audit failures. All comparisons are strict."""

    high_null_share: float = 0.05
    max_null_label_pct: float = 10.0
    min_class_pct: float = 2.0
    rare_category_pct: float = 1.0
    fence_iqrs: float = 1.5
    max_label_correlation: float = 0.9


DEFAULT_QUALITY_THRESHOLDS = QualityThresholds()


def preview(
    df: DataFrame, num_rows: int = 100, order_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_cols``, or arbitrary rows if none are given."""
    return (df.orderBy(*map(asc_nulls_last, order_cols)) if order_cols else df).limit(
        num_rows
    )


def null_profile(
    features: DataFrame, limits: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> DataFrame:
    """Compute each column's null count and percentage in a single pass."""
    null_count_exprs = [
        f"count(*) - count({quoted(name)}) AS {quoted(name)}"
        for name in features.columns
    ]
    is_label = col("column_name") == LABEL
    return (
        features.selectExpr("count(*) AS _rows", *null_count_exprs)
        .unpivot("_rows", None, "column_name", "null_rows")
        .withColumn("null_pct", percent(col("null_rows"), col("_rows")))
        .withColumn("is_high", ratio("null_rows", "_rows") > limits.high_null_share)
        .withColumn(
            "fails_gate",
            is_label & (zeroifnull("null_pct") > limits.max_null_label_pct),
        )
        .drop("_rows")
    )


def label_balance(
    features: DataFrame, limits: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> DataFrame:
    """Compute the class distribution across renewers, churners and null labels."""
    distribution = compute_value_distribution(features, LABEL)
    return distribution.withColumn("fails_gate", col("pct") < limits.min_class_pct)


def compute_join_coverage(features: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count feature rows with missing demographics or purchases.

    ``missing_purchases`` checks for null purchase counts, so it is always 0 after zero-filling;
    ``rows_without_purchases`` checks against the purchases table directly.
    """
    purchasing_customers = purchases.selectExpr(
        CUSTOMER_KEY, "true AS has_purchases"
    ).distinct()
    coverage_df = materialize(features.select(CUSTOMER_KEY, "age", "total_rentals"))
    return salted_join(coverage_df, purchasing_customers, [CUSTOMER_KEY], "left").agg(
        *named_expressions(
            **COVERAGE_EXPRS, rows_without_purchases="count_if(has_purchases IS NULL)"
        )
    )


def find_rare_categories(
    df: DataFrame, column: str, limits: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> DataFrame:
    """Return the categories that are too infrequent for a model to learn from."""
    return compute_value_distribution(df, column).filter(
        col("pct") < limits.rare_category_pct
    )


def profile_categories(
    df: DataFrame, column: str, limits: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> DataFrame:
    """Compute count, percentage and frequency rank per category, flagging top-ten and rare ones."""
    distribution = compute_value_distribution(df, column).withColumn(
        "_rarity", -col("row_count")
    )
    return with_rank(distribution, [], ["_rarity", column]).select(
        column,
        "row_count",
        "pct",
        col("rank").alias("frequency_rank"),
        (col("rank") <= TOP_CATEGORIES).alias("in_top_ten"),
        (col("pct") < limits.rare_category_pct).alias("is_rare"),
    )


def label_correlation_sql(value_expr: str) -> str:
    """Build a SQL aggregate for Pearson's r with the label over non-null pairs, to 4 decimals.

    The result is 0 if either input is constant. This is detected with min and max, because merging
    per-partition sums of squares can leave floating-point error instead of an exact zero.
    """
    regr_args = f"double({LABEL}), double({value_expr})"
    paired_values = f"if({LABEL} IS NULL, NULL, {value_expr})"
    paired_labels = f"if({value_expr} IS NULL, NULL, {LABEL})"
    has_variance = f"min({paired_values}) < max({paired_values}) AND min({paired_labels}) < max({paired_labels})"
    r = f"try_divide(regr_sxy({regr_args}), sqrt(regr_sxx({regr_args}) * regr_syy({regr_args})))"
    return f"coalesce(if({has_variance}, round({r}, 4), NULL), 0D)"


def _label_correlation_from_counts_sql() -> str:
    """Build the ``label_correlation_sql`` equivalent for ``labelled`` and ``renewers`` value counts.

    Values are centred on the ``mean`` of the labelled rows to avoid precision loss at large offsets.
    """
    labelled_filter = "FILTER (WHERE labelled > 0)"
    renewal_rate = "try_divide(sum(renewers), sum(labelled))"
    deviation_sum = f"sum(labelled * (value - mean)) {labelled_filter}"
    sxy = f"sum(renewers * (value - mean)) {labelled_filter} - {renewal_rate} * {deviation_sum}"
    sxx_times_syy = f"sum(labelled * pow(value - mean, 2)) {labelled_filter} * sum(renewers) * (1 - {renewal_rate})"
    has_variance = f"min(value) {labelled_filter} < max(value) {labelled_filter} AND {renewal_rate} NOT IN (0, 1)"
    return f"coalesce(if({has_variance}, round(try_divide({sxy}, sqrt({sxx_times_syy})), 4), NULL), 0D)"


def with_outlier_fences(
    quartiles: DataFrame, limits: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> DataFrame:
    """Add lower and upper IQR outlier fences based on each feature's ``q1`` and ``q3``."""
    iqr_margin = (col("q3") - col("q1")) * limits.fence_iqrs
    return quartiles.withColumns(
        {"lower_fence": col("q1") - iqr_margin, "upper_fence": col("q3") + iqr_margin}
    )


def numeric_profile(
    features: DataFrame,
    limits: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
    exact: bool = True,
) -> DataFrame:
    """Compute label correlation, quartiles, and outlier and zero counts per numeric feature.

    Exact mode scans the table once and then works on its value counts.
    Approximate mode uses sketches and scans the table twice, but does not shuffle the values.
    """
    columns = get_numeric_features(features)
    values = unpivot_features(append_null_row(features), columns, [LABEL, "is_row"])
    if exact:
        values = value_counts(
            values,
            labelled=f"count(value, {LABEL})",
            renewers=f"count(if({LABEL}, value, NULL))",
        )
        mean = "try_divide(sum(labelled * value) FILTER (WHERE labelled > 0), sum(labelled))"
        quartiles = compute_quantiles_from_counts(values, _QUARTILES, mean=mean)
        correlation = _label_correlation_from_counts_sql()
    else:
        values = values.withColumn("all_rows", expr("int(is_row IS NOT NULL)"))
        quartiles = compute_quantiles(features, columns, _QUARTILES, exact=False)
        correlation = label_correlation_sql("value")
    fences = broadcast(
        with_outlier_fences(quartiles, limits)
    )  # Only one row per feature.
    feature_stats = (
        values.join(fences, "feature")
        .groupBy("feature")
        .agg(
            *named_expressions(
                corr_with_target=correlation,
                q1="max(q1)",
                q3="max(q3)",
                all_rows="sum(all_rows)",
                value_rows="sum(if(value IS NULL, 0, all_rows))",
                outlier_rows=f"sum(if({_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}, all_rows, 0))",
                zero_rows="sum(if(value = 0, all_rows, 0))",
            ),
        )
    )
    return feature_stats.withColumns(
        {
            "leaks": F.abs("corr_with_target") > limits.max_label_correlation,
            "outlier_pct": percent(col("outlier_rows"), col("all_rows")),
            "zero_pct": percent(col("zero_rows"), col("all_rows")),
        }
    )


def outlier_values(
    features: DataFrame, limits: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> DataFrame:
    """Return the customers and feature values that ``numeric_profile`` counts as outliers."""
    columns = get_numeric_features(features)
    quartiles = compute_quantiles(features, columns, _QUARTILES)
    fences = broadcast(
        with_outlier_fences(quartiles, limits)
    )  # Only one row per feature.
    return (
        unpivot_features(features, columns, [CUSTOMER_KEY])
        .join(fences, "feature")
        .filter(f"{_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}")
        .selectExpr(
            CUSTOMER_KEY,
            "feature",
            "value AS feature_value",
            f"if({_IS_LOW_OUTLIER}, 'low', 'high') AS side",
            "lower_fence",
            "upper_fence",
        )
        .distinct()
    )
