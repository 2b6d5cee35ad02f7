"""Value counts and quantiles for multiple columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from seasonkeep.functions.expressions import named_expressions, quoted
from seasonkeep.functions.ratios import percent
from seasonkeep.operators.ordered import with_running_totals
from seasonkeep.schemas import CUSTOMER_KEY, LABEL
from seasonkeep.sources.scratch import materialize

NUMERIC, CATEGORICAL = "numeric", "categorical"

# This sketch size gives approximate quantiles a rank error of about 0.1%.
SKETCH_SIZE = 2_000


def infer_column_roles(
    df: DataFrame, exclude: Sequence[str] = (CUSTOMER_KEY, LABEL)
) -> dict[str, str]:
    """Infer each feature's role from its data type; all non-numeric types are categorical."""
    return {
        field.name: NUMERIC if isinstance(field.dataType, NumericType) else CATEGORICAL
        for field in df.schema
        if field.name not in exclude
    }


def get_numeric_features(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding the key and label."""
    return [name for name, role in infer_column_roles(df).items() if role == NUMERIC]


def get_categorical_features(df: DataFrame) -> list[str]:
    """Return the non-numeric column names in schema order, excluding the key and label."""
    return [
        name for name, role in infer_column_roles(df).items() if role == CATEGORICAL
    ]


def unpivot_features(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` rows, keeping nulls."""
    cast_exprs = [
        f"CAST({quoted(name)} AS {value_type}) AS {quoted(name)}" for name in columns
    ]
    return df.selectExpr(*id_cols, *cast_exprs).unpivot(
        list(id_cols), None, "feature", "value"
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-feature reports list every feature even for empty input.

    Use ``count(is_row)`` to count only the original rows.
    """
    null_row_df = df.sparkSession.sql("SELECT CAST(NULL AS boolean) AS is_row")
    return df.withColumn("is_row", lit(True)).unionByName(
        null_row_df, allowMissingColumns=True
    )


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    exact: bool = True,
) -> DataFrame:
    """Compute ``null_rows`` and quantiles per ``feature``; quantiles are null if it has no values.

    Exact quantiles use linear interpolation. They are derived from running totals over distinct
    values, because Spark's ``percentile`` collects all of a column's distinct values in one task.
    """
    if not exact:
        return _compute_approx_quantiles(df, columns, quantiles)
    counts = value_counts(unpivot_features(append_null_row(df), columns, ["is_row"]))
    return compute_quantiles_from_counts(
        counts, quantiles, null_rows="sum(all_rows - rows)"
    )


def value_counts(unpivoted_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Count rows per ``feature`` and ``value`` in an unpivoted DataFrame with an ``is_row`` column.

    ``all_rows`` includes nulls. ``rows`` excludes them and also gets running and overall totals.
    ``extra_aggs`` maps output column names to additional SQL aggregates.
    """
    agg_exprs = named_expressions(
        all_rows="count(is_row)", rows="count(value)", **extra_aggs
    )
    counts = unpivoted_df.groupBy("feature", "value").agg(*agg_exprs)
    return with_running_totals(counts, ["feature"], ["value"], ["rows"])


def compute_quantiles_from_counts(
    counts: DataFrame, quantiles: Mapping[str, float], **extra_aggs: str
) -> DataFrame:
    """Compute SQL ``extra_aggs`` and exact quantiles per ``feature`` from ``value_counts`` output."""
    quantile_exprs = {
        name: _interpolated_quantile_sql(probability)
        for name, probability in quantiles.items()
    }
    return counts.groupBy("feature").agg(
        *named_expressions(**extra_aggs, **quantile_exprs)
    )


def _compute_approx_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Approximate quantiles with one KLL sketch per column (Karnin, Lang and Liberty, 2016)."""
    sketch_exprs = [
        f"""struct(count({name}) AS value_rows, count(*) - count({name}) AS null_rows,
                   kll_sketch_agg_double(double({name}), {SKETCH_SIZE}) AS sketch) AS {name}"""
        for name in map(quoted, columns)
    ]
    quantile_exprs = {
        name: f"if(x.value_rows = 0, NULL, kll_sketch_get_quantile_double(x.sketch, {probability}D))"
        for name, probability in quantiles.items()
    }
    sketches = df.selectExpr(*sketch_exprs).unpivot([], None, "feature", "x")
    return sketches.select(
        "feature", "x.null_rows", *named_expressions(**quantile_exprs)
    )


def _interpolated_quantile_sql(probability: float) -> str:
    position = f"{probability}D * (total_rows - 1)"
    lower = f"min(value) FILTER (WHERE running_rows > floor({position}))"
    upper = f"min(value) FILTER (WHERE running_rows > ceil({position}))"
    weight = f"max({position} - floor({position}))"
    return (
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def compute_value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Compute ``row_count`` and ``pct`` for each distinct value of a column, including null."""
    counts = materialize(
        df.groupBy(quoted(column)).agg(*named_expressions(row_count="count(*)"))
    )
    total = counts.agg(F.sum("row_count")).scalar()
    return (
        counts.withColumn("_total", total)
        .withColumn("pct", percent(col("row_count"), col("_total")))
        .drop("_total")
    )
