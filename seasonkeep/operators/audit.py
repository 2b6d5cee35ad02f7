"""Seven-step data quality audit that validates a feature table before training."""

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, least, nullifzero

from seasonkeep.errors import DataAuditError
from seasonkeep.functions.expressions import named_expressions, quoted
from seasonkeep.functions.ratios import percent
from seasonkeep.operators import profiles
from seasonkeep.operators.constraints import count_duplicate_key_rows
from seasonkeep.operators.distributions import (
    get_categorical_features,
    get_numeric_features,
    compute_value_distribution,
)
from seasonkeep.operators.profiles import DEFAULT_QUALITY_THRESHOLDS, QualityThresholds
from seasonkeep.schemas import CUSTOMER_KEY, LABEL
from seasonkeep.session import run_in_parallel
from seasonkeep.sources.inputs import create_dataframe

STEPS = (
    "schema",
    "primary_key",
    "nulls",
    "label_balance",
    "join_coverage",
    "categories",
    "leakage",
)

_REPORT_SCHEMA = (
    "step int, check_name string, measured double, status string, reached boolean"
)


def missing_columns(features: DataFrame) -> list[str]:
    """Return the required columns (key and label) that are missing from the table."""
    return [name for name in (CUSTOMER_KEY, LABEL) if name not in features.columns]


def data_audit(
    features: DataFrame, thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> DataFrame:
    """Return one row per audit step with its ``measured`` value and ``status`` (fail, warn or pass).

    Every step is evaluated, but ``reached`` is false after the first failure. If the key or label
    column is missing, the table is not scanned and the report contains only the failed schema step.
    """
    missing_count = len(missing_columns(features))
    results = [(missing_count, _status(fails=missing_count > 0))]
    results += [] if missing_count else _measure_steps(features, thresholds)
    rows, reached = [], True
    for step, (name, (measured, status)) in enumerate(zip(STEPS, results), start=1):
        rows.append((step, name, measured, status, reached))
        reached &= status != "fail"
    return create_dataframe(features.sparkSession, rows, _REPORT_SCHEMA)


def _measure_steps(
    features: DataFrame, thresholds: QualityThresholds
) -> list[tuple[float | None, str]]:
    """Return the measured value and status of each step after the schema check.

    A single pass over all columns runs in parallel with one aggregation by key and one per
    categorical feature.
    """

    def count_rare_categories() -> int:
        names = get_categorical_features(features)
        return sum(
            profiles.find_rare_categories(features, name, thresholds).count()
            for name in names
        )

    actions = (
        _column_summaries(features).collect,
        count_duplicate_key_rows(features, CUSTOMER_KEY).first,
    )
    summaries, key_stats, rare_count = run_in_parallel(
        features.sparkSession,
        lambda action: action(),
        [*actions, count_rare_categories],
    )
    column_stats = {summary.feature: summary for summary in summaries}
    label_stats = column_stats.get(LABEL, Row(null_pct=None, smallest_class_pct=None))
    high_null_rate = any(
        row.nulls / row.rows > thresholds.high_null_share for row in summaries
    )
    max_correlation = max(
        (abs(row.r) for row in summaries if row.is_numeric), default=0.0
    )
    too_many_null_labels = (
        bool(summaries) and label_stats.null_pct > thresholds.max_null_label_pct
    )
    is_imbalanced = (
        bool(summaries) and label_stats.smallest_class_pct < thresholds.min_class_pct
    )
    return [
        (key_stats.surplus_rows, _status(fails=key_stats.surplus_rows > 0)),
        (
            label_stats.null_pct,
            _status(fails=too_many_null_labels, warns=high_null_rate),
        ),
        (label_stats.smallest_class_pct, _status(fails=is_imbalanced)),
        (
            column_stats["age"].nulls if "age" in column_stats else key_stats.row_count,
            _status(),
        ),
        (rare_count, _status(warns=rare_count > 0)),
        (
            max_correlation,
            _status(fails=max_correlation > thresholds.max_label_correlation),
        ),
    ]


def _status(fails: bool = False, warns: bool = False) -> str:
    return "fail" if fails else "warn" if warns else "pass"


def _column_summaries(features: DataFrame) -> DataFrame:
    """Return one row per column: null counts, class balance and, if numeric, label correlation."""
    numeric_cols = get_numeric_features(features)
    value_exprs = [
        (
            f"double({column}) AS {column}"
            if name in numeric_cols
            else f"nvl2({column}, 0D, NULL) {column}"
        )
        for name, column in zip(features.columns, map(quoted, features.columns))
    ]
    class_counts = [
        nullifzero(count_if(col(LABEL).eqNullSafe(x))) for x in (True, False, None)
    ]
    return (
        features.selectExpr(f"{LABEL} AS _label", *value_exprs)
        .unpivot("_label", None, "feature", "value")
        .withColumnRenamed("_label", LABEL)
        .groupBy("feature")
        .agg(
            *named_expressions(rows="count(*)", nulls="count_if(value IS NULL)"),
            *named_expressions(r=profiles.label_correlation_sql("value")),
            percent(least(*class_counts), count("*")).alias("smallest_class_pct"),
        )
        .withColumn("null_pct", percent(col("nulls"), col("rows")))
        .withColumn("is_numeric", col("feature").isin(numeric_cols))
    )


def audit_findings(
    features: DataFrame, thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> DataFrame:
    """Return detailed audit findings, one row per ``step``, ``subject`` and ``measure_name``.

    The subject is the duplicate key, column, label, category or feature that was ``measured``.
    Later steps are still reported after a failure. Raises ``DataAuditError`` if the key or label
    column is missing.
    """
    if missing := missing_columns(features):
        raise DataAuditError(f"the feature table lacks {' and '.join(missing)}")
    key_stats = features.groupBy(CUSTOMER_KEY).agg(
        *named_expressions(surplus_rows=f"count({CUSTOMER_KEY}) - 1")
    )
    null_stats = profiles.null_profile(features, thresholds)
    label_stats = profiles.label_balance(features, thresholds)
    coverage = features.agg(*named_expressions(**profiles.COVERAGE_EXPRS))
    findings = [
        _unpivot_findings(
            2,
            key_stats.filter("surplus_rows > 0"),
            CUSTOMER_KEY,
            ["surplus_rows"],
            fails="true",
        ),
        _unpivot_findings(
            3,
            null_stats,
            "column_name",
            ["null_pct"],
            fails="fails_gate",
            warns="is_high",
        ),
        _unpivot_findings(4, label_stats, LABEL, ["pct"], fails="fails_gate"),
        _unpivot_findings(5, coverage, "NULL", coverage.columns),
    ]
    for name in get_categorical_features(features):
        distribution = compute_value_distribution(features, name)
        is_rare = f"pct < {thresholds.rare_category_pct}"
        findings.append(
            _unpivot_findings(6, distribution, quoted(name), ["pct"], warns=is_rare)
        )
    if get_numeric_features(features):
        profile = profiles.numeric_profile(features, thresholds)
        measure_cols = ["corr_with_target", "outlier_pct", "zero_pct"]
        has_leakage = "leaks AND measure_name = 'corr_with_target'"
        findings.append(
            _unpivot_findings(7, profile, "feature", measure_cols, fails=has_leakage)
        )
    return reduce(DataFrame.union, findings)


def _unpivot_findings(
    step: int,
    report: DataFrame,
    subject_sql: str,
    measure_cols: list[str],
    fails: str = "false",
    warns: str = "false",
) -> DataFrame:
    pairs = ", ".join(f"'{name}', double({name})" for name in measure_cols)
    stack_sql = f"stack({len(measure_cols)}, {pairs}) AS (measure_name, measured)"
    return report.selectExpr("*", stack_sql).selectExpr(
        f"{step} AS step",
        f"string({subject_sql}) AS subject",
        "measure_name",
        "measured",
        f"CASE WHEN {fails} THEN 'fail' WHEN {warns} THEN 'warn' ELSE 'pass' END AS status",
    )
