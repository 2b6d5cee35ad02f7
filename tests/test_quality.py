import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from seasonkeep.errors import ConstraintError, DataAuditError
from seasonkeep.functions.ratios import percent
from seasonkeep.jobs.checks import (
    require_audit_passed,
    enforce_constraints,
    require_no_failures,
)
from seasonkeep.operators import profiles
from seasonkeep.operators.audit import audit_findings, data_audit
from seasonkeep.operators.correlations import feature_correlations
from seasonkeep.operators.distributions import compute_quantiles
from seasonkeep.schemas import CUSTOMER_KEY, LABEL
from seasonkeep.session import session_settings
from seasonkeep.sources.inputs import create_dataframe, read_season


def make_thousand_row_df(spark, **columns):
    columns = {CUSTOMER_KEY: "id", LABEL: "id % 3 > 0", "age": "id % 50"} | columns
    return spark.range(1_000).selectExpr(
        *[f"{sql} AS {name}" for name, sql in columns.items()]
    )


@pytest.mark.parametrize(
    "columns, findings",
    [
        (
            {
                CUSTOMER_KEY: "if(id < 2, NULL, id)",
                LABEL: "id >= 20",
                "age": "if(id < 50, NULL, 7)",
                "guest_state": "if(id < 10, 'UT', 'CO')",
            },
            {},
        ),
        (
            {
                CUSTOMER_KEY: "greatest(id, 2)",
                LABEL: "id >= 19",
                "age": "if(id < 51, NULL, 7)",
                "guest_state": "if(id < 9, NULL, 'CO')",
                "new_column": "int(id < 19)",
            },
            {
                "primary_key": ("fail", 2),
                "nulls": ("warn", 0),
                "label_balance": ("fail", 1.9),
                "categories": ("warn", 1),
                "leakage": ("fail", 1),
            },
        ),
        ({LABEL: "true"}, {}),
        ({LABEL: "if(id < 10, NULL, id % 2 = 0)"}, {"label_balance": ("fail", 1)}),
        ({LABEL: "if(id < 100, NULL, id % 3 = 0)"}, {"nulls": ("warn", 10)}),
        ({LABEL: "if(id < 101, NULL, id % 3 = 0)"}, {"nulls": ("fail", 10.1)}),
    ],
)
def test_audit_status_at_threshold_boundaries(spark, columns, findings):
    steps = sorted(data_audit(make_thousand_row_df(spark, **columns)).collect())
    assert {
        s.check_name: (s.status, s.measured) for s in steps if s.status != "pass"
    } == findings
    first_failure = min(
        (step.step for step in steps if step.status == "fail"), default=7
    )
    assert [step.reached for step in steps] == [
        number <= first_failure for number in range(1, 8)
    ]


@pytest.mark.parametrize("partitions", [2, 3, 7])
@pytest.mark.parametrize("label", ["id < 49", "true"])
def test_constant_feature_or_label_has_zero_correlation(spark, partitions, label):
    constants = [
        f"{value} AS c{n}" for n, value in enumerate(["1", "29", "0.1D", "1e9 / 3"])
    ]
    constants.append("if(id < 49, id, NULL) AS known_for_one_class")
    df = spark.range(98, numPartitions=partitions).selectExpr(
        f"id AS {CUSTOMER_KEY}", f"{label} AS {LABEL}", *constants
    )
    for exact in (True, False):
        profile = profiles.numeric_profile(df, exact=exact).select(
            "corr_with_target", "leaks"
        )
        assert profile.collect() == [(0, False)] * 5
    assert data_audit(df).collect()[-1][1:4] == ("leakage", 0, "pass")


def test_label_correlation_ignores_offsets_and_unlabelled_outliers(spark, as_if_large):
    df = spark.range(600).selectExpr(
        f"if(id % 5 < 2, NULL, id % 7 > 2) AS {LABEL}",
        "if(id % 5 < 2, 0, 1e9 + id % 7 + id % 11) AS far",
        "if(id = 0, double('inf'), nullif(id % 14, 3)) AS gappy",
    )
    pdf = df.toArrow().to_pandas().dropna(subset=LABEL).astype(float)
    expected = {name: round(pdf[name].corr(pdf[LABEL]), 4) for name in ("far", "gappy")}
    profile = profiles.numeric_profile(df).select("feature", "corr_with_target")
    assert dict(profile.collect()) == expected


def test_audit_findings_identify_cause_of_each_failure(spark):
    df = make_thousand_row_df(
        spark,
        customer_key="greatest(id, 2)",
        age="if(id < 60, NULL, 7)",
        guest_state="if(id < 9, '', 'CO')",
        total_rentals="0",
        copy="int(id % 3 = 0)",
    )
    findings = audit_findings(df)
    assert sorted(findings.where("status != 'pass'").collect()) == [
        (2, "2", "surplus_rows", 2, "fail"),
        (3, "age", "null_pct", 6, "warn"),
        (6, "", "pct", 0.9, "warn"),
        (7, "copy", "corr_with_target", -1, "fail"),
    ]
    assert {
        (4, "false", "pct", 33.4, "pass"),
        (5, None, "missing_demographics", 60, "pass"),
    } < set(findings.collect())
    with pytest.raises(DataAuditError, match="primary_key: 2 has.*leakage: copy has"):
        require_no_failures(findings)
    with pytest.raises(DataAuditError, match=f"lacks {LABEL}"):
        audit_findings(df.drop(LABEL))


def test_require_audit_passed_reports_first_failure(spark):
    leaky_duplicate_key_df = make_thousand_row_df(
        spark, customer_key="1", copy="int(id % 3 > 0)"
    )
    with pytest.raises(DataAuditError, match="step 2, primary_key"):
        require_audit_passed(leaky_duplicate_key_df)


def test_missing_label_column_fails_audit_without_reading_rows(spark):
    unreadable_df = (
        make_thousand_row_df(spark)
        .drop(LABEL)
        .where("raise_error(string(age)) IS NULL")
    )
    assert data_audit(unreadable_df).collect() == [(1, "schema", 1, "fail", True)]


def test_enforce_constraints_reports_all_failures(spark, worked_dir, odd_dir):
    assert len(enforce_constraints(read_season(spark, worked_dir))) == 22
    with pytest.raises(
        ConstraintError, match="guests.age not_null.*visits.visit_key unique"
    ):
        enforce_constraints(read_season(spark, odd_dir))


def test_percent_rounds_half_up(spark):
    counts = create_dataframe(
        spark, [(201, 20_000), (1, 800), (1, 3), (0, 0)], "part long, whole long"
    )
    percentages = counts.select(percent(col("part"), col("whole")))
    assert [row[0] for row in percentages.collect()] == [1.01, 0.13, 33.33, None]


def test_outlier_pct_denominator_includes_null_rows(spark):
    rows = [(key, key > 1, x) for key, x in enumerate([1, 2, 3, 10, None])]
    df = create_dataframe(
        spark, rows, f"{CUSTOMER_KEY} long, {LABEL} boolean, `odd.name` int"
    )
    profile = profiles.numeric_profile(df).first()
    assert (profile.q1, profile.q3, profile.outlier_pct) == (1.75, 4.75, 20)
    assert profiles.outlier_values(df).collect() == [
        (3, "odd.name", 10, "high", -2.75, 9.25)
    ]


def test_exact_quantiles_of_sliced_columns_match_numpy(spark, as_if_large):
    values = np.random.default_rng(1).normal(size=(501, 2)).round(2)
    df = create_dataframe(spark, values.tolist(), "a double, b double")
    actual = sorted(
        compute_quantiles(
            df, ["a", "b"], {"low": 0.013, "middle": 0.5, "top": 1}
        ).collect()
    )
    expected = np.quantile(values, [0.013, 0.5, 1], axis=0).T
    assert np.array([row[2:] for row in actual]) == pytest.approx(expected)


def test_correlations_across_batches_with_nulls_offsets_and_constants(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "a": base,
            "b": 1e9 + base + rng.normal(size=300),
            "c": 0.1,
            "d": -base,
            "e": np.nan,
        }
    ).mask(rng.random((300, 5)) < 0.3)
    rows = pdf.astype(object).where(pdf.notna(), None).values.tolist()
    df = create_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in pdf)
    ).repartition(3)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = feature_correlations(df).collect()

    assert len(actual) == 10
    for a, b, pair_rows, correlation, redundant in actual:
        pairs = pdf[[a, b]].dropna()
        expected = 0 if {a, b} & {"c", "e"} else round(pairs[a].corr(pairs[b]), 4)
        assert (pair_rows, correlation, redundant) == (
            len(pairs),
            expected,
            abs(expected) > 0.9,
        )


def test_preview_returns_first_rows_in_sort_order(spark):
    df = spark.range(9).selectExpr("nullif(8 - id, 0) AS key")
    assert profiles.preview(df, 2, ["key"]).collect() == [(1,), (2,)]
