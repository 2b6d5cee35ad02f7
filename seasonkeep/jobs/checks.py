"""Data quality gates that abort a run when validation fails."""

import logging

from pyspark.sql import DataFrame, Row

from seasonkeep.errors import ConstraintError, DataAuditError
from seasonkeep.operators.audit import STEPS, audit_findings, data_audit
from seasonkeep.operators.constraints import constraint_tests
from seasonkeep.operators.ordered import top_n_per_group
from seasonkeep.operators.profiles import DEFAULT_QUALITY_THRESHOLDS, QualityThresholds
from seasonkeep.sources.inputs import Season
from seasonkeep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FINDINGS_TABLE = "audit_findings"
_MAX_SUBJECTS_PER_STEP = 30


def enforce_constraints(season: Season) -> list[Row]:
    """Run and log all declared constraint tests, then raise if any failed."""
    return require_tests_passed(constraint_tests(season))


def require_tests_passed(results_df: DataFrame) -> list[Row]:
    """Log each constraint test result, then raise if any test failed."""
    results = sorted(results_df.collect())
    for result in results:
        log.info("%s.%s %s: %d failures", *result[:4])
    failed = [
        f"{result.table_name}.{result.column_name} {result.test_name} ({result.failures})"
        for result in results
        if not result.passed
    ]
    if failed:
        raise ConstraintError(
            f"{len(failed)} of {len(results)} tests failed: {', '.join(failed)}"
        )
    return results


def require_audit_passed(
    features: DataFrame, thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> list[Row]:
    """Run the audit and log its steps in order, raising at the first failed step."""
    steps = sorted(data_audit(features, thresholds).collect())
    for step in steps:
        log.info("audit step %d, %s: measured %s, %s", *step[:4])
        if step.status == "fail":
            raise DataAuditError(
                f"the audit failed at step {step.step}, {step.check_name}: measured {step.measured}"
            )
    return steps


def audit_warehouse(
    warehouse: Warehouse, thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS
) -> DataFrame:
    """Run a detailed audit of the feature table and write all findings to ``audit_findings``."""
    table = warehouse.table(FINDINGS_TABLE)
    table.replace(audit_findings(warehouse.features().read(), thresholds))
    return table.read()


def require_no_failures(findings: DataFrame) -> None:
    """Raise if any finding is a failure, listing a capped number of subjects per failed step."""
    failures = top_n_per_group(
        findings.filter("status = 'fail'"),
        ["step"],
        ["subject"],
        _MAX_SUBJECTS_PER_STEP,
    )
    messages = [
        f"{STEPS[row.step - 1]}: {row.subject} has {row.measure_name} {row.measured:g}"
        for row in failures.orderBy("step", "rank").collect()
    ]
    if messages:
        raise DataAuditError(f"the audit failed: {'; '.join(messages)}")
