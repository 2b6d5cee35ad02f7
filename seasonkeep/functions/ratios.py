"""Ratios and classification metrics for reports, with division-by-zero handling."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, nullifzero, try_divide

# Weight recall twice as much as precision: a missed churner costs more than an unnecessary call.
RECALL_BETA = 2.0


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(count: Column, total: Column) -> Column:
    """Return count as a percentage of total, rounded half up to 2 decimals; null if total is 0.

    Rounds with integer arithmetic so that floating-point error on a tie cannot flip a quality gate.
    """
    basis_points = call_function("div", count * 20_000 + total, nullifzero(total * 2))
    return basis_points / 100


def f_beta(
    tp: Column, fp: Column, positives: Column, beta: float = RECALL_BETA
) -> Column:
    """Compute the F-beta score from true positive, false positive and actual positive counts."""
    return ratio(tp * (1 + beta**2), positives * beta**2 + tp + fp)
