"""Repair constraint violations in the four input tables, recording an outcome for every row."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, struct

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.jobs.checks import require_tests_passed
from seasonkeep.operators.constraints import (
    DECLARED_CONSTRAINTS,
    Constraints,
    check_table_constraints,
)
from seasonkeep.operators.skew import salted_join
from seasonkeep.session import run_in_parallel
from seasonkeep.sources.inputs import SEASON_TABLES, Season
from seasonkeep.sources.scratch import materialize
from seasonkeep.sources.warehouse import Warehouse


def repair_tables(warehouse: Warehouse, season: Season) -> DataFrame:
    """Overwrite the four tables with one row per key, quarantining the rest in ``<table>_rejected``.

    Values are never modified. Returns row counts by table, key and ``outcome``, computed from the
    stored tables. Raises if a stored table still violates its constraints.
    """

    def repair_table(name: str) -> DataFrame:
        classified_df = materialize(
            with_repair_outcome(getattr(season, name), DECLARED_CONSTRAINTS[name])
        )
        valid_table = warehouse.table(name)
        rejected_table = warehouse.table(f"{name}_rejected")
        rejected_table.replace(classified_df.filter("outcome != 'kept'"))
        valid_table.replace(classified_df.filter("outcome = 'kept'").drop("outcome"))
        combined_df = rejected_table.read().unionByName(
            valid_table.read().withColumn("outcome", lit("kept"))
        )
        group_cols = named_expressions(
            table_name=f"'{name}'", key_value=DECLARED_CONSTRAINTS[name].key
        )
        agg_exprs = named_expressions(
            row_count="count(*)", last_loaded_at=f"max({_load_time_expr(combined_df)})"
        )
        return combined_df.groupBy(*group_cols, "outcome").agg(*agg_exprs)

    reports = run_in_parallel(warehouse.spark, repair_table, SEASON_TABLES)
    require_tests_passed(check_table_constraints(warehouse.season().tables()))
    return reduce(DataFrame.union, reports)


def with_repair_outcome(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Add an ``outcome`` column that classifies each row by the first matching rule.

    The outcome is 'missing_value' if a required column is null, 'superseded' if a later load has a
    complete row for the key, and 'conflict' if the key's remaining rows differ. Otherwise one row is
    'kept' and its exact duplicates are marked 'repeat'.
    """
    key = constraints.key
    load_time = _load_time_expr(df)
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in (key, *constraints.filled)
    )
    indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    row_struct = struct(*df.columns)
    latest_df = (
        indexed_df.filter(is_complete)
        .groupBy(key, *named_expressions(_load=load_time))
        .agg(
            (F.min(row_struct) == F.max(row_struct)).alias("_agree"),
            F.min("_row").alias("_first"),
        )
        .groupBy(key)
        .agg(*named_expressions(newest="max(struct(_load, _agree, _first))"))
    )
    outcome = f"""CASE WHEN NOT ({is_complete}) THEN 'missing_value'
                       WHEN NOT {load_time} <=> newest._load THEN 'superseded'
                       WHEN NOT newest._agree THEN 'conflict'
                       WHEN _row = newest._first THEN 'kept' ELSE 'repeat' END"""
    return salted_join(indexed_df, latest_df, [key], "left").select(
        *df.columns, *named_expressions(outcome=outcome)
    )


def _load_time_expr(df: DataFrame) -> str:
    return "loaded_at" if "loaded_at" in df.columns else "CAST(NULL AS timestamp_ntz)"
