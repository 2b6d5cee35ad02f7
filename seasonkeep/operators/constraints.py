"""Not-null and uniqueness checks, plus reports on duplicate keys and unmatched or dropped rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from seasonkeep.functions.expressions import named_expressions, quoted
from seasonkeep.operators import features, trips
from seasonkeep.operators.skew import broadcast_if_small
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.sources.inputs import Season
from seasonkeep.sources.scratch import materialize


@dataclass(frozen=True)
class Constraints:
    """A table's primary key (unique and non-null) and its other non-null columns (``filled``)."""

    key: str
    filled: tuple[str, ...] = ()


DECLARED_CONSTRAINTS = {
    "resorts": Constraints("resort_key", ("resort",)),
    "guests": Constraints(CUSTOMER_KEY, ("age",)),
    "visits": Constraints("visit_key"),
    "purchases": Constraints("purchase_key"),
    "customer_trips": Constraints(
        CUSTOMER_KEY,
        (
            "min_trip_length",
            "max_trip_length",
            "avg_trip_length",
            "total_days_on_mountain",
        ),
    ),
    "customer_purchases": Constraints(CUSTOMER_KEY, ("total_rentals", "total_lessons")),
    "customer_features": Constraints(CUSTOMER_KEY),
}

# Maps each relationship name to (child table, parent table, join keys).
FOREIGN_KEYS = {
    "visit_guest": ("visits", "guests", (CUSTOMER_KEY,)),
    "visit_resort": ("visits", "resorts", ("resort_key",)),
    "purchase_guest": ("purchases", "guests", (CUSTOMER_KEY,)),
    "purchase_visit": ("purchases", "visits", (CUSTOMER_KEY, "visit_key")),
}


def check_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Check all of a table's constraints in a single pass, returning one row per check.

    'not_null' counts one failure per null, and 'unique' counts one per duplicated value.
    """
    key = quoted(constraints.key)
    not_null_cols = [constraints.key, *constraints.filled]
    null_counts = {
        f"_nulls_{i}": f"count_if({quoted(name)} IS NULL)"
        for i, name in enumerate(not_null_cols)
    }
    checks = [
        (name, "not_null", f"sum({alias})")
        for name, alias in zip(not_null_cols, null_counts)
    ]
    checks.append(
        (constraints.key, "unique", f"count_if(_rows > 1 AND {key} IS NOT NULL)")
    )
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(check_name).alias("test_name"),
            *named_expressions(failures=f"coalesce({failures_sql}, 0)"),
        )
        for column, check_name, failures_sql in checks
    ]
    return (
        df.groupBy(key)
        .agg(*named_expressions(_rows="count(*)", **null_counts))
        .agg(array(*results).alias("results"))
        .select(inline("results"))
        .selectExpr("*", "failures = 0 AS passed")
    )


def constraint_tests(
    season: Season, constraints: Mapping[str, Constraints] = DECLARED_CONSTRAINTS
) -> DataFrame:
    """Check the declared constraints on the four input tables and the three feature views."""
    trip_features = materialize(
        trips.build_customer_trip_features(season.guests, season.visits, season.resorts)
    )
    purchase_counts = features.customer_purchases(season.purchases)
    tables = season.tables() | {
        "customer_trips": trip_features,
        "customer_purchases": purchase_counts,
        "customer_features": features.assemble_features(
            season.guests, trip_features, purchase_counts
        ),
    }
    return check_table_constraints(
        {name: tables[name] for name in constraints}, constraints
    )


def check_table_constraints(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints] = DECLARED_CONSTRAINTS,
) -> DataFrame:
    """Check the declared constraints on the given tables."""
    return _union_reports(
        "table_name",
        (
            (name, check_constraints(table, constraints[name]))
            for name, table in tables.items()
        ),
    )


def count_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``row_count`` and ``surplus_rows``, the extra rows on non-null keys."""
    key_counts = df.groupBy(quoted(key)).agg(*named_expressions(_rows="count(*)"))
    return key_counts.agg(
        *named_expressions(
            row_count="coalesce(sum(_rows), 0)",
            surplus_rows=f"coalesce(sum(_rows - 1) FILTER (WHERE {quoted(key)} IS NOT NULL), 0)",
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys. ``versions`` is 1 when the same row was simply redelivered."""
    payload_cols = [name for name in df.columns if name != "loaded_at"]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(*payload_cols)
        .agg(*named_expressions(_copies="count(*)"))
        .groupBy(col(key).alias("key_value"))
        .agg(
            *named_expressions(
                row_count="sum(_copies)",
                surplus_rows="sum(_copies) - 1",
                versions="count(*)",
            )
        )
        .filter("row_count > 1")
    )


def find_season_duplicate_keys(season: Season) -> DataFrame:
    """Return the keys that violate uniqueness in the four input tables."""
    return _union_reports(
        "table_name",
        (
            (name, find_duplicate_keys(table, DECLARED_CONSTRAINTS[name].key))
            for name, table in season.tables().items()
        ),
    )


def check_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row with the child table's total, null-key, unmatched and matched row counts.

    Both sides are first reduced to one row per key to avoid skew in the join.
    """
    parent_keys = parent_df.selectExpr(*join_keys, "true AS matched").distinct()
    has_null_key = " OR ".join(f"{name} IS NULL" for name in join_keys)
    conditions = {
        "total_rows": "true",
        "null_key_rows": has_null_key,
        "unmatched_rows": f"matched IS NULL AND NOT ({has_null_key})",
        "matched_rows": "matched",
    }
    aggs = {
        name: f"coalesce(sum(if({cond}, _rows, 0)), 0)"
        for name, cond in conditions.items()
    }
    key_counts = child_df.groupBy(*join_keys).agg(*named_expressions(_rows="count(*)"))
    return key_counts.join(parent_keys, list(join_keys), "left").agg(
        *named_expressions(**aggs)
    )


def join_losses(season: Season) -> DataFrame:
    """Count the visits and purchases that have no matching guest, resort or visit."""
    tables = season.tables()
    return _union_reports(
        "link",
        (
            (
                name,
                check_referential_integrity(tables[child], tables[parent], join_keys),
            )
            for name, (child, parent, join_keys) in FOREIGN_KEYS.items()
        ),
    )


def find_unscored_guests(season: Season) -> DataFrame:
    """Return the pass holders that have no feature row, and therefore no score, with the reason."""
    resorts = broadcast_if_small(
        season.resorts.selectExpr("resort_key", "true AS at_known_resort")
    )
    visits = season.visits.join(resorts.distinct(), "resort_key", "left")
    sources = [
        season.guests.selectExpr(CUSTOMER_KEY, "true AS is_guest"),
        visits.selectExpr(CUSTOMER_KEY, "true AS is_visit", "at_known_resort"),
        season.purchases.selectExpr(CUSTOMER_KEY, "true AS is_purchase"),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources)
        .filter(col(CUSTOMER_KEY).isNotNull())
        .groupBy(CUSTOMER_KEY)
        .agg(
            *named_expressions(
                is_unscored="count(is_guest) > 0 AND count(at_known_resort) = 0",
                reason="if(count(is_visit) = 0, 'no_visit', 'no_known_resort')",
                visit_rows="count(is_visit)",
                purchase_rows="count(is_purchase)",
            )
        )
        .filter("is_unscored")
        .drop("is_unscored")
    )


def _union_reports(
    name_col: str, reports: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    tagged_reports = [
        report.select(lit(name).alias(name_col), "*") for name, report in reports
    ]
    return reduce(DataFrame.unionByName, tagged_reports)
