"""DuckDB SQL versions of the data quality queries."""

from seasonkeep.plans.features_sql import (
    CUSTOMER_FEATURES_SQL,
    CUSTOMER_PURCHASES_SQL,
    CUSTOMER_TRIPS_SQL,
)

# Numeric columns of the feature table, in schema order.
NUMERIC_FEATURES = (
    "age",
    "min_trip_length",
    "max_trip_length",
    "avg_trip_length",
    "total_days_on_mountain",
    "total_days_in_state",
    "total_days_out_of_state",
    "total_trips",
    "total_trips_in_state",
    "total_trips_out_of_state",
    "pct_trips_out_of_state",
    "biggest_gap_days",
    "smallest_gap_days",
    "avg_gap_days",
    "total_rentals",
    "total_lessons",
    "is_single_trip_customer",
    "total_trips_out_of_state_nonzero",
    "total_days_out_of_state_nonzero",
    "pct_trips_out_of_state_nonzero",
    "total_lessons_nonzero",
    "biggest_gap_days_filled",
    "smallest_gap_days_filled",
    "avg_gap_days_filled",
)

# CTEs for the feature table, its numeric column names and their unpivoted values.
FEATURE_VALUES_CTES = f"""
features AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({CUSTOMER_FEATURES_SQL})),
numeric_names AS (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature),
numeric_values AS MATERIALIZED (
    SELECT row_id, customer_key, renewal_in_subsequent_season::INT AS renewed,
           unnest({list(NUMERIC_FEATURES)}) AS feature,
           unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)}]) AS x
    FROM features
)
"""


def _percent_sql(part: str, whole: str) -> str:
    return f"(({part}) * 100000 // nullif({whole}, 0) + 5) // 10 / 100"


def _correlation_sql(x: str, y: str) -> str:
    return f"if(isfinite(corr({x}, {y})), round(corr({x}, {y}), 4), 0)"


_KEYS = {
    "resorts": "resort_key",
    "guests": "customer_key",
    "visits": "visit_key",
    "purchases": "purchase_key",
    "customer_trips": "customer_key",
    "customer_purchases": "customer_key",
    "customer_features": "customer_key",
}

_FILLED = [
    *_KEYS.items(),
    ("resorts", "resort"),
    ("guests", "age"),
    ("customer_trips", "min_trip_length"),
    ("customer_trips", "max_trip_length"),
    ("customer_trips", "avg_trip_length"),
    ("customer_trips", "total_days_on_mountain"),
    ("customer_purchases", "total_rentals"),
    ("customer_purchases", "total_lessons"),
]

_TESTS = [
    f"SELECT '{table}', '{column}', 'not_null', count(*) FROM {table} WHERE {column} IS NULL"
    for table, column in _FILLED
] + [
    f"SELECT '{table}', '{key}', 'unique', count({key})"
    f" FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"
    for table, key in _KEYS.items()
]

CONSTRAINT_TESTS_SQL = f"""
WITH customer_trips AS ({CUSTOMER_TRIPS_SQL}),
     customer_purchases AS ({CUSTOMER_PURCHASES_SQL}),
     customer_features AS ({CUSTOMER_FEATURES_SQL})
SELECT *, failures = 0 AS passed
FROM ({" UNION ALL ".join(_TESTS)}) tests(table_name, column_name, test_name, failures)
"""

REPEATED_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {_KEYS[table]} AS key_value, count(*) AS row_count,
           count(*) - 1 AS surplus_rows, count(DISTINCT content) AS versions
    FROM (SELECT COLUMNS(lambda name: name <> 'loaded_at') FROM {table}) content
    WHERE {_KEYS[table]} IS NOT NULL
    GROUP BY {_KEYS[table]}
    HAVING count(*) > 1
    """ for table in ("resorts", "guests", "visits", "purchases"))


def _referential_integrity_sql(
    name: str, child_table: str, parent_table: str, *join_keys: str
) -> str:
    has_null = " OR ".join(f"{key} IS NULL" for key in join_keys)
    join_condition = " AND ".join(
        f"{parent_table}.{key} = {child_table}.{key}" for key in join_keys
    )
    return f"""
    SELECT '{name}' AS link, count(*) AS total_rows, count(*) FILTER (has_null) AS null_key_rows,
           count(*) FILTER (NOT has_null AND NOT found) AS unmatched_rows,
           count(*) FILTER (found) AS matched_rows
    FROM (SELECT {has_null} AS has_null, EXISTS (FROM {parent_table} WHERE {join_condition}) AS found
          FROM {child_table})
    """


JOIN_LOSSES_SQL = " UNION ALL ".join(
    [
        _referential_integrity_sql("visit_guest", "visits", "guests", "customer_key"),
        _referential_integrity_sql("visit_resort", "visits", "resorts", "resort_key"),
        _referential_integrity_sql(
            "purchase_guest", "purchases", "guests", "customer_key"
        ),
        _referential_integrity_sql(
            "purchase_visit", "purchases", "visits", "customer_key", "visit_key"
        ),
    ]
)

UNSCORED_GUESTS_SQL = f"""
SELECT customer_key, if(visit_rows = 0, 'no_visit', 'no_known_resort') AS reason,
       visit_rows, purchase_rows
FROM (
    SELECT customer_key,
           (SELECT count(*) FROM visits v WHERE v.customer_key = g.customer_key) AS visit_rows,
           (SELECT count(*) FROM purchases p WHERE p.customer_key = g.customer_key) AS purchase_rows
    FROM (SELECT customer_key FROM guests WHERE customer_key IS NOT NULL
          EXCEPT SELECT customer_key FROM ({CUSTOMER_FEATURES_SQL})) g
)
"""

NULL_PROFILE_SQL = f"""
WITH features AS ({CUSTOMER_FEATURES_SQL}),
     counts AS (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM features)
SELECT column_name, all_rows - filled AS null_rows,
       {_percent_sql("null_rows", "all_rows")} AS null_pct,
       null_rows * 20 > all_rows AS is_high,
       (column_name = 'renewal_in_subsequent_season' AND null_pct > 10) IS TRUE AS fails_gate
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME column_name VALUE filled)
"""

LABEL_BALANCE_SQL = f"""
SELECT renewal_in_subsequent_season, count(*) AS row_count,
       {_percent_sql("count(*)", "sum(count(*)) OVER ()")} AS pct, pct < 2 AS fails_gate
FROM ({CUSTOMER_FEATURES_SQL})
GROUP BY renewal_in_subsequent_season
"""

JOIN_COVERAGE_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) - count(age) AS missing_demographics,
       count(*) - count(total_rentals) AS missing_purchases,
       count(*) FILTER (NOT EXISTS (FROM purchases p WHERE p.customer_key = f.customer_key))
           AS rows_without_purchases
FROM ({CUSTOMER_FEATURES_SQL}) f
"""

STATE_PROFILE_SQL = f"""
SELECT guest_state, count(*) AS row_count,
       {_percent_sql("count(*)", "sum(count(*)) OVER ()")} AS pct,
       row_number() OVER (ORDER BY count(*) DESC, guest_state) AS frequency_rank,
       frequency_rank <= 10 AS in_top_ten, pct < 1 AS is_rare
FROM ({CUSTOMER_FEATURES_SQL})
GROUP BY guest_state
"""

_FENCES_CTE = """
fences AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numeric_names LEFT JOIN numeric_values USING (feature)
    GROUP BY feature
)
"""

_IS_OUTLIER = "x < lower_fence - 1e-9 OR x > upper_fence + 1e-9"

NUMERIC_PROFILE_SQL = f"""
WITH {FEATURE_VALUES_CTES}, {_FENCES_CTE}
SELECT feature, {_correlation_sql("x", "renewed")} AS corr_with_target,
       abs(corr_with_target) > 0.9 AS leaks, q1, q3,
       {_percent_sql(f"count(*) FILTER ({_IS_OUTLIER})", "count(row_id)")} AS outlier_pct,
       {_percent_sql("count(*) FILTER (x = 0)", "count(row_id)")} AS zero_pct
FROM fences LEFT JOIN numeric_values USING (feature)
GROUP BY feature, q1, q3
"""

OUTLIER_CUSTOMERS_SQL = f"""
WITH {FEATURE_VALUES_CTES}, {_FENCES_CTE}
SELECT DISTINCT customer_key, feature, x AS feature_value, if(x < q1, 'low', 'high') AS side,
       lower_fence, upper_fence
FROM numeric_values JOIN fences USING (feature)
WHERE {_IS_OUTLIER}
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH {FEATURE_VALUES_CTES},
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b
    FROM numeric_names a JOIN numeric_names b ON a.feature < b.feature
), paired_values AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.x AS x, b.x AS y
    FROM numeric_values a JOIN numeric_values b ON a.row_id = b.row_id AND a.feature < b.feature
)
SELECT feature_a, feature_b, count(x + y) AS pair_rows, {_correlation_sql("x", "y")} AS correlation,
       abs(correlation) > 0.9 AS redundant
FROM pairs LEFT JOIN paired_values USING (feature_a, feature_b)
GROUP BY feature_a, feature_b
"""

DATA_AUDIT_SQL = f"""
WITH steps(step, check_name, measured, fails, warns) AS (
    SELECT 1, 'schema', 0::DOUBLE, false, false
    UNION ALL
    SELECT 2, 'primary_key', count(customer_key) - count(DISTINCT customer_key) AS surplus,
           surplus > 0, false
    FROM ({CUSTOMER_FEATURES_SQL})
    UNION ALL
    SELECT 3, 'nulls', max(null_pct) FILTER (column_name = 'renewal_in_subsequent_season'),
           bool_or(fails_gate), bool_or(is_high)
    FROM ({NULL_PROFILE_SQL})
    UNION ALL
    SELECT 4, 'label_balance', min(pct), min(pct) < 2, false FROM ({LABEL_BALANCE_SQL})
    UNION ALL
    SELECT 5, 'join_coverage', missing_demographics, false, false FROM ({JOIN_COVERAGE_SQL})
    UNION ALL
    SELECT 6, 'categories', count(*), false, count(*) > 0 FROM ({STATE_PROFILE_SQL}) WHERE is_rare
    UNION ALL
    SELECT 7, 'leakage', max(abs(corr_with_target)), bool_or(leaks), false
    FROM ({NUMERIC_PROFILE_SQL})
)
SELECT step, check_name, measured,
       CASE WHEN fails THEN 'fail' WHEN warns THEN 'warn' ELSE 'pass' END AS status,
       NOT EXISTS (FROM steps earlier WHERE earlier.step < steps.step AND earlier.fails) AS reached
FROM steps
"""
