"""DuckDB SQL reference implementations of the trip and feature queries."""

VISIT_PURCHASE_DETAIL_SQL = """
SELECT customer_key, age, renewal_in_subsequent_season, guest_state, visit_key, resort_key,
       visit_start_date, visit_end_date, purchase_key,
       upper(purchase_product) AS purchase_product, resort_state
FROM visits
JOIN guests USING (customer_key)
JOIN resorts USING (resort_key)
LEFT JOIN purchases USING (customer_key, visit_key)
"""

DISTINCT_TRIPS_SQL = """
SELECT DISTINCT customer_key, visit_key, visit_start_date, visit_end_date,
       coalesce(guest_state <> resort_state, false)::INT AS out_of_state,
       visit_end_date::DATE - visit_start_date::DATE + 1 AS trip_length,
       coalesce(isodow(visit_start_date) >= 6, false)::INT AS is_weekend
FROM visits
JOIN guests USING (customer_key)
JOIN resorts USING (resort_key)
"""

TRIP_GAPS_SQL = f"""
SELECT *, visit_start_date::DATE - previous_end::DATE AS gap_days
FROM (
    SELECT * EXCLUDE (trip_length, is_weekend),
           lag(visit_end_date) OVER (
               PARTITION BY customer_key
               ORDER BY visit_start_date, visit_key, visit_end_date, out_of_state
           ) AS previous_end
    FROM ({DISTINCT_TRIPS_SQL})
)
"""

MERGED_STAYS_SQL = f"""
WITH spans AS (
    SELECT customer_key, visit_start_date::DATE AS arrives, visit_end_date::DATE AS leaves,
           trip_length
    FROM ({DISTINCT_TRIPS_SQL})
    WHERE trip_length >= 1
), openings AS (
    SELECT DISTINCT customer_key, arrives AS first_day
    FROM spans s
    WHERE NOT EXISTS (
        FROM spans earlier
        WHERE earlier.customer_key = s.customer_key
          AND earlier.arrives < s.arrives AND earlier.leaves >= s.arrives
    )
)
SELECT s.customer_key, first_day, max(leaves) AS last_day,
       max(leaves) - first_day + 1 AS stay_days, count(*) AS trips,
       sum(trip_length)::BIGINT AS trip_days
FROM spans s
ASOF JOIN openings o ON s.customer_key = o.customer_key AND s.arrives >= o.first_day
GROUP BY s.customer_key, first_day
"""

CUSTOMER_TRIPS_SQL = f"""
SELECT customer_key,
       min(days) AS min_trip_length,
       max(days) AS max_trip_length,
       avg(days) AS avg_trip_length,
       sum(days)::BIGINT AS total_days_on_mountain,
       sum(if(away, 0, days))::BIGINT AS total_days_in_state,
       sum(if(away, days, 0))::BIGINT AS total_days_out_of_state,
       count(visit_key) AS total_trips,
       count(*) FILTER (NOT away) AS total_trips_in_state,
       count(*) FILTER (away) AS total_trips_out_of_state,
       count(*) FILTER (away) / count(*) AS pct_trips_out_of_state,
       max(gap_days) AS biggest_gap_days,
       min(gap_days) AS smallest_gap_days,
       avg(gap_days) AS avg_gap_days
FROM (
    SELECT *, visit_end_date::DATE - visit_start_date::DATE + 1 AS days, out_of_state = 1 AS away
    FROM ({TRIP_GAPS_SQL})
)
GROUP BY customer_key
"""

CUSTOMER_PURCHASES_SQL = """
SELECT customer_key,
       count(*) FILTER (purchase_product ILIKE 'rental') AS total_rentals,
       count(*) FILTER (purchase_product ILIKE 'lesson') AS total_lessons
FROM purchases
GROUP BY customer_key
"""

CUSTOMER_FEATURES_SQL = f"""
SELECT customer_key, renewal_in_subsequent_season, age, guest_state,
       travelled.* EXCLUDE (customer_key),
       ifnull(bought.total_rentals, 0) AS total_rentals,
       ifnull(bought.total_lessons, 0) AS total_lessons,
       (total_trips = 1)::INT AS is_single_trip_customer,
       (total_trips_out_of_state > 0)::INT AS total_trips_out_of_state_nonzero,
       ((total_days_out_of_state > 0) IS TRUE)::INT AS total_days_out_of_state_nonzero,
       (pct_trips_out_of_state > 0)::INT AS pct_trips_out_of_state_nonzero,
       ((bought.total_lessons > 0) IS TRUE)::INT AS total_lessons_nonzero,
       ifnull(biggest_gap_days, 0) AS biggest_gap_days_filled,
       ifnull(smallest_gap_days, 0) AS smallest_gap_days_filled,
       ifnull(avg_gap_days, 0) AS avg_gap_days_filled
FROM guests
JOIN ({CUSTOMER_TRIPS_SQL}) travelled USING (customer_key)
LEFT JOIN ({CUSTOMER_PURCHASES_SQL}) bought USING (customer_key)
"""


def _features_as_of_sql(cutoff: str) -> str:
    """Build the feature query over visits and purchases loaded before ``cutoff``."""
    return f"""
    WITH visits AS (FROM main.visits WHERE loaded_at < TIMESTAMP '{cutoff}'),
         purchases AS (FROM main.purchases WHERE loaded_at < TIMESTAMP '{cutoff}')
    {CUSTOMER_FEATURES_SQL}
    """


MONTHLY_FEATURE_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"SELECT DATE '{snapshot_date}' AS as_of, * FROM ({_features_as_of_sql(snapshot_date)})"
    for snapshot_date in (
        "2024-01-01",
        "2024-02-01",
        "2024-03-01",
        "2024-04-01",
        "2024-05-01",
    )
)

INCREMENTAL_FEATURE_REFRESH_SQL = f"""
SELECT *,
       CASE WHEN customer_key NOT IN (SELECT customer_key FROM ({_features_as_of_sql("2024-04-15")}))
            THEN 'inserted'
            WHEN customer_key IN (
                SELECT customer_key FROM visits WHERE loaded_at >= TIMESTAMP '2024-04-15'
                UNION SELECT customer_key FROM purchases WHERE loaded_at >= TIMESTAMP '2024-04-15'
            ) THEN 'updated'
            ELSE 'kept' END AS refresh_action
FROM ({CUSTOMER_FEATURES_SQL})
"""
