"""DuckDB SQL versions of the renewal and resort usage queries."""

from seasonkeep.plans.features_sql import CUSTOMER_FEATURES_SQL

_KNOWN_VISITS = """
SELECT DISTINCT * EXCLUDE (loaded_at)
FROM visits
SEMI JOIN guests USING (customer_key)
SEMI JOIN resorts USING (resort_key)
"""

RENEWAL_BY_SEGMENT_SQL = f"""
SELECT grouping(guest_state, age_decade, is_single_trip_customer)::INT AS subtotal_code,
       guest_state, age_decade, is_single_trip_customer, count(*) AS row_count,
       count(renewal_in_subsequent_season) AS labelled,
       count(*) FILTER (renewal_in_subsequent_season) AS renewed,
       avg(renewal_in_subsequent_season::INT) AS renewal_rate
FROM (SELECT *, (10 * floor(age / 10))::INT AS age_decade FROM ({CUSTOMER_FEATURES_SQL}))
GROUP BY CUBE (guest_state, age_decade, is_single_trip_customer)
HAVING count(*) > 0
"""

RENEWAL_BY_HOME_RESORT_SQL = f"""
WITH homes AS (
    SELECT customer_key, resort_key
    FROM ({_KNOWN_VISITS})
    GROUP BY customer_key, resort_key
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY count(*) DESC, resort_key) = 1
)
SELECT resort_key, count(DISTINCT customer_key) AS customers,
       count(DISTINCT customer_key) FILTER (renewal_in_subsequent_season IS NOT NULL) AS labelled,
       count(DISTINCT customer_key) FILTER (renewal_in_subsequent_season) AS renewed,
       renewed / nullif(labelled, 0) AS renewal_rate
FROM homes JOIN guests USING (customer_key)
GROUP BY resort_key
"""

RESORT_DAILY_GUESTS_SQL = """
WITH season AS (
    SELECT unnest(generate_series(DATE '2023-11-17', DATE '2024-04-21', INTERVAL 1 DAY))::DATE
        AS season_day
)
SELECT resort_key, season_day, count(DISTINCT customer_key) AS customers_present,
       count(DISTINCT customer_key) FILTER (visit_start_date::DATE = season_day)
           AS customers_arriving
FROM visits
SEMI JOIN resorts USING (resort_key)
JOIN season ON season_day BETWEEN visit_start_date::DATE AND visit_end_date::DATE
WHERE customer_key IS NOT NULL
GROUP BY resort_key, season_day
"""


def _has_purchase_sql(product: str) -> str:
    return f"""EXISTS (
        FROM purchases p
        WHERE p.customer_key = v.customer_key AND p.visit_key = v.visit_key
          AND purchase_product ILIKE '{product}'
    )"""


RESORT_TRIP_MIX_SQL = f"""
SELECT resort_key, date_trunc('month', visit_start_date)::DATE AS start_month,
       count(*) AS visit_count,
       count(*) FILTER (isodow(visit_start_date) >= 6) AS weekend_visits,
       count(*) FILTER (is_away) AS out_of_state_visits,
       count(*) FILTER (has_rental) AS rental_visits,
       count(*) FILTER (has_lesson) AS lesson_visits
FROM (
    SELECT *, {_has_purchase_sql("rental")} AS has_rental, {_has_purchase_sql("lesson")} AS has_lesson
    FROM (
        SELECT known.*, bool_or(guest_state <> resort_state) AS is_away
        FROM ({_KNOWN_VISITS}) known
        JOIN guests USING (customer_key)
        JOIN resorts USING (resort_key)
        GROUP BY ALL
    ) v
)
GROUP BY resort_key, start_month
"""

EXACT_RESORT_REACH_SQL = """
SELECT resort_key, date_trunc('month', visit_start_date)::DATE AS start_month,
       count(*) AS visit_rows, count(DISTINCT customer_key) AS customers
FROM visits
SEMI JOIN resorts USING (resort_key)
WHERE customer_key IS NOT NULL AND visit_start_date IS NOT NULL
GROUP BY CUBE (resort_key, start_month)
HAVING count(*) > 0
"""

APPROX_POOLED_ACCOUNTS_SQL = """
SELECT customer_key, count(*) AS purchase_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM purchases
WHERE customer_key IS NOT NULL
GROUP BY customer_key
QUALIFY 100 * purchase_rows >= total_rows
"""
