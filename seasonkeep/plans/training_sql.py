"""DuckDB SQL versions of the training data preprocessing queries."""

from seasonkeep.plans.features_sql import CUSTOMER_FEATURES_SQL
from seasonkeep.plans.quality_sql import FEATURE_VALUES_CTES, NUMERIC_FEATURES

CLASS_WEIGHTS_SQL = f"""
SELECT customer_key, label,
       if(label = 1, 1, sum(label) OVER () / sum(1 - label) OVER ()) AS weight
FROM (SELECT *, renewal_in_subsequent_season::INT AS label FROM ({CUSTOMER_FEATURES_SQL}))
WHERE label IS NOT NULL
"""

FITTED_PREPROCESSING_SQL = f"""
WITH {FEATURE_VALUES_CTES},
states AS (
    SELECT guest_state, count(*) AS state_rows
    FROM features
    WHERE renewal_in_subsequent_season IS NOT NULL
    GROUP BY guest_state
)
SELECT feature, 'numeric' AS feature_role, count(row_id) - count(x) AS null_rows,
       ifnull(median(x), 0) AS fill_number, NULL::VARCHAR AS fill_text,
       NULL::VARCHAR[] AS categories
FROM numeric_names LEFT JOIN (FROM numeric_values WHERE renewed IS NOT NULL) USING (feature)
GROUP BY feature
UNION ALL
SELECT 'guest_state', 'categorical',
       ifnull((SELECT state_rows FROM states WHERE guest_state IS NULL), 0), NULL,
       first(guest_state ORDER BY state_rows DESC, guest_state),
       ifnull(list(guest_state ORDER BY guest_state), [])
FROM states
WHERE guest_state IS NOT NULL
"""

_IMPUTED_NUMERIC_COLUMNS = ", ".join(
    f"ifnull({name}, (SELECT fill_number FROM learned WHERE feature = '{name}'))"
    for name in NUMERIC_FEATURES
)

MODEL_INPUT_MATRIX_SQL = f"""
WITH learned AS MATERIALIZED ({FITTED_PREPROCESSING_SQL})
SELECT customer_key, renewal_in_subsequent_season::INT AS label,
       [{_IMPUTED_NUMERIC_COLUMNS}]
           || [(state = ifnull(guest_state, fill_text))::DOUBLE FOR state IN categories] AS inputs
FROM ({CUSTOMER_FEATURES_SQL}) JOIN learned ON feature = 'guest_state'
"""
