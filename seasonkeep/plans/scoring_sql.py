"""DuckDB SQL versions of the registered model queries, using a recursive CTE for tree traversal."""

from seasonkeep.plans.features_sql import CUSTOMER_FEATURES_SQL
from seasonkeep.plans.monitoring_sql import best_threshold_sql, metrics_sql
from seasonkeep.plans.quality_sql import NUMERIC_FEATURES

_LIVE_MODEL = "FROM model_registry ORDER BY trained_at DESC, model_id DESC LIMIT 1"


def _scoring_ctes(registry_sql: str) -> str:
    """Build the scoring CTEs: ``leaves`` per row, model and tree, summed to produce ``scores``."""
    return f"""
    RECURSIVE features AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, customer_key, guest_state,
               NOT renewal_in_subsequent_season AS churned,
               [{", ".join(NUMERIC_FEATURES)}]::DOUBLE[] AS numbers
        FROM ({CUSTOMER_FEATURES_SQL})
    ), models AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY trained_at DESC, model_id DESC) AS model, model_id,
               trained_at, threshold, decode(model_blob)::JSON AS blob,
               (blob ->> 'base')::DOUBLE AS base, blob -> 'fill' AS fill
        FROM ({registry_sql})
    ), trees AS (
        SELECT model, fill, unnest(forest) AS tree, generate_subscripts(forest, 1) AS tree_no
        FROM (SELECT model, fill, (blob -> 'trees')::JSON[][] AS forest FROM models)
    ), nodes AS MATERIALIZED (
        SELECT model, tree_no, position, (node ->> 'leaf')::DOUBLE AS leaf,
               list_position({list(NUMERIC_FEATURES)}, node ->> 'feature') AS slot,
               fill ->> (node ->> 'feature') AS fill_text,
               try_cast(fill_text AS DOUBLE) AS fill_number,
               (node ->> 'cut')::DOUBLE AS cut, node ->> 'equals' AS state,
               (node ->> 'left')::INT AS on_true, (node ->> 'right')::INT AS on_false
        FROM (SELECT model, fill, tree_no, unnest(tree) AS node,
                     generate_subscripts(tree, 1) - 1 AS position
              FROM trees)
    ), walk AS (
        SELECT row_id, model, tree_no, 0 AS position FROM features JOIN nodes ON position = 0
        UNION ALL
        SELECT row_id, model, tree_no,
               if(ifnull(numbers[slot], fill_number) <= cut
                  OR ifnull(guest_state, fill_text) = state, on_true, on_false)
        FROM walk JOIN nodes USING (model, tree_no, position) JOIN features USING (row_id)
        WHERE leaf IS NULL
    ), leaves AS (
        SELECT row_id, model, tree_no, leaf
        FROM walk JOIN nodes USING (model, tree_no, position)
        WHERE leaf IS NOT NULL
    ), scores AS MATERIALIZED (
        SELECT row_id, customer_key, churned, model, model_id, trained_at, threshold,
               1 - 1 / (1 + exp(-base - total)) AS predicted_churn,
               predicted_churn >= threshold AS is_flagged
        FROM (SELECT row_id, model, sum(leaf) AS total FROM leaves GROUP BY row_id, model)
        JOIN (SELECT * EXCLUDE (blob, fill) FROM models) USING (model)
        JOIN features USING (row_id)
    )
    """


_CASES = "FROM scores WHERE churned IS NOT NULL"

LIVE_SCORES_SQL = f"""
WITH {_scoring_ctes(_LIVE_MODEL)}
SELECT customer_key, predicted_churn, is_flagged::INT AS at_risk, model_id FROM scores
"""

EVALUATE_LATEST_MODEL_SQL = f"""
WITH {_scoring_ctes(_LIVE_MODEL)}
SELECT model_id, threshold, ifnull(tp, 0) AS tp, ifnull(fn, 0) AS fn, ifnull(fp, 0) AS fp,
       ifnull(tn, 0) AS tn, ifnull(churn_precision, 0) AS churn_precision,
       ifnull(churn_recall, 0) AS churn_recall, ifnull(f2_score, 0) AS f2_score, roc_auc,
       ifnull(avg_precision, 0) AS avg_precision
FROM models LEFT JOIN ({metrics_sql(_CASES, "model")}) USING (model)
"""

COMPARE_REGISTERED_MODELS_SQL = f"""
WITH {_scoring_ctes("FROM model_registry")}
SELECT model_id, trained_at, ifnull(tp + fp, 0) AS flagged,
       ifnull(churn_recall, 0) AS churn_recall, ifnull(churn_precision, 0) AS churn_precision,
       ifnull(f2_score, 0) AS f2_score, roc_auc,
       (SELECT count(*)
        FROM ({_CASES}) own JOIN scores live USING (row_id)
        WHERE own.model = models.model AND live.model = 1 AND own.is_flagged <> live.is_flagged)
           AS disagreements
FROM models LEFT JOIN ({metrics_sql(_CASES, "model")}) USING (model)
"""

REGISTER_RETUNED_MODEL_SQL = f"""
WITH {_scoring_ctes(_LIVE_MODEL)}
SELECT model_id, trained_at, model_name, threshold, f2_score, false AS is_new FROM model_registry
UNION ALL
SELECT model_name || '_20250106_090000' AS new_id, TIMESTAMP '2025-01-06 09:00:00', model_name,
       best_threshold, best.f2_score, true
FROM ({_LIVE_MODEL}) JOIN ({best_threshold_sql(_CASES, "model_id")}) best USING (model_id)
WHERE new_id NOT IN (SELECT model_id FROM model_registry)
"""

LOSS_BY_TREE_COUNT_SQL = f"""
WITH {_scoring_ctes(_LIVE_MODEL)}, staged AS (
    SELECT tree_no, churned, threshold,
           1 / (1 + exp(-base - sum(leaf) OVER (PARTITION BY row_id ORDER BY tree_no))) AS renewal
    FROM leaves
    JOIN (SELECT model, base, threshold FROM models) USING (model)
    JOIN features USING (row_id)
    WHERE churned IS NOT NULL
)
SELECT tree_no::INT AS tree_count, avg(-ln(if(churned, 1 - renewal, renewal))) AS log_loss,
       5 * count(*) FILTER (churned AND 1 - renewal >= threshold)
           / greatest(4 * count(*) FILTER (churned) + count(*) FILTER (1 - renewal >= threshold), 1)
           AS f2_score
FROM (SELECT tree_no FROM trees) LEFT JOIN staged USING (tree_no)
GROUP BY tree_no
"""


def _json_field_sql(column: str, path: str, kind: str) -> str:
    return f"try_cast(try_cast({column} AS JSON) ->> '$.{path}' AS {kind})"


REGISTRY_HISTORY_SQL = f"""
SELECT model_id, trained_at, (row_number() OVER by_age)::INT AS run_no,
       run_no = count(*) OVER () AS is_latest,
       f2_score, f2_score - lag(f2_score) OVER by_age AS f2_change,
       {_json_field_sql("metrics", "churn_recall", "DOUBLE")} AS churn_recall,
       {_json_field_sql("metrics", "roc_auc", "DOUBLE")} AS roc_auc,
       {_json_field_sql("metrics", "avg_precision", "DOUBLE")} AS avg_precision,
       {_json_field_sql("metrics", "confusion_matrix[0][1]", "BIGINT")} AS missed_churners,
       {_json_field_sql("hyperparameters", "n_estimators", "INT")} AS n_estimators,
       {_json_field_sql("hyperparameters", "learning_rate", "DOUBLE")} AS learning_rate,
       {_json_field_sql("hyperparameters", "max_depth", "INT")} AS max_depth,
       {_json_field_sql("hyperparameters", "colsample_bytree", "DOUBLE")} AS colsample_bytree
FROM model_registry
WINDOW by_age AS (ORDER BY trained_at, model_id)
"""
