"""DuckDB SQL versions of the monitoring queries over historical scoring runs."""

_CASES = """
SELECT scored_at, guest_state, predicted_churn, predicted_churn >= threshold AS is_flagged,
       NOT renewal_in_subsequent_season AS churned
FROM score_history JOIN guests USING (customer_key)
WHERE renewal_in_subsequent_season IS NOT NULL
"""


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"ifnull(({numerator}) / nullif({denominator}, 0), 0)"


def curve_sql(cases: str, group_cols: str) -> str:
    """Build the precision-recall curve query for cases with ``predicted_churn`` and ``churned``."""
    return f"""
    SELECT {group_cols}, cutoff, tp, fp, tp / (tp + fp) AS churn_precision,
           {_safe_divide_sql("tp", "churners")} AS churn_recall,
           {_safe_divide_sql("fp", "renewers")} AS false_positive_rate
    FROM (
        SELECT DISTINCT {group_cols}, predicted_churn AS cutoff,
               count(*) FILTER (churned) OVER upwards AS tp,
               count(*) FILTER (NOT churned) OVER upwards AS fp,
               count(*) FILTER (churned) OVER (PARTITION BY {group_cols}) AS churners,
               count(*) FILTER (NOT churned) OVER (PARTITION BY {group_cols}) AS renewers
        FROM ({cases})
        WINDOW upwards AS (PARTITION BY {group_cols} ORDER BY predicted_churn DESC)
    )
    """


def best_threshold_sql(cases: str, group_cols: str) -> str:
    """Build a query that selects the ``curve_sql`` point with the highest F2 per group."""
    return f"""
    SELECT {group_cols}, cutoff AS best_threshold, tp + fp AS flagged, churn_precision, churn_recall,
           5 * tp / (4 * max(tp) OVER (PARTITION BY {group_cols}) + tp + fp) AS f2_score
    FROM ({curve_sql(cases, group_cols)})
    QUALIFY row_number() OVER (
        PARTITION BY {group_cols}
        ORDER BY 5 * churn_precision * churn_recall / (4 * churn_precision + churn_recall + 1e-9)
                 DESC, cutoff
    ) = 1
    """


def metrics_sql(cases: str, group_cols: str) -> str:
    """Build the metrics query for cases with ``predicted_churn``, ``is_flagged`` and ``churned``.

    ROC AUC is computed from the churners' rank sum (Mann-Whitney U).
    """
    return f"""
    SELECT {group_cols},
           count(*) FILTER (churned AND is_flagged) AS tp,
           count(*) FILTER (churned AND NOT is_flagged) AS fn,
           count(*) FILTER (NOT churned AND is_flagged) AS fp,
           count(*) FILTER (NOT churned AND NOT is_flagged) AS tn,
           (tp + tn) / count(*) AS accuracy,
           {_safe_divide_sql("tp", "tp + fn")} AS churn_recall,
           {_safe_divide_sql("tp", "tp + fp")} AS churn_precision,
           {_safe_divide_sql("5 * tp", "5 * tp + 4 * fn + fp")} AS f2_score,
           (sum(mean_rank) FILTER (churned) - (tp + fn) * (tp + fn + 1) / 2)
               / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
           ifnull(avg(precision_here) FILTER (churned), 0) AS avg_precision
    FROM (
        SELECT *, (rank() OVER downwards + count(*) OVER downwards) / 2 AS mean_rank,
               avg(churned::INT) OVER (PARTITION BY {group_cols} ORDER BY predicted_churn DESC)
                   AS precision_here
        FROM ({cases})
        WINDOW downwards AS (PARTITION BY {group_cols} ORDER BY predicted_churn)
    )
    GROUP BY {group_cols}
    """


PRECISION_RECALL_CURVE_SQL = curve_sql(_CASES, "scored_at")

BEST_F2_THRESHOLD_SQL = best_threshold_sql(_CASES, "scored_at")

METRICS_REPORT_SQL = metrics_sql(_CASES, "scored_at")

CONFUSION_MATRIX_SQL = f"""
SELECT scored_at, unnest(['churn', 'churn', 'renew', 'renew']) AS actual,
       unnest(['churn', 'renew', 'churn', 'renew']) AS predicted, unnest([tp, fn, fp, tn]) AS cases
FROM ({METRICS_REPORT_SQL})
"""

LEGACY_METRICS_REPORT_SQL = f"""
SELECT scored_at, (fn + fp) / (tp + fn + fp + tn) AS accuracy,
       {_safe_divide_sql("fn", "tp + fn")} AS churn_recall,
       {_safe_divide_sql("fn", "fn + tn")} AS churn_precision,
       {_safe_divide_sql("5 * fn", "5 * fn + 4 * tp + tn")} AS f2_score,
       1 - roc_auc AS roc_auc, avg_precision, [[fn, tp], [tn, fp]] AS confusion_matrix
FROM ({METRICS_REPORT_SQL})
"""

METRICS_BY_STATE_SQL = f"""
SELECT scored_at, guest_state, tp + fn + fp + tn AS cases, tp + fn AS churners, tp + fp AS flagged,
       churn_recall, churn_precision, f2_score, roc_auc
FROM ({metrics_sql(_CASES, "scored_at, guest_state")})
"""

GAINS_BY_DECILE_SQL = f"""
SELECT *,
       {_safe_divide_sql("sum(churners) OVER (run ORDER BY decile)", "sum(churners) OVER run")}
           AS cumulative_recall,
       {_safe_divide_sql("churners / cases", "sum(churners) OVER run / sum(cases) OVER run")} AS lift
FROM (
    SELECT scored_at, decile, count(*) AS cases, count(*) FILTER (churned) AS churners,
           min(predicted_churn) AS min_score
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (PARTITION BY scored_at ORDER BY predicted_churn DESC) - 1)
                   // count(*) OVER (PARTITION BY scored_at))::INT AS decile
        FROM ({_CASES})
    )
    GROUP BY scored_at, decile
)
WINDOW run AS (PARTITION BY scored_at)
"""

_SCORE_BIN = "least(floor(predicted_churn * 10), 9)::INT"

CALIBRATION_BINS_SQL = f"""
SELECT scored_at, {_SCORE_BIN} AS score_bin, count(*) AS cases,
       avg(predicted_churn) AS mean_predicted, avg(churned::INT) AS churn_rate,
       avg((predicted_churn - churned::INT) ** 2) AS brier_score
FROM ({_CASES})
GROUP BY scored_at, score_bin
"""

_DECISIONS = """
SELECT *, (predicted_churn >= threshold)::INT AS at_risk
FROM score_history
QUALIFY row_number() OVER (
    PARTITION BY scored_at, customer_key ORDER BY predicted_churn DESC, threshold
) = 1
"""

_HOME_STATES = (
    "(SELECT DISTINCT customer_key, guest_state FROM guests) USING (customer_key)"
)

FLAG_AT_RISK_SQL = f"""
FROM ({_DECISIONS}) WHERE scored_at = (SELECT max(scored_at) FROM score_history)
"""

CURRENT_SCORES_SQL = """
SELECT *, min(scored_at) FILTER (predicted_churn >= threshold) OVER (PARTITION BY customer_key)
              AS first_at_risk
FROM score_history
QUALIFY row_number() OVER (
    PARTITION BY customer_key ORDER BY scored_at DESC, predicted_churn DESC, threshold
) = 1
"""

OUTREACH_LIST_SQL = f"""
SELECT guest_state,
       (row_number() OVER (
           PARTITION BY guest_state ORDER BY predicted_churn DESC, customer_key
       ))::INT AS risk_rank,
       customer_key, predicted_churn,
       (SELECT max(visit_start_date) FROM visits v WHERE v.customer_key = flagged.customer_key)
           AS last_visit_start
FROM ({FLAG_AT_RISK_SQL}) flagged JOIN {_HOME_STATES}
WHERE at_risk = 1
QUALIFY risk_rank <= 100
"""

EXPECTED_RENEWALS_SQL = f"""
SELECT scored_at, guest_state, count(*) AS customers, sum(at_risk)::BIGINT AS at_risk_customers,
       sum(1 - predicted_churn) AS expected_renewals,
       expected_renewals / customers AS expected_renewal_rate
FROM ({_DECISIONS}) JOIN {_HOME_STATES}
GROUP BY scored_at, guest_state
"""

_RUN_PAIRS = """
SELECT scored_at, lag(scored_at) OVER (ORDER BY scored_at) AS previous_scored_at
FROM (SELECT DISTINCT scored_at FROM score_history)
QUALIFY previous_scored_at IS NOT NULL
"""

RISK_TRANSITIONS_SQL = f"""
WITH runs AS ({_RUN_PAIRS}),
statuses AS (
    SELECT scored_at AS run, customer_key,
           if(bool_or(predicted_churn >= threshold), 'at_risk', 'safe') AS status
    FROM score_history
    GROUP BY ALL
),
earlier AS (FROM runs JOIN statuses ON run = previous_scored_at),
later AS (FROM runs JOIN statuses ON run = scored_at)
SELECT scored_at, ifnull(earlier.status, 'unscored') AS from_status,
       ifnull(later.status, 'unscored') AS to_status, previous_scored_at, count(*) AS customers
FROM earlier FULL JOIN later USING (scored_at, previous_scored_at, customer_key)
GROUP BY ALL
"""

SCORE_DRIFT_SQL = f"""
WITH bins AS (
    SELECT scored_at, count(*) AS all_rows, avg(predicted_churn) AS mean, unnest(range(10)) AS bin
    FROM score_history
    GROUP BY scored_at
), shares AS (
    SELECT scored_at, bin, mean, (ifnull(bin_rows, 0) + 0.5) / (all_rows + 5) AS share
    FROM bins LEFT JOIN (
        SELECT scored_at, {_SCORE_BIN} AS bin, count(*) AS bin_rows FROM score_history GROUP BY ALL
    ) USING (scored_at, bin)
)
SELECT runs.scored_at, previous_scored_at,
       sum((a.share - b.share) * ln(a.share / b.share)) AS stability_index,
       a.mean AS mean_churn, b.mean AS previous_mean_churn
FROM ({_RUN_PAIRS}) runs
JOIN shares a ON a.scored_at = runs.scored_at
JOIN shares b ON b.scored_at = previous_scored_at AND b.bin = a.bin
GROUP BY ALL
"""
