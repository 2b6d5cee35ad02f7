"""At-risk decisions, renewal forecasts and run-to-run comparisons from stored scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.operators.calibration import SCORE_BINS, score_bin
from seasonkeep.operators.metrics import IS_FLAGGED, RUN_KEYS
from seasonkeep.operators.ordered import top_n_per_group, with_lag
from seasonkeep.operators.skew import broadcast_if_small, filter_by_keys
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.sources.scratch import materialize

OUTREACH_PER_STATE = 100


def flag_at_risk(scores: DataFrame) -> DataFrame:
    """Add ``at_risk``: 1 where the score is at or above its threshold, else 0."""
    return scores.selectExpr("*", f"int({IS_FLAGGED}) AS at_risk")


def latest_score_expr() -> Column:
    """Build a latest-score aggregate that breaks ties by highest score, then lowest threshold."""
    return expr("""max_by(struct(scored_at, predicted_churn, threshold),
                  struct(scored_at, predicted_churn, -threshold)) AS score""")


def get_decisions_per_run(scores: DataFrame) -> DataFrame:
    """Return one at-risk decision per customer and scoring run."""
    deduplicated_scores = scores.groupBy(CUSTOMER_KEY, *RUN_KEYS).agg(
        latest_score_expr()
    )
    return flag_at_risk(deduplicated_scores.select(CUSTOMER_KEY, "score.*"))


def get_latest_run_decisions(scores: DataFrame) -> DataFrame:
    """Return one at-risk decision per customer in the latest scoring run."""
    latest_scored_at = scores.agg(F.max("scored_at")).scalar()
    return get_decisions_per_run(scores.filter(col("scored_at") == latest_scored_at))


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return each customer's latest score and first at-risk timestamp. Supports streaming input."""
    first_at_risk = named_expressions(
        first_at_risk=f"min(if({IS_FLAGGED}, scored_at, NULL))"
    )
    latest_scores = scores.groupBy(CUSTOMER_KEY).agg(
        latest_score_expr(), *first_at_risk
    )
    return latest_scores.select(CUSTOMER_KEY, "score.*", "first_at_risk")


def outreach_list(
    scores: DataFrame,
    guests: DataFrame,
    visits: DataFrame,
    limit_per_state: int = OUTREACH_PER_STATE,
) -> DataFrame:
    """List the top-scoring at-risk customers per home state, with their last visit's start date."""
    at_risk_customers = get_latest_run_decisions(scores).filter("at_risk = 1")
    candidates = _with_home_states(at_risk_customers, guests).selectExpr(
        "guest_state", CUSTOMER_KEY, "predicted_churn", "-predicted_churn AS safety"
    )
    top_candidates = materialize(
        top_n_per_group(
            candidates, ["guest_state"], ["safety", CUSTOMER_KEY], limit_per_state
        )
    )
    last_visits = (
        filter_by_keys(visits, top_candidates.select(CUSTOMER_KEY))
        .groupBy(CUSTOMER_KEY)
        .agg(*named_expressions(last_visit_start="max(visit_start_date)"))
    )
    return top_candidates.join(last_visits, CUSTOMER_KEY, "left").selectExpr(
        "guest_state",
        "int(rank) AS risk_rank",
        CUSTOMER_KEY,
        "predicted_churn",
        "last_visit_start",
    )


def forecast_renewals(scores: DataFrame, guests: DataFrame) -> DataFrame:
    """Compute expected renewals per scoring run and home state."""
    return (
        _with_home_states(get_decisions_per_run(scores), guests)
        .groupBy(*RUN_KEYS, "guest_state")
        .agg(
            *named_expressions(
                customers="count(*)",
                at_risk_customers="sum(at_risk)",
                expected_renewals="sum(1 - predicted_churn)",
                expected_renewal_rate="avg(1 - predicted_churn)",
            )
        )
    )


def _with_home_states(customers: DataFrame, guests: DataFrame) -> DataFrame:
    return customers.join(
        guests.select(CUSTOMER_KEY, "guest_state").distinct(), CUSTOMER_KEY
    )


def count_risk_transitions(scores: DataFrame) -> DataFrame:
    """Count customer transitions between at-risk, safe and unscored across consecutive runs.

    Each score is joined to up to two run pairs, as the current run and as the previous run, so a
    single aggregation replaces a self-join.
    """
    run_pairs = with_lag(
        scores.select(*RUN_KEYS).distinct(), [], RUN_KEYS, RUN_KEYS
    ).dropna()
    run_pair_lookup = run_pairs.selectExpr(
        "*", "explode(array(scored_at, previous_scored_at)) AS run"
    )

    def risk_status_sql(run_col: str) -> str:
        is_at_risk = f"bool_or({IS_FLAGGED}) FILTER (WHERE run = {run_col})"
        return f"CASE {is_at_risk} WHEN true THEN 'at_risk' WHEN false THEN 'safe' ELSE 'unscored' END"

    return (
        scores.withColumnRenamed("scored_at", "run")
        .join(broadcast_if_small(run_pair_lookup), "run")
        .groupBy("scored_at", "previous_scored_at", CUSTOMER_KEY)
        .agg(
            *named_expressions(
                from_status=risk_status_sql("previous_scored_at"),
                to_status=risk_status_sql("scored_at"),
            )
        )
        .groupBy("scored_at", "from_status", "to_status", "previous_scored_at")
        .agg(*named_expressions(customers="count(*)"))
    )


def compute_score_drift(scores: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each run's scores against the previous run.

    Additive smoothing of 0.5 per bin keeps the index finite when a bin is empty.
    """
    bin_proportions_sql = ", ".join(
        f"(count_if(score_bin = {index}) + 0.5D) / (count(*) + {SCORE_BINS / 2}D)"
        for index in range(SCORE_BINS)
    )
    run_distributions = (
        scores.select("*", score_bin())
        .groupBy(*RUN_KEYS)
        .agg(
            *named_expressions(
                shares=f"array({bin_proportions_sql})",
                mean_churn="avg(predicted_churn)",
            )
        )
    )
    return (
        with_lag(run_distributions, [], RUN_KEYS, ["scored_at", "shares", "mean_churn"])
        .filter("previous_scored_at IS NOT NULL")
        .selectExpr(
            "scored_at",
            "previous_scored_at",
            """aggregate(zip_with(shares, previous_shares, (a, b) -> (a - b) * ln(a / b)),
                         0D, (total, term) -> total + term) AS stability_index""",
            "mean_churn",
            "previous_mean_churn",
        )
    )
