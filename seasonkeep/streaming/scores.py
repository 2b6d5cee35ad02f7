"""Streaming jobs that keep customer scores up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkeep.jobs.apply import score_with_model
from seasonkeep.operators.features import assemble_features, customer_purchases
from seasonkeep.operators.risk import get_latest_scores, flag_at_risk
from seasonkeep.operators.skew import Slices, filter_by_keys
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.sources.registry import get_latest_model
from seasonkeep.sources.scratch import materialize
from seasonkeep.sources.warehouse import Warehouse
from seasonkeep.streaming.landing import LandingZone, for_each_batch, upsert_stream
from seasonkeep.streaming.trip_history import VISIT_COLUMNS, TripHistory

_PREDICTION_SCHEMA = (
    "customer_key bigint, predicted_churn double, at_risk int, model_id string"
)


def stream_current_scores(warehouse: Warehouse, scores: LandingZone) -> DataFrame:
    """Upsert each customer's latest score into ``current_scores``, regardless of arrival order."""
    latest_scores = get_latest_scores(scores.stream(warehouse.spark, "score_history"))
    return upsert_stream(warehouse, "current_scores", latest_scores, CUSTOMER_KEY)


def stream_rescore_customers(
    warehouse: Warehouse,
    visits: LandingZone,
    purchases: LandingZone,
    guests: DataFrame,
    resorts: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Rescore customers with new visits or purchases and upsert them into ``live_predictions``.

    Trips are stored as weekly summaries and purchases as running totals, so late visits are ordered
    correctly and a purchase that arrives before the customer's first visit is still counted.
    """
    model = get_latest_model(registry)
    visit_stream = visits.stream(warehouse.spark, "visits").select(*VISIT_COLUMNS)
    purchase_stream = purchases.stream(warehouse.spark, "purchases").select(
        CUSTOMER_KEY, "purchase_product"
    )
    events = visit_stream.unionByName(purchase_stream, allowMissingColumns=True)
    history = TripHistory(warehouse, "live_predictions", guests, resorts)
    guest_slices = Slices.measure(guests, [CUSTOMER_KEY])
    # There is one prediction per guest row, so both tables have the same hot keys.
    predictions = warehouse.keyed_table(
        "live_predictions",
        CUSTOMER_KEY,
        _PREDICTION_SCHEMA,
        hot_keys=guest_slices.any_hot,
    )

    def rescore_batch(batch_df: DataFrame, tag: str) -> None:
        # Visits have no product and add zero to the counts, so every affected customer gets a row.
        batch_counts = materialize(
            customer_purchases(batch_df.dropna(subset=[CUSTOMER_KEY]))
        )
        affected_keys = batch_counts.select(CUSTOMER_KEY)
        num_customers = batch_counts.count()
        history.add(batch_df.filter("resort_key IS NOT NULL"), tag)
        # Materialize because these rows are counted and sampled for hot keys before the join.
        affected_guests = materialize(
            filter_by_keys(guests, affected_keys, guest_slices, num_customers)
        )
        # A batch can affect every customer, so neither side of these joins is safe to broadcast.
        features = assemble_features(
            affected_guests.hint("merge"),
            history.features_of(affected_keys, num_customers),
            _update_purchase_totals(warehouse, batch_counts, num_customers, tag).hint(
                "merge"
            ),
        )
        scored = flag_at_risk(score_with_model(features, model))
        predictions.upsert(
            scored.select(CUSTOMER_KEY, "predicted_churn", "at_risk", "model_id"), tag
        )

    for_each_batch(warehouse, "live_predictions", events, rescore_batch)
    return predictions.read()


def _update_purchase_totals(
    warehouse: Warehouse, batch_counts: DataFrame, num_customers: int, tag: str
) -> DataFrame:
    """Idempotently add ``batch_counts`` to the stored totals and return the updated rows."""
    totals = warehouse.keyed_table(
        "live_predictions_purchases", CUSTOMER_KEY, batch_counts.schema, hot_keys=False
    )
    sum_exprs = [F.sum(name).alias(name) for name in batch_counts.columns[1:]]
    previous_totals = filter_by_keys(
        totals.read(),
        batch_counts.select(CUSTOMER_KEY),
        Slices([CUSTOMER_KEY]),
        num_customers,
    )
    totals.upsert(
        previous_totals.unionByName(batch_counts).groupBy(CUSTOMER_KEY).agg(*sum_exprs),
        tag,
    )
    return totals.written(tag)
