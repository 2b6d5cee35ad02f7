"""Streaming jobs over visits: distinct trips, trip features and key integrity checks."""

from pyspark.sql import DataFrame

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.operators import trips
from seasonkeep.operators.skew import Slices, broadcast_if_small
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.session import cached
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.scratch import materialize
from seasonkeep.sources.warehouse import Warehouse
from seasonkeep.streaming.landing import (
    LandingZone,
    append_stream,
    deduplicate_stream,
    for_each_batch,
    get_last_batch_start_ms,
)
from seasonkeep.streaming.trip_history import VISIT_COLUMNS, TripHistory

_LOAD_REPORT_SCHEMA = """
    loaded_at timestamp_ntz, row_count bigint, null_keys bigint, new_keys bigint,
    surplus_rows bigint, unknown_guest_rows bigint, unknown_resort_rows bigint
"""


def stream_distinct_trips(
    warehouse: Warehouse, visits: LandingZone, guests: DataFrame, resorts: DataFrame
) -> DataFrame:
    """Deduplicate trips and append them to ``distinct_trips``.

    There is no watermark, because a row can be redelivered after any delay. Hot customer keys are
    detected only from the files that have landed since the last run.
    """
    spark = warehouse.spark
    new_visits = visits.landed_since(
        spark, "visits", get_last_batch_start_ms(warehouse, "distinct_trips")
    )
    slices = Slices.measure(new_visits, [CUSTOMER_KEY])
    flagged_visits = trips.flag_out_of_state_visits(
        guests, visits.stream(spark, "visits"), resorts, slices
    )
    new_trips = deduplicate_stream(flagged_visits.select(*trips.TRIP_KEY))
    return append_stream(
        warehouse, "distinct_trips", trips.with_trip_measures(new_trips)
    )


def stream_customer_trips(
    warehouse: Warehouse, visits: LandingZone, guests: DataFrame, resorts: DataFrame
) -> DataFrame:
    """Incrementally upsert each customer's 13 trip features into ``customer_trips``."""
    visit_stream = visits.stream(warehouse.spark, "visits").select(*VISIT_COLUMNS)
    history = TripHistory(warehouse, "customer_trips", guests, resorts)
    table = warehouse.keyed_table("customer_trips", CUSTOMER_KEY, hot_keys=False)

    def upsert_features(batch_df: DataFrame, tag: str) -> None:
        affected_keys = materialize(
            history.add(batch_df, tag).select(CUSTOMER_KEY).distinct()
        )
        table.upsert(history.features_of(affected_keys), tag)

    for_each_batch(warehouse, "customer_trips", visit_stream, upsert_features)
    if not table.exists():  # No data has landed yet.
        empty_visits = create_dataframe(warehouse.spark, [], visit_stream.schema)
        return trips.build_customer_trip_features(guests, empty_visits, resorts)
    return table.read()


def stream_load_checks(
    warehouse: Warehouse, visits: LandingZone, guests: DataFrame, resorts: DataFrame
) -> DataFrame:
    """Maintain one row of key checks per nightly load in ``load_checks``. Loads must arrive in order.

    The state store tracks the visit keys seen so far. In addition to its visits, each micro-batch
    contains one ``is_new`` row for every key not seen in an earlier batch.
    """
    visit_stream = visits.stream(warehouse.spark, "visits").drop(
        "visit_start_date", "visit_end_date"
    )
    new_keys = deduplicate_stream(visit_stream.select("visit_key").dropna()).selectExpr(
        "*", "true AS is_new"
    )
    report = warehouse.table("load_checks", _LOAD_REPORT_SCHEMA)

    def update_report(batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            # State is committed only if the batch is consumed, so force an action even on a replay.
            batch_df.count()
            check_counts = _compute_row_checks(
                batch_df.filter("is_new IS NULL"), guests, resorts
            )
            counts = (
                report.read()
                .unionByName(check_counts, allowMissingColumns=True)
                .unionByName(
                    _get_first_load_per_key(batch_df), allowMissingColumns=True
                )
            )
            report.replace(_aggregate_by_load(counts), tag)

    combined_stream = visit_stream.unionByName(new_keys, allowMissingColumns=True)
    for_each_batch(warehouse, "load_checks", combined_stream, update_report)
    return report.read()


def _compute_row_checks(
    visits: DataFrame, guests: DataFrame, resorts: DataFrame
) -> DataFrame:
    """Compute check counts per load and customer, aggregating before the guest join to avoid skew."""
    known_resorts = broadcast_if_small(
        resorts.selectExpr("resort_key", "true AS is_resort")
    )
    return (
        visits.join(known_resorts.distinct(), "resort_key", "left")
        .groupBy("loaded_at", CUSTOMER_KEY)
        .agg(
            *named_expressions(
                row_count="count(*)",
                null_keys="count_if(visit_key IS NULL)",
                unknown_resort_rows="count_if(is_resort IS NULL)",
            )
        )
        .join(
            guests.selectExpr(CUSTOMER_KEY, "true AS is_guest").distinct(),
            CUSTOMER_KEY,
            "left",
        )
        .selectExpr("*", "if(is_guest, 0, row_count) AS unknown_guest_rows")
    )


def _get_first_load_per_key(batch_df: DataFrame) -> DataFrame:
    """Return one row per new visit key, with its earliest load time in the batch."""
    return (
        batch_df.groupBy("visit_key")
        .agg(*named_expressions(loaded_at="min(loaded_at)", new_keys="count(is_new)"))
        .filter("new_keys > 0")
    )


def _aggregate_by_load(counts: DataFrame) -> DataFrame:
    return counts.groupBy("loaded_at").agg(
        *named_expressions(
            row_count="sum(row_count)",
            null_keys="sum(null_keys)",
            new_keys="coalesce(sum(new_keys), 0)",
            surplus_rows="sum(row_count - null_keys) - coalesce(sum(new_keys), 0)",
            unknown_guest_rows="sum(unknown_guest_rows)",
            unknown_resort_rows="sum(unknown_resort_rows)",
        )
    )
