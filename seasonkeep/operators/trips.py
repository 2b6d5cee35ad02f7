"""Derive trips, gaps between trips and per-customer trip features from visits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    expr,
    isnull,
    lag,
    lead,
    to_date,
    when,
)

from seasonkeep.functions.behaviour import (
    days_between,
    indicator,
    out_of_state_flag,
    trip_length,
    weekend_flag,
)
from seasonkeep.functions.expressions import named_expressions, string_array_literal
from seasonkeep.operators.ordered import ordered_window, with_lag_in_slices
from seasonkeep.operators.skew import (
    SLICE,
    Slices,
    broadcast_if_small,
    repartition_by_keys,
    salted_join,
)
from seasonkeep.schemas import CUSTOMER_KEY, LABEL

# Sort order for a customer's visits. Columns after the start date are tie-breakers.
VISIT_ORDER = ("visit_start_date", "visit_key", "visit_end_date")
TRIP_ORDER = (*VISIT_ORDER, "out_of_state")
TRIP_KEY = (
    CUSTOMER_KEY,
    "visit_key",
    "visit_start_date",
    "visit_end_date",
    "out_of_state",
)

# Resort tables up to this size are broadcast; larger ones use a shuffle join.
_SMALL_RESORT_TABLE_ROWS = 10_000

# Partial aggregates over consecutive trips: name -> (aggregate expression, merge function).
_TRIP_AGGREGATES = {
    "min_trip_length": ("min(trip_length)", "min"),
    "max_trip_length": ("max(trip_length)", "max"),
    "total_days_on_mountain": ("sum(trip_length)", "sum"),
    "dated_trips": ("count(trip_length)", "sum"),
    "total_days_in_state": ("sum(if(out_of_state = 0, trip_length, 0))", "sum"),
    "total_days_out_of_state": ("sum(if(out_of_state = 1, trip_length, 0))", "sum"),
    "total_trips": ("count(visit_key)", "sum"),
    "all_trips": ("count(*)", "sum"),
    "total_trips_out_of_state": ("sum(out_of_state)", "sum"),
    "biggest_gap_days": ("max(gap_days)", "max"),
    "smallest_gap_days": ("min(gap_days)", "min"),
    "total_gap_days": ("sum(coalesce(gap_days, 0))", "sum"),
    "gaps": ("count(gap_days)", "sum"),
}


def plan_visit_slices(visits: DataFrame, partitions: int | None = None) -> Slices:
    """Compute slice boundaries for customers with too many visits for a single task."""
    return Slices.measure(visits, [CUSTOMER_KEY], VISIT_ORDER, partitions=partitions)


def filter_to_known_resorts(visits: DataFrame, resorts: DataFrame) -> DataFrame:
    """Keep visits with a matching resort. Duplicate resort rows do not cause fan-out."""
    return visits.join(
        broadcast_if_small(resorts.select("resort_key")), "resort_key", "left_semi"
    )


def with_resort_state(visits: DataFrame, resorts: DataFrame) -> DataFrame:
    """Add ``resort_state`` from every matching resort row, dropping unmatched visits."""
    resort_states = broadcast_if_small(resorts.select("resort_key", "resort_state"))
    return visits.join(resort_states, "resort_key")


def join_guest_visits(guests: DataFrame, visits: DataFrame) -> DataFrame:
    """Join visits to every matching guest row, dropping unmatched visits."""
    return salted_join(visits, guests, [CUSTOMER_KEY])


def get_active_guests(
    guests: DataFrame, visits: DataFrame, resorts: DataFrame
) -> DataFrame:
    """Return the guest rows eligible for features: those with a visit to a known resort."""
    visitor_keys = (
        filter_to_known_resorts(visits, resorts).select(CUSTOMER_KEY).distinct()
    )
    return salted_join(guests, visitor_keys, [CUSTOMER_KEY], "left_semi")


def flag_out_of_state_visits(
    guests: DataFrame,
    visits: DataFrame,
    resorts: DataFrame,
    slices: Slices,
    extra_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Return visits by known guests to known resorts, with each applicable ``out_of_state`` flag.

    The result may contain duplicates. It is partitioned by customer and slice, so deduplication,
    the gap window and the aggregation need no further shuffle. ``visits`` may be a stream.
    """
    visits = visits.select(CUSTOMER_KEY, "resort_key", *VISIT_ORDER, *extra_cols)
    resorts = resorts.select("resort_key", "resort_state")
    guest_states = guests.select(CUSTOMER_KEY, "guest_state")
    resort_rows = resorts.take(_SMALL_RESORT_TABLE_ROWS + 1)
    if len(resort_rows) <= _SMALL_RESORT_TABLE_ROWS:
        resorts = broadcast(resorts.coalesce(1))
        guest_states = _collapse_non_resort_states(
            guest_states, {row.resort_state for row in resort_rows} - {None}
        )
    if slices.has_heavy_ties:
        # Range boundaries cannot split identical visits, so deduplicate before repartitioning.
        visits = visits.distinct()
    repartition_args = [partitions, *slices.columns] if partitions else slices.columns
    return (
        slices.assign(visits.join(resorts.distinct(), "resort_key"))
        .repartition(*repartition_args)
        .join(slices.replicate(guest_states.distinct()), slices.columns)
        .withColumn(
            "out_of_state", out_of_state_flag(col("guest_state"), col("resort_state"))
        )
        .select(*slices.columns, *TRIP_KEY[1:], *extra_cols)
    )


def _collapse_non_resort_states(
    guest_states: DataFrame, resort_states: set[str]
) -> DataFrame:
    """Replace all home states without a resort with one sentinel, since they yield the same flags.

    This bounds the join fan-out, regardless of how many conflicting rows a guest has.
    """
    state = col("guest_state")
    sentinel_state = max(resort_states, default="") + "+"
    has_no_resort = ~array_contains(string_array_literal(sorted(resort_states)), state)
    return guest_states.withColumn(
        "guest_state", when(has_no_resort, sentinel_state).otherwise(state)
    )


def build_distinct_trips(
    guests: DataFrame, visits: DataFrame, resorts: DataFrame
) -> DataFrame:
    """Return each customer's distinct trips with trip length, out-of-state and weekend flags.

    Redelivered rows are deduplicated; the same visit key with different times is a separate trip.
    """
    flagged_visits = flag_out_of_state_visits(
        guests, visits, resorts, plan_visit_slices(visits)
    )
    return with_trip_measures(flagged_visits.distinct().drop(SLICE))


def with_trip_measures(trips: DataFrame) -> DataFrame:
    """Add ``trip_length`` and ``is_weekend``."""
    return trips.withColumns(
        {
            "trip_length": trip_length("visit_start_date", "visit_end_date"),
            "is_weekend": weekend_flag("visit_start_date"),
        }
    )


def trip_gaps(guests: DataFrame, visits: DataFrame, resorts: DataFrame) -> DataFrame:
    """Compute the days from the end of the previous trip to the start of each trip.

    The gap is 1 for a next-day return, negative for an overlap and null for a first trip.
    """
    slices = plan_visit_slices(visits)
    trips = flag_out_of_state_visits(guests, visits, resorts, slices).distinct()
    return (
        with_lag_in_slices(trips, slices, TRIP_ORDER, ["visit_end_date"])
        .withColumnRenamed("previous_visit_end_date", "previous_end")
        .withColumn("gap_days", days_between("previous_end", "visit_start_date"))
    )


def build_customer_trip_features(
    guests: DataFrame,
    visits: DataFrame,
    resorts: DataFrame,
    slices: Slices | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Build trip length, in-state/out-of-state and gap features for each customer with a trip.

    If ``visits`` is expensive to compute, pass the ``slices`` of its source table.
    """
    slices = slices or plan_visit_slices(visits, partitions)
    flagged_visits = flag_out_of_state_visits(
        guests, visits, resorts, slices, partitions=partitions
    )
    return aggregate_trip_features(flagged_visits, [CUSTOMER_KEY], partitions)


def aggregate_trip_features(
    flagged_visits: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Aggregate ``flag_out_of_state_visits`` output into the 13 trip features per ``keys``."""
    return derive_trip_features(summarise_trips(flagged_visits, keys, partitions), keys)


def summarise_trips(
    flagged_visits: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Aggregate trips by ``keys`` into summaries that ``merge_trip_summaries`` can combine.

    Duplicates are adjacent after sorting, so the gap window detects them at no extra cost.
    """
    group_cols = [*keys, SLICE] if SLICE in flagged_visits.columns else list(keys)
    window = ordered_window(group_cols, TRIP_ORDER)
    lag_cols = {f"previous_{name}": lag(name).over(window) for name in TRIP_ORDER}
    is_duplicate = " AND ".join(f"{name} <=> previous_{name}" for name in TRIP_ORDER)
    agg_exprs = {
        name: f"{sql} FILTER (WHERE NOT is_copy)"
        for name, (sql, _) in _TRIP_AGGREGATES.items()
    }
    summaries = (
        flagged_visits.withColumns(
            lag_cols | {"is_last": isnull(lead(CUSTOMER_KEY).over(window))}
        )
        .withColumns(
            {
                "is_copy": expr(is_duplicate),
                "trip_length": trip_length("visit_start_date", "visit_end_date"),
                "gap_days": days_between("previous_visit_end_date", "visit_start_date"),
            }
        )
        .groupBy(*group_cols)
        .agg(
            *named_expressions(
                **agg_exprs,
                first_start="min(visit_start_date)",
                last_end="max(visit_end_date) FILTER (WHERE is_last)",
            )
        )
    )
    if SLICE not in group_cols:
        return summaries
    return merge_trip_summaries(
        repartition_by_keys(summaries, partitions, keys), keys, SLICE
    )


def derive_trip_features(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive the 13 trip features from one summary row per ``keys``."""
    return summaries.selectExpr(
        *keys,
        "min_trip_length",
        "max_trip_length",
        "try_divide(total_days_on_mountain, dated_trips) AS avg_trip_length",
        "total_days_on_mountain",
        "total_days_in_state",
        "total_days_out_of_state",
        "total_trips",
        "all_trips - total_trips_out_of_state AS total_trips_in_state",
        "total_trips_out_of_state",
        "total_trips_out_of_state / all_trips AS pct_trips_out_of_state",
        "biggest_gap_days",
        "smallest_gap_days",
        "try_divide(total_gap_days, gaps) AS avg_gap_days",
    )


def merge_trip_summaries(
    summaries: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge consecutive partial summaries, adding the trip gap across each boundary."""
    previous_end = lag("last_end").over(ordered_window(keys, [order_col]))
    merge_exprs = {
        name: f"{merge_func}({name})"
        for name, (_, merge_func) in _TRIP_AGGREGATES.items()
    }
    return (
        summaries.withColumn("cut_gap", days_between(previous_end, "first_start"))
        .withColumns(
            {
                "biggest_gap_days": expr("greatest(biggest_gap_days, cut_gap)"),
                "smallest_gap_days": expr("least(smallest_gap_days, cut_gap)"),
                "total_gap_days": expr("total_gap_days + coalesce(cut_gap, 0)"),
                "gaps": expr("gaps + if(cut_gap IS NULL, 0, 1)"),
            }
        )
        .groupBy(*keys)
        .agg(
            *named_expressions(
                **merge_exprs,
                first_start="min(first_start)",
                last_end=f"max_by(last_end, {order_col})",
            )
        )
    )


def merge_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Merge each customer's trips that share a day, directly or transitively, into stays.

    Trips are pre-aggregated by start date, so each customer's window partition has at most one
    row per calendar day, regardless of the number of trips.
    """
    daily_trips = (
        trips.filter("trip_length >= 1")
        .groupBy(CUSTOMER_KEY, to_date("visit_start_date").alias("first_day"))
        .agg(
            *named_expressions(
                last_day="max(to_date(visit_end_date))",
                trips="count(*)",
                trip_days="sum(trip_length)",
            )
        )
    )
    window = ordered_window([CUSTOMER_KEY], ["first_day"])
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_trips.withColumn(
            "starts_stay", indicator(col("first_day") > max_previous_end)
        )
        .withColumn("stay", F.sum("starts_stay").over(window))
        .groupBy(CUSTOMER_KEY, "stay")
        .agg(
            *named_expressions(
                first_day="min(first_day)",
                last_day="max(last_day)",
                stay_days="bigint(datediff(max(last_day), min(first_day))) + 1",
                trips="sum(trips)",
                trip_days="sum(trip_days)",
            )
        )
        .drop("stay")
    )


def join_visit_purchases(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Left-join visits to their purchases; a visit without any gets one row with nulls."""
    join_keys = [CUSTOMER_KEY, "visit_key"]
    keyed_purchases = purchases.dropna(subset=join_keys).selectExpr(
        *join_keys,
        "purchase_key",
        "upper(purchase_product) AS purchase_product",
        "true AS bought",
    )
    slices = Slices.measure(keyed_purchases, join_keys)
    # Visits with a hot key always have purchases, so drop their unmatched replicas.
    return (
        slices.replicate(visits)
        .join(slices.assign(keyed_purchases), slices.columns, "left")
        .filter(col("bought") | ~slices.is_hot())
        .drop(SLICE, "bought")
    )


def visit_purchase_detail(
    guests: DataFrame, visits: DataFrame, resorts: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Join each visit to its guest, resort state and purchases. Duplicate rows cause fan-out.

    Salting is applied to the many side of each join. If duplicates create a hot key on the other
    side, AQE skew join handling splits it.
    """
    detail = join_visit_purchases(
        with_resort_state(join_guest_visits(guests, visits), resorts), purchases
    )
    return detail.select(
        CUSTOMER_KEY,
        "age",
        LABEL,
        "guest_state",
        "visit_key",
        "resort_key",
        "visit_start_date",
        "visit_end_date",
        "purchase_key",
        "purchase_product",
        "resort_state",
    )
