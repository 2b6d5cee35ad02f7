"""Renewal and resort usage reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from seasonkeep.functions.behaviour import is_product, single_trip_flag, weekend_flag
from seasonkeep.functions.expressions import named_expressions
from seasonkeep.operators.features import customer_purchases, with_demographics
from seasonkeep.operators.skew import Slices, broadcast_if_small
from seasonkeep.operators.trips import (
    VISIT_ORDER,
    filter_to_known_resorts,
    build_customer_trip_features,
)
from seasonkeep.schemas import CUSTOMER_KEY, LABEL
from seasonkeep.sources.inputs import Season

POOLED_ACCOUNT_SHARE = 0.01

# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_renewal_by_segment(
    guests: DataFrame, visits: DataFrame, resorts: DataFrame
) -> DataFrame:
    """Compute renewal rates by home state, age decade and single-trip flag, with all subtotals.

    ``subtotal_code`` is the grouping ID: a bitmask of rolled-up columns (4, 2 and 1 respectively).
    """
    segment_cols = ["guest_state", "age_decade", "is_single_trip_customer"]
    count_exprs = {
        "row_count": "count(*)",
        "labelled": f"count({LABEL})",
        "renewed": f"count_if({LABEL})",
    }
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    # The cube expands its input eightfold, so pre-aggregate at the finest grain.
    segment_counts = (
        with_demographics(build_customer_trip_features(guests, visits, resorts), guests)
        .withColumn("is_single_trip_customer", single_trip_flag(col("total_trips")))
        .selectExpr("*", "try_cast(10 * floor(age / 10) AS int) AS age_decade")
        .groupBy(*segment_cols)
        .agg(*named_expressions(**count_exprs))
    )
    return (
        segment_counts.cube(*segment_cols)
        .agg(*named_expressions(subtotal_code="int(grouping_id())", **sum_exprs))
        .select("subtotal_code", *segment_cols, *count_exprs, _renewal_rate())
    )


def compute_renewal_by_home_resort(
    guests: DataFrame, visits: DataFrame, resorts: DataFrame
) -> DataFrame:
    """Compute renewal rates by each customer's most visited resort, breaking ties by lowest key."""
    home_resorts = (
        _deduplicate_visits(filter_to_known_resorts(visits, resorts))
        .groupBy(CUSTOMER_KEY, "resort_key")
        .agg(*named_expressions(visits="count(*)"))
        .groupBy(CUSTOMER_KEY)
        .agg(
            *named_expressions(resort_key="min(struct(-visits, resort_key)).resort_key")
        )
    )
    renewals = guests.groupBy(CUSTOMER_KEY).agg(
        *named_expressions(renews=f"bool_or({LABEL})")
    )
    return (
        home_resorts.join(renewals, CUSTOMER_KEY)
        .groupBy("resort_key")
        .agg(
            *named_expressions(
                customers="count(*)",
                labelled="count(renews)",
                renewed="count_if(renews)",
            )
        )
        .select("*", _renewal_rate())
    )


def count_resort_daily_guests(
    visits: DataFrame, resorts: DataFrame, season_start: date, season_end: date
) -> DataFrame:
    """Count distinct customers present and arriving at each resort on each day of the season.

    Visits are clipped to the season before being exploded into days, so a placeholder date
    decades away costs no more than a season-long stay.
    """
    clipped_visits = filter_to_known_resorts(visits, resorts).selectExpr(
        "resort_key",
        CUSTOMER_KEY,
        "to_date(visit_start_date) AS arrives",
        "to_date(visit_end_date) AS leaves",
        f"greatest(to_date(visit_start_date), DATE '{season_start}') AS first_day",
        f"least(to_date(visit_end_date), DATE '{season_end}') AS last_day",
    )
    return (
        clipped_visits.dropna()
        .filter("first_day <= last_day")
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_day, first_day))) AS offset"
        )
        .selectExpr("*", "date_add(first_day, offset) AS season_day")
        .groupBy("resort_key", "season_day", CUSTOMER_KEY)
        .agg(*named_expressions(is_arriving="bool_or(season_day = arrives)"))
        .groupBy("resort_key", "season_day")
        .agg(
            *named_expressions(
                customers_present="count(*)", customers_arriving="count_if(is_arriving)"
            )
        )
    )


def resort_trip_mix(season: Season) -> DataFrame:
    """Count total, weekend, out-of-state, rental and lesson visits per resort and month."""
    join_keys = [CUSTOMER_KEY, "visit_key"]
    rentals_and_lessons = season.purchases.filter(
        is_product("rental") | is_product("lesson")
    )
    slices = Slices.measure(season.visits, [CUSTOMER_KEY])
    resorts = broadcast_if_small(
        _get_min_max_state(season.resorts, "resort_key", "resort_state")
    )
    guests = _get_min_max_state(season.guests, CUSTOMER_KEY, "guest_state")
    visit_counts = (
        slices.assign(_deduplicate_visits(season.visits).join(resorts, "resort_key"))
        .join(slices.replicate(guests), slices.columns)
        # Pre-aggregate on the join keys so that hot or null visit keys contribute few rows.
        .groupBy(*join_keys, "resort_key", _start_month())
        .agg(
            F.sum(weekend_flag("visit_start_date")).alias("weekend_visits"),
            *named_expressions(
                visits="count(*)",
                out_of_state_visits="count_if(min_guest_state < max_resort_state"
                " OR min_resort_state < max_guest_state)",
            ),
        )
    )
    return (
        visit_counts.join(
            customer_purchases(rentals_and_lessons, join_keys), join_keys, "left"
        )
        .groupBy("resort_key", "start_month")
        .agg(
            *named_expressions(
                visit_count="sum(visits)",
                weekend_visits="sum(weekend_visits)",
                out_of_state_visits="sum(out_of_state_visits)",
                rental_visits="sum(if(total_rentals > 0, visits, 0))",
                lesson_visits="sum(if(total_lessons > 0, visits, 0))",
            )
        )
    )


def estimate_resort_reach(visits: DataFrame, resorts: DataFrame) -> DataFrame:
    """Estimate distinct customers per resort and month, with subtotals and a grand total.

    Totals merge the resort-month HyperLogLog sketches, so visits are scanned only once.
    """
    monthly_sketches = (
        filter_to_known_resorts(
            visits.dropna(subset=[CUSTOMER_KEY, "visit_start_date"]), resorts
        )
        .groupBy("resort_key", _start_month())
        .agg(
            *named_expressions(
                visit_rows="count(*)",
                sketch=f"hll_sketch_agg({CUSTOMER_KEY}, {_SKETCH_BITS})",
            )
        )
    )
    return monthly_sketches.cube("resort_key", "start_month").agg(
        *named_expressions(
            visit_rows="sum(visit_rows)",
            customers="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def find_pooled_accounts(
    purchases: DataFrame, min_share: float = POOLED_ACCOUNT_SHARE
) -> DataFrame:
    """Find accounts with at least ``min_share`` of all purchases, which distort customer features.

    A frequent-items sketch returns at most ``2 / min_share`` candidates, and a second pass counts
    them exactly. Neither pass shuffles by customer.
    """
    customer_keys = purchases.select(CUSTOMER_KEY).dropna()
    candidates = customer_keys.stat.freqItems([CUSTOMER_KEY], min_share / 2).first()[0]
    candidate_key = when(col(CUSTOMER_KEY).isin(candidates), col(CUSTOMER_KEY))
    # The unpartitioned window holds only one row per candidate and one for all other customers.
    return (
        customer_keys.groupBy(candidate_key.alias(CUSTOMER_KEY))
        .agg(*named_expressions(purchase_rows="count(*)"))
        .withColumn("total_rows", F.sum("purchase_rows").over(Window.partitionBy()))
        .filter(
            col(CUSTOMER_KEY).isNotNull()
            & (expr("purchase_rows / total_rows") >= min_share)
        )
    )


def _deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Deduplicate visits so that redelivered rows count once."""
    return visits.select(CUSTOMER_KEY, "resort_key", *VISIT_ORDER).distinct()


def _get_min_max_state(df: DataFrame, key_col: str, state_col: str) -> DataFrame:
    """Return the min and max state per key, which is enough to tell if any two states differ."""
    min_state = F.min(state_col).alias(f"min_{state_col}")
    max_state = F.max(state_col).alias(f"max_{state_col}")
    return df.groupBy(key_col).agg(min_state, max_state)


def _start_month() -> Column:
    return expr("trunc(to_date(visit_start_date), 'month') AS start_month")


def _renewal_rate() -> Column:
    return expr("try_divide(renewed, labelled) AS renewal_rate")
