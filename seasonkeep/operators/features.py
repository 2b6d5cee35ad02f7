"""Build the customer feature table used for auditing, training, evaluation and scoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, expr

from seasonkeep.functions.behaviour import indicator, is_product, single_trip_flag
from seasonkeep.functions.expressions import quoted, string_array_literal
from seasonkeep.operators import trips
from seasonkeep.operators.skew import (
    Slices,
    repartition_by_keys,
    estimate_num_partitions,
    filter_by_keys,
    salted_join,
)
from seasonkeep.schemas import CUSTOMER_KEY, LABEL
from seasonkeep.sources.inputs import Season

# Maps each counted product to its purchase count column.
PRODUCT_COUNT_COLUMNS = {"rental": "total_rentals", "lesson": "total_lessons"}

# These features are zero for most customers, so each also gets a nonzero indicator.
SPARSE_FEATURES = (
    "total_trips_out_of_state",
    "total_days_out_of_state",
    "pct_trips_out_of_state",
    "total_lessons",
)

# These features are null for single-trip customers, so each also gets a zero-filled copy.
GAP_FEATURES = ("biggest_gap_days", "smallest_gap_days", "avg_gap_days")


def customer_purchases(
    purchases: DataFrame,
    group_cols: Sequence[str] = (CUSTOMER_KEY,),
    product_cols: dict[str, str] = PRODUCT_COUNT_COLUMNS,
) -> DataFrame:
    """Count rentals and lessons per customer, including those with no matching visit or guest.

    ``purchases`` may be a streaming DataFrame.
    """
    count_exprs = [
        count_if(is_product(product)).alias(name)
        for product, name in product_cols.items()
    ]
    return purchases.groupBy(*group_cols).agg(*count_exprs)


def zero_fill(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace nulls with 0, writing to new columns if ``suffix`` is given."""
    return df.withColumns(
        {name + suffix: expr(f"coalesce({quoted(name)}, 0)") for name in columns}
    )


def nonzero_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_nonzero``: 1 for positive values and 0 otherwise, including for nulls."""
    return df.withColumns(
        {f"{name}_nonzero": indicator(expr(f"{quoted(name)} > 0")) for name in columns}
    )


def with_purchase_counts(
    trip_features: DataFrame,
    purchase_counts: DataFrame,
    join_keys: Sequence[str] = (CUSTOMER_KEY,),
) -> DataFrame:
    """Left join the purchase counts, defaulting to 0 for customers with no purchases."""
    count_cols = [name for name in purchase_counts.columns if name not in join_keys]
    return zero_fill(
        trip_features.join(purchase_counts, list(join_keys), "left"), count_cols
    )


def with_demographics(behaviour_features: DataFrame, guests: DataFrame) -> DataFrame:
    """Prepend the label, age and state. Duplicate guest rows produce duplicate feature rows."""
    return salted_join(
        guests.select(CUSTOMER_KEY, LABEL, "age", "guest_state"),
        behaviour_features,
        [CUSTOMER_KEY],
    )


def assemble_features(
    guests: DataFrame,
    trip_features: DataFrame,
    purchase_counts: DataFrame,
    join_keys: Sequence[str] = (CUSTOMER_KEY,),
    partitions: int | None = None,
) -> DataFrame:
    """Join trip and purchase aggregates into the feature table, using ``partitions`` if given."""
    join_inputs = [
        repartition_by_keys(df, partitions, join_keys)
        for df in (trip_features, purchase_counts)
    ]
    behaviour_features = repartition_by_keys(
        with_purchase_counts(*join_inputs, join_keys), partitions, [CUSTOMER_KEY]
    )
    return (
        with_demographics(behaviour_features, guests)
        .withColumn("is_single_trip_customer", single_trip_flag(col("total_trips")))
        .transform(nonzero_flags, SPARSE_FEATURES)
        .transform(zero_fill, GAP_FEATURES, "_filled")
    )


def customer_features(season: Season, partitions: int | None = None) -> DataFrame:
    """Build one 27-column feature row per guest row whose customer visited a known resort."""
    return assemble_features(
        season.guests,
        trips.build_customer_trip_features(
            season.guests, season.visits, season.resorts, partitions=partitions
        ),
        customer_purchases(season.purchases),
        partitions=partitions,
    )


def features_of(season: Season, customers: DataFrame) -> DataFrame:
    """Build features for only the given customers, using their full history."""
    guests = filter_by_keys(season.guests, customers)
    visits = season.visits.select(CUSTOMER_KEY, "resort_key", *trips.VISIT_ORDER)
    purchases = season.purchases.select(CUSTOMER_KEY, "purchase_product")
    slices = trips.plan_visit_slices(visits)
    visits = filter_by_keys(visits, customers, slices)
    return assemble_features(
        guests,
        trips.build_customer_trip_features(guests, visits, season.resorts, slices),
        customer_purchases(filter_by_keys(purchases, customers)),
    )


def build_feature_snapshots(season: Season, dates: Sequence[date]) -> DataFrame:
    """Build point-in-time feature snapshots at 00:00 on each date, identified by ``as_of``.

    Rows are included based on their load time. All dates share one scan and one shuffle of the
    visits: trips and purchases are exploded by date only after being partitioned by customer.
    Partitions are sized for the exploded rows, so task memory does not grow with rows or dates.
    """
    max_exploded_rows = max(season.visits.count(), season.purchases.count()) * len(
        set(dates)
    )
    partitions = estimate_num_partitions(season.visits.sparkSession, max_exploded_rows)
    visit_slices = trips.plan_visit_slices(season.visits, partitions)
    flagged_visits = trips.flag_out_of_state_visits(
        season.guests,
        season.visits,
        season.resorts,
        visit_slices,
        ["loaded_at"],
        partitions,
    )
    purchases = season.purchases.select(CUSTOMER_KEY, "purchase_product", "loaded_at")
    if partitions:
        purchase_slices = Slices.measure(
            purchases, [CUSTOMER_KEY], partitions=partitions
        )
        purchases = repartition_by_keys(
            purchase_slices.assign(purchases), partitions, purchase_slices.columns
        )
    snapshot_keys = ["as_of", CUSTOMER_KEY]
    return assemble_features(
        season.guests,
        trips.aggregate_trip_features(
            _explode_as_of_dates(flagged_visits, dates), snapshot_keys, partitions
        ),
        customer_purchases(_explode_as_of_dates(purchases, dates), snapshot_keys),
        snapshot_keys,
        partitions,
    )


def _explode_as_of_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Replicate each row for every ``as_of`` date later than its load date."""
    as_of_dates = string_array_literal(sorted({day.isoformat() for day in dates})).cast(
        "array<date>"
    )
    return df.select("*", explode(as_of_dates).alias("as_of")).filter(
        "to_date(loaded_at) < as_of"
    )
