"""Incremental trip history that lets each micro-batch recompute only the affected weeks.

A late visit changes the gaps before and after it, and a trip can be redelivered at any time. Visits
are therefore logged by start week, and trips are aggregated into one summary per customer and week.
Features are computed by merging these summaries. That takes only a few rows, even for a house
account, whose history would be a single unbounded value in one task if kept as streaming state.
"""

from pyspark.sql import Column, DataFrame

from seasonkeep.operators import trips
from seasonkeep.operators.skew import filter_by_keys
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.sources.scratch import materialize
from seasonkeep.sources.tables import PeriodPartitionedLog
from seasonkeep.sources.warehouse import Warehouse
from seasonkeep.streaming.landing import epoch_week

VISIT_COLUMNS = (CUSTOMER_KEY, "resort_key", *trips.VISIT_ORDER)

_WEEK = "week"


class TripHistory:
    """The visit log and weekly trip summaries for the stream ``name``."""

    def __init__(
        self, warehouse: Warehouse, name: str, guests: DataFrame, resorts: DataFrame
    ):
        self._warehouse, self._name = warehouse, name
        self._guests = guests.hint("merge")
        self._resorts = resorts
        self._weeks = warehouse.keyed_table(f"{name}_weeks", [CUSTOMER_KEY, _WEEK])

    def add(self, visits: DataFrame, tag: str) -> DataFrame:
        """Log a batch of visits and recompute the summary for each affected customer and week.

        Returns the updated summaries. The batch is read once; all later steps read from the log.
        """
        visits = visits.select(*VISIT_COLUMNS)
        week = epoch_week("visit_start_date")
        log = self._warehouse.period_log(self._name, visits.schema)
        log.append(visits, week, tag)
        affected_visits = _read_visits_in_affected_weeks(log, week, tag)
        slices = trips.plan_visit_slices(affected_visits)
        flagged_visits = trips.flag_out_of_state_visits(
            self._guests, affected_visits, self._resorts, slices
        )
        summaries = trips.summarise_trips(
            flagged_visits.withColumn(_WEEK, week), [CUSTOMER_KEY, _WEEK]
        )
        self._weeks.upsert(summaries, tag)
        return self._weeks.written(tag)

    def features_of(
        self, customers: DataFrame, max_customers: int | None = None
    ) -> DataFrame:
        """Return the 13 trip features for each given customer with at least one trip.

        ``max_customers`` is a known upper bound on the number of customers, used to skip a count.
        """
        summaries = self._weeks.read_matching(customers, max_customers)
        return trips.derive_trip_features(
            trips.merge_trip_summaries(summaries, [CUSTOMER_KEY], _WEEK), [CUSTOMER_KEY]
        )


def _read_visits_in_affected_weeks(
    log: PeriodPartitionedLog, week: Column, tag: str
) -> DataFrame:
    """Return the visits logged under ``tag``, plus earlier ones for the same customer and week."""
    reopened_weeks = log.reopened_by(tag)
    if not reopened_weeks:
        return log.written(tag)
    late_visits = log.written(tag, lambda period: period.isin(reopened_weeks))
    existing_visits = log.read(lambda period: period.isin(reopened_weeks), without=tag)
    affected_keys = late_visits.select(CUSTOMER_KEY, week.alias(_WEEK)).distinct()
    matching_visits = filter_by_keys(
        existing_visits.withColumn(_WEEK, week),
        affected_keys,
        at_most=late_visits.count(),
    )
    # Materialize so that counting the result and sampling it for hot keys do not rescan the history.
    return log.written(tag).union(materialize(matching_visits.select(*VISIT_COLUMNS)))
