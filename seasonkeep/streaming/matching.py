"""Streaming join of purchases to visits, regardless of which side arrives first.

Incoming rows are logged by load week, and each micro-batch reads only the partitions within the
match window. Spark's stream-stream join would be several times slower, could not spread a hot visit
key across tasks, and would never emit the final purchases, as no later load advances its watermark.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, isnotnull, lit

from seasonkeep.functions.expressions import timestamp_ntz_literal, named_expressions
from seasonkeep.operators.skew import Slices, has_hot_keys
from seasonkeep.schemas import CUSTOMER_KEY, TABLE_COLUMNS
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.tables import PeriodPartitionedLog
from seasonkeep.sources.warehouse import Warehouse
from seasonkeep.streaming.landing import LandingZone, run_available_now, epoch_week

MATCH_WINDOW_DAYS = 30

_JOIN_KEYS = [CUSTOMER_KEY, "visit_key"]
_PURCHASE_COLUMNS = ["purchase_key", *_JOIN_KEYS, "purchase_date"]
_VISIT_COLUMNS = ["resort_key", "visit_start_date"]
_MATCH_SCHEMA = """
    purchase_key bigint, customer_key bigint, visit_key bigint, purchase_date timestamp_ntz,
    matched boolean, resort_key bigint, visit_start_date timestamp_ntz
"""
_BOUNDS_SCHEMA = """
    batch bigint, newest_visit timestamp_ntz, oldest_purchase timestamp_ntz, oldest timestamp_ntz
"""
_END_OF_STREAM_BATCH_ID = 2**62


def stream_visit_purchases(
    warehouse: Warehouse,
    visits: LandingZone,
    purchases: LandingZone,
    match_window_days: int = MATCH_WINDOW_DAYS,
    ended: bool = False,
) -> DataFrame:
    """Left join purchases to visits and append the results to ``visit_purchases``.

    Rows match on customer and visit key when loaded at most ``match_window_days`` apart. A match is
    emitted as soon as both sides have arrived. A purchase is emitted as unmatched once the visit
    stream, which must arrive in load order, has advanced past its match window. Set ``ended`` on
    the final run to flush the purchases that are still pending.
    """
    visit_stream = visits.stream(warehouse.spark, "visits").drop("visit_end_date")
    purchase_stream = purchases.stream(warehouse.spark, "purchases").drop(
        "purchase_product"
    )
    events = visit_stream.withColumn("is_visit", lit(True)).unionByName(
        purchase_stream.withColumn("is_visit", lit(False)), allowMissingColumns=True
    )
    log = warehouse.period_log(
        "visit_purchases", events.selectExpr("*", "0L AS batch").schema
    )
    bounds = warehouse.table("visit_purchases_batches", _BOUNDS_SCHEMA)
    matches = warehouse.table("visit_purchases", _MATCH_SCHEMA)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        load_times = _log_arrivals(
            log, batch_df.selectExpr("*", f"{batch_id}L AS batch"), tag
        )
        batch_bounds = load_times.selectExpr(f"{batch_id}L", "*")
        bounds.replace(bounds.read().union(batch_bounds).coalesce(1), tag)
        pending = _PendingPurchases(log, bounds.read(), batch_id, match_window_days)
        matches.append(pending.new_pairs_and_overdue(), tag)

    run_available_now(
        warehouse, "visit_purchases", events.writeStream.foreachBatch(match_batch)
    )
    if ended and log.exists():
        pending = _PendingPurchases(
            log, bounds.read(), _END_OF_STREAM_BATCH_ID, match_window_days
        )
        matches.append(pending.unmatched(overdue_only=False), "end")
    return matches.read()


def _log_arrivals(log: PeriodPartitionedLog, events: DataFrame, tag: str) -> DataFrame:
    """Append a batch to the log and return one row of load time bounds, observed during the write."""
    bound_exprs = named_expressions(
        newest_visit="max(if(is_visit, loaded_at, NULL))",
        oldest_purchase="min(if(is_visit, NULL, loaded_at))",
        oldest="min(loaded_at)",
    )
    is_replay = log.has(tag)
    observation = Observation()
    log.append(events.observe(observation, *bound_exprs), epoch_week("loaded_at"), tag)
    if is_replay or not log.written(tag).inputFiles():
        return events.agg(
            *bound_exprs
        )  # No rows were written, so there are no observed metrics.
    return create_dataframe(
        log.spark, [[*observation.get.values()]], events.agg(*bound_exprs).schema
    )


def _read_weeks_since(log: PeriodPartitionedLog, start_time: datetime) -> DataFrame:
    first_week = (start_time - datetime(1970, 1, 1)).days // 7
    return log.read(lambda week: week >= first_week)


class _PendingPurchases:
    """A batch's new and pending purchases, and the visits within their match window.

    ``bounds`` has one row of load time bounds per batch, used to limit how far back the log is read.
    """

    def __init__(
        self,
        log: PeriodPartitionedLog,
        bounds: DataFrame,
        batch_id: int,
        match_window_days: int,
    ):
        match_window = timedelta(match_window_days)
        bounds = bounds.coalesce(1)  # Too few rows to justify a shuffle.
        previous_max_visit_ts, max_visit_ts, min_new_purchase_ts, min_load_ts = (
            bounds.selectExpr(
                f"max(newest_visit) FILTER (WHERE batch < {batch_id})",
                "max(newest_visit)",
                f"min(oldest_purchase) FILTER (WHERE batch = {batch_id})",
                "coalesce(min(oldest), localtimestamp())",
            ).first()
        )
        pending_cutoff = (previous_max_visit_ts or min_load_ts) - match_window
        purchase_cutoff = min(pending_cutoff, min_new_purchase_ts or pending_cutoff)
        visit_cutoff = purchase_cutoff - match_window

        loaded_at = col("loaded_at")
        is_visit = col("is_visit")
        is_pending = (col("batch") == batch_id) | (
            loaded_at >= timestamp_ntz_literal(pending_cutoff)
        )
        purchases = (
            _read_weeks_since(log, purchase_cutoff)
            .filter(~is_visit & is_pending)
            .select(*_PURCHASE_COLUMNS, "loaded_at", "batch")
        )
        self._batch = batch_id
        self._slices = Slices.measure(purchases, _JOIN_KEYS)
        self._purchases = self._slices.assign(purchases)
        self._visits = _read_weeks_since(log, visit_cutoff).filter(
            is_visit & (loaded_at >= timestamp_ntz_literal(visit_cutoff))
        )
        self._is_overdue = loaded_at < timestamp_ntz_literal(
            (max_visit_ts or min_load_ts) - match_window
        )
        self._in_reach = (
            f"abs(p.loaded_at - v.loaded_at) <= INTERVAL {match_window_days} DAYS"
        )

    def new_pairs_and_overdue(self) -> DataFrame:
        """Return ``new_pairs`` plus overdue ``unmatched`` rows, using one outer join if possible."""
        keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in _JOIN_KEYS)
        if has_hot_keys(self._visits.filter(keys_not_null), _JOIN_KEYS):
            # Spark can split a skewed visit key across tasks only in an inner join.
            return self.new_pairs().union(self.unmatched(overdue_only=True))
        purchases = self._purchases.withColumn("is_overdue", self._is_overdue)
        return (
            self._join(
                purchases.filter(f"is_overdue OR ({keys_not_null})"),
                self._visits,
                "left",
            )
            .withColumn("matched", isnotnull("v.batch"))
            .filter(f"if(matched, {self._batch} IN (p.batch, v.batch), is_overdue)")
            .selectExpr(
                *[f"p.{name}" for name in _PURCHASE_COLUMNS], "matched", *_VISIT_COLUMNS
            )
        )

    def new_pairs(self) -> DataFrame:
        """Return the matches where at least one side arrived in this batch."""
        return (
            self._join(self._purchases, self._visits, "inner")
            .filter(f"{self._batch} IN (p.batch, v.batch)")
            .selectExpr(
                *[f"p.{name}" for name in _PURCHASE_COLUMNS],
                "true AS matched",
                *_VISIT_COLUMNS,
            )
        )

    def unmatched(self, overdue_only: bool) -> DataFrame:
        """Return unmatched purchases, optionally only those whose match window has expired."""
        purchases = (
            self._purchases.filter(self._is_overdue)
            if overdue_only
            else self._purchases
        )
        visit_loads = self._visits.select(*_JOIN_KEYS, "loaded_at").distinct()
        return self._join(purchases, visit_loads, "left_anti").selectExpr(
            *_PURCHASE_COLUMNS,
            "false AS matched",
            *[
                f"CAST(NULL AS {TABLE_COLUMNS['visits'][name]}) AS {name}"
                for name in _VISIT_COLUMNS
            ],
        )

    def _join(self, purchases: DataFrame, visits: DataFrame, how: str) -> DataFrame:
        key_conditions = [f"p.{name} = v.{name}" for name in self._slices.columns]
        join_condition = expr(" AND ".join([*key_conditions, self._in_reach]))
        return purchases.alias("p").join(
            self._slices.replicate(visits).alias("v"), join_condition, how
        )
