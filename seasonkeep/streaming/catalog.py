"""Catalog of streaming jobs by name, using the standard warehouse and landing zone layout."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seasonkeep.sources.feeds import FEEDS
from seasonkeep.sources.registry import Registry
from seasonkeep.sources.warehouse import Warehouse
from seasonkeep.streaming import files, matching, purchases, scores, visits
from seasonkeep.streaming.landing import LandingZone


@dataclass(frozen=True)
class StreamInputs:
    """Job inputs: streaming sources under ``landing_dir`` and static tables in the warehouse."""

    warehouse: Warehouse
    landing_dir: str
    ended: bool = False

    def landing(self, name: str) -> LandingZone:
        """Return the landing zone for the named input."""
        return LandingZone(f"{self.landing_dir}/{name}")

    def standing(self) -> list[DataFrame]:
        """Read the static guests and resorts tables from the warehouse."""
        return [self.warehouse.table(name).read() for name in ("guests", "resorts")]


STREAMS: dict[str, Callable[[StreamInputs], DataFrame]] = {
    "visit_files": lambda inputs: files.stream_feed_files(
        inputs.warehouse, inputs.landing("visit_files"), FEEDS["visits"]
    ),
    "distinct_trips": lambda inputs: visits.stream_distinct_trips(
        inputs.warehouse, inputs.landing("visits"), *inputs.standing()
    ),
    "customer_trips": lambda inputs: visits.stream_customer_trips(
        inputs.warehouse, inputs.landing("visits"), *inputs.standing()
    ),
    "load_checks": lambda inputs: visits.stream_load_checks(
        inputs.warehouse, inputs.landing("visits"), *inputs.standing()
    ),
    "customer_purchases": lambda inputs: purchases.stream_customer_purchases(
        inputs.warehouse, inputs.landing("purchases")
    ),
    "daily_purchases": lambda inputs: purchases.stream_daily_purchases(
        inputs.warehouse, inputs.landing("purchases")
    ),
    "visit_purchases": lambda inputs: matching.stream_visit_purchases(
        inputs.warehouse,
        inputs.landing("visits"),
        inputs.landing("purchases"),
        ended=inputs.ended,
    ),
    "current_scores": lambda inputs: scores.stream_current_scores(
        inputs.warehouse, inputs.landing("score_history")
    ),
    "live_predictions": lambda inputs: scores.stream_rescore_customers(
        inputs.warehouse,
        inputs.landing("visits"),
        inputs.landing("purchases"),
        *inputs.standing(),
        Registry(inputs.warehouse).rows(),
    ),
}
