"""Streaming purchase aggregations: counts per customer and per purchase date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, to_date

from seasonkeep.functions.behaviour import days_between, is_product
from seasonkeep.operators.features import customer_purchases
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.session import run_in_parallel
from seasonkeep.sources.warehouse import Warehouse
from seasonkeep.streaming.landing import LandingZone, append_stream, upsert_stream

ALLOWED_LATENESS_DAYS = 7


def stream_customer_purchases(
    warehouse: Warehouse, purchases: LandingZone
) -> DataFrame:
    """Upsert each customer's running rental and lesson counts into ``customer_purchases``."""
    counts = customer_purchases(purchases.stream(warehouse.spark, "purchases"))
    return upsert_stream(warehouse, "customer_purchases", counts, CUSTOMER_KEY)


def stream_daily_purchases(
    warehouse: Warehouse,
    purchases: LandingZone,
    allowed_lateness_days: int = ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Upsert daily counts into ``daily_purchases`` and append late rows to ``late_purchases``.

    A row is late if loaded more than ``allowed_lateness_days`` after its purchase date. A watermark
    is not used because it would silently drop late rows and depend on the batch boundaries.
    """
    dated_purchases = purchases.stream(warehouse.spark, "purchases").filter(
        "purchase_date IS NOT NULL"
    )
    is_late = days_between("purchase_date", "loaded_at") > allowed_lateness_days
    counts = dated_purchases.groupBy(
        to_date("purchase_date").alias("purchase_day")
    ).agg(
        count_if(~is_late).alias("on_time_rows"),
        count_if(~is_late & is_product("rental")).alias("rentals"),
        count_if(~is_late & is_product("lesson")).alias("lessons"),
        count_if(is_late).alias("late_rows"),
    )
    streams = [
        partial(upsert_stream, warehouse, "daily_purchases", counts, "purchase_day"),
        partial(
            append_stream, warehouse, "late_purchases", dated_purchases.filter(is_late)
        ),
    ]
    daily_counts, _ = run_in_parallel(warehouse.spark, lambda run: run(), streams)
    return daily_counts
