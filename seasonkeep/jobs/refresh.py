"""Incremental refresh of stored feature tables."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from seasonkeep.operators import features
from seasonkeep.operators.skew import Slices, filter_by_keys
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.sources.inputs import Season
from seasonkeep.sources.scratch import materialize
from seasonkeep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SNAPSHOTS_TABLE = "feature_snapshots"


def store_snapshots(
    warehouse: Warehouse, season: Season, dates: Sequence[date]
) -> DataFrame:
    """Overwrite the feature snapshots for the given dates only and return the full table."""
    table = warehouse.dated_table(SNAPSHOTS_TABLE, "as_of")
    table.replace_dates(features.build_feature_snapshots(season, dates), dates)
    log.info("stored %d snapshots in %s", len(dates), table.path)
    return table.read()


def refresh_features(
    warehouse: Warehouse, season: Season, since: datetime
) -> DataFrame:
    """Upsert features for customers with visits or purchases loaded at or after ``since``.

    Only affected customers are recomputed, each from their full history, so late-arriving visits
    are handled correctly and the refresh is idempotent. Returns the feature table with a
    ``refresh_action`` of 'inserted', 'updated' or 'kept' on every row.
    """
    table = warehouse.features()
    increment = season.loaded_since(since)
    keys = increment.visits.select(CUSTOMER_KEY).union(
        increment.purchases.select(CUSTOMER_KEY)
    )
    affected_keys = materialize(keys.dropna().distinct())
    existing_keys = filter_by_keys(
        table.read().select(CUSTOMER_KEY), affected_keys
    ).distinct()

    table.upsert(features.features_of(season, affected_keys))
    log.info("merged the loads from %s on into %s", since, table.path)

    updated_df = existing_keys.withColumn("refresh_action", lit("updated"))
    actions_df = affected_keys.join(updated_df, CUSTOMER_KEY, "left").fillna(
        {"refresh_action": "inserted"}
    )
    salting = Slices.measure(
        season.guests, [CUSTOMER_KEY]
    )  # Features have the same key skew as guests.
    return salting.join(table.read(), actions_df, "left").fillna(
        {"refresh_action": "kept"}
    )
