"""Publish features and scores as plain Parquet directories for downstream reporting tools."""

import logging
import uuid
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, min_by, struct

from seasonkeep.functions.expressions import timestamp_ntz_literal, quoted
from seasonkeep.jobs.apply import to_prediction_rows, score_with_model
from seasonkeep.operators.risk import flag_at_risk
from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.session import run_in_parallel
from seasonkeep.sources import filesystem
from seasonkeep.sources.registry import get_latest_model
from seasonkeep.sources.scratch import stored

log = logging.getLogger(__name__)

_REPORT_COLUMNS = (
    "total_trips",
    "total_days_on_mountain",
    "total_rentals",
    "total_lessons",
)


def publish_reporting_tables(
    features: DataFrame, registry: DataFrame, output_dir: str, scored_at: datetime
) -> DataFrame:
    """Publish the ``features``, ``predictions`` and ``customers`` tables; return ``customers``.

    All three share one scoring pass with the live model. Nothing is written if no model exists.
    """
    spark = features.sparkSession
    scored_df = stored(score_with_model(features, get_latest_model(registry)), "scored")
    tables = {
        "features": scored_df.select(*map(quoted, features.columns)),
        "predictions": to_prediction_rows(scored_df, scored_at),
        "customers": build_customer_report(scored_df, scored_at),
    }
    publish(spark, tables, output_dir)
    return spark.read.parquet(filesystem.escape_glob(f"{output_dir}/customers"))


def build_customer_report(scored_df: DataFrame, scored_at: datetime) -> DataFrame:
    """Return each customer's highest-risk row, breaking ties by age and state with nulls last."""
    sort_key = (
        "struct(-predicted_churn, isnull(age), age, isnull(guest_state), guest_state)"
    )
    columns = ["age", "guest_state", *_REPORT_COLUMNS, "predicted_churn", "threshold"]
    highest_risk_df = scored_df.groupBy(CUSTOMER_KEY).agg(
        count("*").alias("feature_rows"),
        min_by(struct(*columns, "model_id"), expr(sort_key)).alias("row"),
    )
    return flag_at_risk(
        highest_risk_df.select(CUSTOMER_KEY, "feature_rows", "row.*")
    ).select(
        CUSTOMER_KEY,
        "feature_rows",
        *columns,
        "at_risk",
        timestamp_ntz_literal(scored_at).alias("scored_at"),
        "model_id",
    )


def publish(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table to ``<output_dir>/<name>``, replacing any existing data.

    All tables are staged and then renamed into place, so a table may be briefly missing but is never
    partially written or duplicated. Previous versions are archived in ``<output_dir>/_previous``.
    """
    run_id = uuid.uuid4().hex
    staging_prefix = f"{output_dir}/_staging/{run_id}"
    run_in_parallel(
        spark,
        lambda name: tables[name].write.parquet(f"{staging_prefix}-{name}"),
        tables,
    )
    for name in tables:
        if filesystem.exists(spark, f"{output_dir}/{name}"):
            filesystem.rename(
                spark, f"{output_dir}/{name}", f"{output_dir}/_previous/{run_id}/{name}"
            )
        filesystem.rename(spark, f"{staging_prefix}-{name}", f"{output_dir}/{name}")
    log.info("published %s in %s", ", ".join(tables), output_dir)
