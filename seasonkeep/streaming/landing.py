"""Landing zones and helpers for running streaming jobs.

Each job processes the files that arrived since its last run in micro-batches, then returns its
output table. Run it after every nightly load; an interrupted job resumes from its checkpoint.
"""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from seasonkeep.functions.expressions import named_expressions
from seasonkeep.schemas import table_schema
from seasonkeep.session import session_settings
from seasonkeep.sources import filesystem
from seasonkeep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# State grows over the season, so keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class LandingZone:
    """The landing directory for one input. Files must be delivered atomically."""

    folder: str
    files_per_batch: int = 1_000

    @property
    def options(self) -> dict[str, str]:
        """Reader options, with a very high ``maxFileAge`` so late-arriving files still load."""
        return {"maxFilesPerTrigger": str(self.files_per_batch), "maxFileAge": "36500d"}

    def stream(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the Parquet files as a stream, using the input table's declared schema."""
        reader = spark.readStream.schema(table_schema(table_name))
        return reader.options(**self.options).parquet(self.folder)

    def landed_since(
        self, spark: SparkSession, table_name: str, since_ms: int
    ) -> DataFrame:
        """Batch-read the Parquet files modified at or after ``since_ms`` (epoch milliseconds)."""
        mtimes = filesystem.get_modification_times(spark, self.folder, "[!_.]*")
        paths = [
            filesystem.escape_glob(path) for path in mtimes if mtimes[path] >= since_ms
        ]
        return spark.read.schema(table_schema(table_name)).parquet(*paths)


def epoch_week(column: str) -> Column:
    """Return whole weeks since the Unix epoch. Nulls map to the maximum int so they sort last."""
    return expr(f"int(coalesce(floor(unix_date(to_date({column})) / 7), {2**31 - 1}))")


def get_last_batch_start_ms(warehouse: Warehouse, name: str) -> int:
    """Return the latest micro-batch's start time in epoch milliseconds, or 0 if none has run."""
    offsets_dir = f"{warehouse.progress_folder(name)}/offsets"
    return max(
        filesystem.get_modification_times(
            warehouse.spark, offsets_dir, "[0-9]*"
        ).values(),
        default=0,
    )


def run_available_now(
    warehouse: Warehouse, name: str, writer: DataStreamWriter
) -> None:
    """Run a stream until all available data is processed, checkpointing under ``name``."""
    spark = warehouse.spark
    writer = writer.option("checkpointLocation", warehouse.progress_folder(name))
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_SETTINGS.items()
    }
    with _stream_start_lock, session_settings(spark, settings):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    log.info("the stream %s has caught up", name)


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and a tag for idempotent table writes."""
    writer = stream.writeStream.outputMode("update")
    run_available_now(
        warehouse,
        name,
        writer.foreachBatch(
            lambda df, batch_id: process_batch(df, f"{name}-{batch_id}")
        ),
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task; aggregation combines them
    before the shuffle. ``current_timestamp`` is fixed per micro-batch, even on replay.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        *named_expressions(_is_new="min(_batch_time) = max(_batch_time)")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def append_stream(warehouse: Warehouse, name: str, stream: DataFrame) -> DataFrame:
    """Append a stream's rows to the table ``name`` exactly once and return the table's contents."""
    table = warehouse.table(name, stream.schema)

    def append_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            # A replayed batch must still be evaluated so that Spark commits the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, tag)

    for_each_batch(warehouse, name, stream, append_batch)
    return table.read()


def upsert_stream(
    warehouse: Warehouse, name: str, totals: DataFrame, key: str
) -> DataFrame:
    """Upsert a streaming aggregate's updated rows into the table ``name`` and return its contents.

    The rows are running totals rather than deltas, so replaying a batch is idempotent.
    """
    table = warehouse.keyed_table(name, key, totals.schema)
    for_each_batch(
        warehouse, name, totals, lambda updates_df, _: table.upsert(updates_df)
    )
    return table.read()
