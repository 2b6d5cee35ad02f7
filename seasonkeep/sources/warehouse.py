"""Access to the warehouse directory, which holds the tables shared between jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonkeep.schemas import CUSTOMER_KEY
from seasonkeep.sources import filesystem
from seasonkeep.sources.inputs import SEASON_TABLES, Season
from seasonkeep.sources.scratch import new_scratch_path
from seasonkeep.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    PeriodPartitionedLog,
    Table,
    open_table,
)


@dataclass(frozen=True)
class Warehouse:
    """A directory on shared storage with one subdirectory per table."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at ``root``, defaulting to an empty one in shared scratch storage."""
        return cls(spark, str(root) if root else new_scratch_path(spark, "warehouse"))

    def folder(self, name: str) -> str:
        """Return the directory path of a table."""
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        """List the names of tables with at least one committed write."""
        table_dirs = filesystem.glob(self.spark, self.root, "[!_.]*")
        names = [table_dir.rpartition("/")[2] for table_dir in table_dirs]
        return [name for name in names if self.table(name).exists()]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table of any type."""
        return open_table(self.spark, self.folder(name)).read()

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a table that supports full overwrites and appends."""
        return Table(self.spark, self.folder(name), schema)

    def keyed_table(
        self,
        name: str,
        key: str | Sequence[str],
        schema: StructType | str | None = None,
        hot_keys: bool = True,
    ) -> KeyedTable:
        """Return a table that supports upserts by key. ``hot_keys=False`` makes reads cheaper."""
        key_columns = [key] if isinstance(key, str) else key
        return KeyedTable(
            self.spark, self.folder(name), key_columns, schema, hot_keys=hot_keys
        )

    def dated_table(self, name: str, partition_column: str) -> DatePartitionedTable:
        """Return a table partitioned by a date column."""
        return DatePartitionedTable(self.spark, self.folder(name), partition_column)

    def period_log(self, name: str, schema: StructType) -> PeriodPartitionedLog:
        """Return a stream's ingestion log, which is excluded from the table listing."""
        return PeriodPartitionedLog(self.spark, f"{self.root}/_arrivals/{name}", schema)

    def quarantine(self, feed_name: str) -> Table:
        """Return the quarantine table for a feed's malformed lines."""
        return self.table(f"{feed_name}_quarantine")

    def progress_folder(self, job_name: str) -> str:
        """Return the checkpoint directory for a stream or workflow run."""
        return f"{self.root}/_progress/{job_name}"

    def season(self) -> Season:
        """Read the four typed season tables written by the build job."""
        return Season(**{name: self.table(name).read() for name in SEASON_TABLES})

    def features(self) -> KeyedTable:
        """Return the feature table, which the build job overwrites and the refresh job updates."""
        return self.keyed_table("customer_features", CUSTOMER_KEY)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
