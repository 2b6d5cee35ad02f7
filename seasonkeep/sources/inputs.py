"""Read Parquet input tables and create small DataFrames from driver-side rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seasonkeep.functions.expressions import timestamp_ntz_literal
from seasonkeep.schemas import table_schema

SEASON_TABLES = ("resorts", "guests", "visits", "purchases")


@dataclass(frozen=True)
class Season:
    """The four typed tables that describe one season."""

    resorts: DataFrame
    guests: DataFrame
    visits: DataFrame
    purchases: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {name: getattr(self, name) for name in SEASON_TABLES}

    def loaded_before(self, cutoff: datetime) -> "Season":
        """Return a copy with only the visits and purchases loaded before ``cutoff``."""
        return self._with_loads(col("loaded_at") < timestamp_ntz_literal(cutoff))

    def loaded_since(self, cutoff: datetime) -> "Season":
        """Return a copy with only the visits and purchases loaded at or after ``cutoff``."""
        return self._with_loads(col("loaded_at") >= timestamp_ntz_literal(cutoff))

    def _with_loads(self, condition: Column) -> "Season":
        return replace(
            self,
            visits=self.visits.where(condition),
            purchases=self.purchases.where(condition),
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(f"{data_dir}/{name}.parquet")


def read_season(spark: SparkSession, data_dir: str) -> Season:
    """Read the resorts, guests, visits and purchases tables from ``data_dir``."""
    return Season(**{name: read_table(spark, data_dir, name) for name in SEASON_TABLES})


def read_trip_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read guests, visits and resorts, in the argument order the trip operators expect."""
    return [
        read_table(spark, data_dir, name) for name in ("guests", "visits", "resorts")
    ]


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
