"""Versioned Parquet tables with atomic writes.

Each write goes to a new version directory, ``<table>/<number>.<kind>.<tag>``, and becomes visible
only once its commit marker exists. Readers therefore never see a partial write, and a job can read
the table it is overwriting. Old versions are never deleted. The optional tag identifies the load
or micro-batch that produced a write, making retries idempotent. Concurrent writers to the same
table are not supported.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, substring_index
from pyspark.sql.types import StructType

from seasonkeep.errors import MissingTableError
from seasonkeep.operators.skew import Slices, filter_by_keys, salted_join
from seasonkeep.sources import filesystem
from seasonkeep.sources.inputs import create_dataframe

_COMMIT_MARKER = "_COMMITTED"
_LAYOUT = "_layout"
_PERIOD = "period"
_FULL, _CHANGES = "full", "changes"


class _Write(NamedTuple):
    number: int
    kind: str
    tag: str
    folder: str

    @classmethod
    def at(cls, version_dir: str) -> "_Write":
        version, kind, tag = version_dir.rpartition("/")[2].split(".", 2)
        return cls(int(version), kind, tag, version_dir)


class _VersionDirs:
    """Base class that manages a table's version directories."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._finished())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(write.tag == tag for write in self._finished())

    def _layout_markers(self) -> list[str]:
        """Return the markers that ``open_table`` uses to detect the table layout."""
        return []

    def _finished(self) -> list[_Write]:
        markers = filesystem.glob(self.spark, self.path, f"[0-9]*.*.*/{_COMMIT_MARKER}")
        return [
            _Write.at(marker.removesuffix(f"/{_COMMIT_MARKER}")) for marker in markers
        ]

    def _current(self) -> list[_Write]:
        """Return the latest full snapshot and all subsequent incremental writes."""
        writes = self._finished()
        if not writes and not self._schema:
            raise MissingTableError(f"no table has been written to {self.path}")
        base_version = max(
            (write.number for write in writes if write.kind == _FULL), default=0
        )
        return [write for write in writes if write.number >= base_version]

    def _next_folder(self, kind: str, tag: str | None) -> str:
        version_dirs = filesystem.glob(self.spark, self.path, "[0-9]*.*.*")
        next_version = (
            max((_Write.at(path).number for path in version_dirs), default=0) + 1
        )
        return f"{self.path}/{next_version:08d}.{kind}.{tag or 'untagged'}"

    def _finish(self, version_dir: str, schema: StructType) -> None:
        for marker in self._layout_markers():
            filesystem.make_dirs(self.spark, f"{self.path}/{_LAYOUT}/{marker}")
        filesystem.touch(self.spark, f"{version_dir}/{_COMMIT_MARKER}")
        self._schema = schema

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        if not writes:
            return create_dataframe(self.spark, [], self._schema)
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(
            *(filesystem.escape_glob(write.folder) for write in writes)
        )


class Table(_VersionDirs):
    """A table that supports full overwrites and appends."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        With no committed writes, return an empty DataFrame, or raise if no schema is declared.
        """
        return self._scan(self._current())

    def written(self, tag: str) -> DataFrame:
        """Read back the rows committed with this tag to avoid recomputing them."""
        return self._scan([write for write in self._finished() if write.tag == tag])

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, _FULL, tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(df, _CHANGES, tag)

    def superseded_folders(self) -> list[str]:
        """List version directories outside the current snapshot, for use by retention policies."""
        active_writes = self._current()
        return [
            write.folder for write in self._finished() if write not in active_writes
        ]

    def _write(self, df: DataFrame, kind: str, tag: str | None) -> None:
        if tag and self.has(tag):
            return
        version_dir = self._next_folder(kind, tag)
        df.write.parquet(version_dir)
        self._finish(version_dir, df.schema)


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key. A key may have multiple rows.

    Upserts write only the changed keys, and reads resolve each key to its latest version. The
    table is compacted after ``compact_after`` upserts to keep reads cheap. If each key's rows fit
    in one task, pass ``hot_keys=False`` to skip skew handling and read in a single scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None = None,
        compact_after: int = 16,
        hot_keys: bool = True,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_after = compact_after
        self.hot_keys = hot_keys

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace all rows for the keys in ``df``, including null keys, and insert new keys."""
        if self.exists() and len(self._current()) > self.compact_after:
            self.replace(self.read())
        self.append(df, tag)

    def read(self) -> DataFrame:
        """Read the latest rows for each key."""
        writes = self._current()
        if len(writes) > 1 and not self.hot_keys:
            return self._newest(self._numbered(writes))
        base_df = self._scan(writes[:1])
        incremental_writes = writes[1:]
        if not incremental_writes:
            return base_df
        join_key = struct(*self.key).alias("_key")
        changes_df = self._numbered(incremental_writes).select("*", join_key)
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions.
        latest_df = (
            changes_df.groupBy("_key")
            .agg(F.max("_write").alias("_write"))
            .hint("merge")
        )
        unchanged_df = salted_join(
            base_df.select("*", join_key), latest_df, ["_key"], "left_anti"
        )
        upserted_df = salted_join(
            changes_df, latest_df, ["_key", "_write"], "left_semi"
        )
        return unchanged_df.unionByName(upserted_df.drop("_write")).drop("_key")

    def read_matching(
        self, keys_df: DataFrame, max_keys: int | None = None
    ) -> DataFrame:
        """Read the latest rows matching ``keys_df``, which has a subset of the key columns.

        This shuffles once on those columns, so they must not be heavily skewed.
        ``max_keys`` is a known upper bound on the rows in ``keys_df``; passing it avoids a count.
        """
        writes = self._current()
        key_slices = Slices(keys_df.columns)
        if len(writes) < 2:
            return filter_by_keys(self._scan(writes), keys_df, key_slices, max_keys)
        matched_df = filter_by_keys(
            self._numbered(writes), keys_df, key_slices, max_keys
        )
        return self._newest(matched_df.repartition(*keys_df.columns))

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        return (
            versioned_df.withColumn(
                "_newest", F.max("_write").over(Window.partitionBy(*self.key))
            )
            .filter("_write = _newest")
            .drop("_write", "_newest")
        )

    def _numbered(self, writes: Sequence[_Write]) -> DataFrame:
        relative_path = substring_index("_metadata.file_path", "/", -2)
        version = substring_index(relative_path, ".", 1).cast("int")
        return self._scan(writes).select("*", version.alias("_write"))

    def _layout_markers(self) -> list[str]:
        return [f"key.{name}" for name in self.key]


class DatePartitionedTable(_VersionDirs):
    """A date-partitioned table that supports overwriting individual partitions."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self.column = partition_column

    def replace_dates(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the given date partitions, even those with no rows in ``df``; keep the rest."""
        version_dir = self._next_folder(_CHANGES, None)
        df.write.partitionBy(self.column).parquet(version_dir)
        for day in dates:
            filesystem.make_dirs(
                self.spark, f"{version_dir}/{self.column}={day.isoformat()}"
            )
        self._finish(version_dir, df.schema)

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Date filters use partition pruning."""
        latest_writes = {
            partition.rpartition("=")[2]: write
            for write in self._current()
            for partition in filesystem.glob(
                self.spark, write.folder, f"{self.column}=*"
            )
        }
        version_dfs = [
            self._scan([write]).filter(
                col(self.column).isin(
                    [day for day in latest_writes if latest_writes[day] == write]
                )
            )
            for write in sorted(set(latest_writes.values()))
            if self._schema or filesystem.glob(self.spark, write.folder, "*/*.parquet")
        ]
        if not version_dfs:
            raise MissingTableError(f"{self.path} holds no rows")
        df = reduce(DataFrame.unionByName, version_dfs)
        return df.select(
            self.column, *[name for name in df.columns if name != self.column]
        )

    def _layout_markers(self) -> list[str]:
        return [f"date.{self.column}"]


class PeriodPartitionedLog(_VersionDirs):
    """An append-only log of a stream's ingested rows, partitioned by period number."""

    def append(self, df: DataFrame, period: Column, tag: str) -> None:
        """Append rows partitioned by ``period``, which must not be null."""
        if not self.has(tag):
            version_dir = self._next_folder(_CHANGES, tag)
            rebalanced_df = df.withColumn(_PERIOD, period).hint("rebalance", _PERIOD)
            rebalanced_df.write.partitionBy(_PERIOD).parquet(version_dir)
            self._finish(version_dir, df.schema)

    def read(
        self, predicate: Callable[[Column], Column], without: str | None = None
    ) -> DataFrame:
        """Read the periods matching ``predicate``, excluding the write tagged ``without``.

        Partition pruning skips the files of all other periods.
        """
        return self._periods(
            [write for write in self._finished() if write.tag != without], predicate
        )

    def written(
        self, tag: str, predicate: Callable[[Column], Column] = isnotnull
    ) -> DataFrame:
        """Read the rows committed with this tag, optionally filtered by a period predicate."""
        return self._periods(
            [write for write in self._finished() if write.tag == tag], predicate
        )

    def reopened_by(self, tag: str) -> list[int]:
        """List the periods present in both the tagged write and another, without reading files."""
        tagged_periods, other_periods = set(), set()
        for write in self._finished():
            periods = tagged_periods if write.tag == tag else other_periods
            partition_dirs = filesystem.glob(self.spark, write.folder, f"{_PERIOD}=*")
            periods.update(int(path.rpartition("=")[2]) for path in partition_dirs)
        return sorted(tagged_periods & other_periods)

    def _periods(
        self, writes: Sequence[_Write], predicate: Callable[[Column], Column]
    ) -> DataFrame:
        paths = [filesystem.escape_glob(write.folder) for write in writes]
        if not paths:
            return self._scan([])
        # The option lets Spark discover the periods of all writes as partitions of one dataset.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        df = reader.schema(StructType([*self._schema]).add(_PERIOD, "integer")).parquet(
            *paths
        )
        return df.filter(predicate(col(_PERIOD))).drop(_PERIOD)


def open_table(spark: SparkSession, path: str) -> Table | DatePartitionedTable:
    """Open a table, inferring its type from its layout markers."""
    markers = filesystem.glob(spark, path, f"{_LAYOUT}/*")
    match [marker.rpartition("/")[2].split(".", 1) for marker in markers]:
        case []:
            return Table(spark, path)
        case [["date", column]]:
            return DatePartitionedTable(spark, path, column)
        case key_markers:
            return KeyedTable(spark, path, [column for _, column in key_markers])
