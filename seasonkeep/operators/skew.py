"""Skew handling for joins and windows on hot keys, such as a house account.

Aggregations are unaffected because Spark partially aggregates before the shuffle, but joins and
windows send all rows of a key to one task. ``Slices`` detects hot keys and splits each into slices
that are shuffled separately. Slice boundaries come from a sample; they affect only the balance
between tasks, never the results.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from seasonkeep.functions.behaviour import indicator
from seasonkeep.functions.expressions import prevent_inlining, quoted

SLICE = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.seasonkeep.minSliceRows"
MAX_SLICE_ROWS_SETTING = "spark.seasonkeep.maxSliceRows"
MAX_BROADCAST_ROWS_SETTING = "spark.seasonkeep.maxBroadcastRows"

_MIN_SLICE_ROWS = 10_000
_MAX_SLICE_ROWS = 1_000_000
_MAX_BROADCAST_ROWS = 200_000
_SLICES_PER_PARTITION = 8
_MAX_EVEN_SLICES = 20_000
_SAMPLES_PER_SLICE = 32
# A key is hot if it fills at least this many slices (1.5 average shuffle partitions).
_HOT_KEY_SLICES = 12
# Tables of up to this many minimum-size slices fit in one task, so sampling is skipped.
_SMALL_TABLE_SLICES = 32
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Slices:
    """A plan for splitting a table's hot keys into slices. All other keys use slice 0.

    With ``order`` columns, hot keys are range-partitioned (ascending, nulls last), so a window
    can run per slice and the results can be merged. Otherwise, hot keys are salted.
    ``cuts`` maps each hot key to its ascending slice boundaries, each the start of a new slice.
    Keys and boundaries are JSON-encoded values of Spark types ``key_type`` and ``position_type``.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    cuts: dict[str, list[str]] = field(default_factory=dict)
    key_type: str = ""
    position_type: str = ""

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        min_rows: int | None = None,
        partitions: int | None = None,
    ) -> "Slices":
        """Detect hot keys by counting and then sampling ``df``, which should be cheap to read.

        The target slice size is about an eighth of a shuffle partition, clamped to the session's
        configured limits. ``min_rows`` lowers the minimum size for wide or expensive rows.
        Pass ``partitions`` if the shuffle will not use the session's partition count.
        """
        conf = df.sparkSession.conf
        max_slice_rows = int(conf.get(MAX_SLICE_ROWS_SETTING, str(_MAX_SLICE_ROWS)))
        min_slice_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
        min_slice_rows = min(min_slice_rows, min_rows or min_slice_rows, max_slice_rows)
        row_count = df.count()
        if row_count <= _SMALL_TABLE_SLICES * min_slice_rows:
            return cls(keys, order)

        partitions = partitions or int(conf.get("spark.sql.shuffle.partitions"))
        target_rows = row_count // min(
            _SLICES_PER_PARTITION * partitions, _MAX_EVEN_SLICES
        )
        slice_rows = min(max(min_slice_rows, target_rows), max_slice_rows)
        step = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = df.sample(step / slice_rows, seed=0).select(
            struct(*keys).alias("key"), _build_sort_key(order).alias("position")
        )
        boundaries = (
            _compute_range_boundaries(sample, step)
            if order
            else _compute_salt_boundaries(sample, step)
        )
        return cls(keys, order, boundaries, *[dtype for _, dtype in sample.dtypes])

    @property
    def any_hot(self) -> bool:
        """Whether any hot keys were detected."""
        return bool(self.cuts)

    @property
    def has_heavy_ties(self) -> bool:
        """Whether rows with the same key and sort values exceed the size of one slice."""
        has_duplicates = (
            len(set(bounds)) < len(bounds) for bounds in self.cuts.values()
        )
        return bool(self.order) and any(has_duplicates)

    @property
    def columns(self) -> list[str]:
        """The partitioning columns to use after ``assign`` or ``replicate``."""
        return [*self.keys, SLICE] if self.any_hot else list(self.keys)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self._hot_index() >= 0 if self.any_hot else lit(False)

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to one slice of its key."""
        if not self.any_hot:
            return df
        if self.order:
            return self._assign_by_position(df)
        # The partition ID spreads duplicate rows and, unlike rand(), is stable across task retries.
        salt = F.hash(*map(quoted, df.columns), spark_partition_id())
        slice_id = when(self.is_hot(), pmod(salt, self._last_slice() + 1))
        return df.withColumn(SLICE, coalesce(slice_id, lit(0)))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its key, for the other side of a join."""
        if not self.any_hot:
            return df
        return df.select(
            "*", explode(sequence(lit(0), self._last_slice())).alias(SLICE)
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join on ``keys``, splitting the hot keys of ``left``."""
        return (
            self.assign(left).join(self.replicate(right), self.columns, how).drop(SLICE)
        )

    def _hot_index(self) -> Column:
        hot_keys = _array_literal(self.cuts, self.key_type)
        return (array_position(hot_keys, struct(*self.keys)) - 1).cast("int")

    def _last_slice(self) -> Column:
        counts = _array_literal(
            [str(len(bounds)) for bounds in self.cuts.values()], "int"
        )
        return coalesce(get(counts, self._hot_index()), lit(0))

    def _assign_by_position(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs by counting the boundaries at or before each row's sort position.

        A binary search resolves one bit of the count per step. Each step is a separate projection
        because higher-order functions do not support code generation.
        """
        search_df = df.withColumns(
            {
                "_hot": self._hot_index(),
                "_position": _build_sort_key(self.order),
                "_bits": lit(0),
            }
        )
        for bit in reversed(range(max(map(len, self.cuts.values())).bit_length())):
            in_upper_half = get(get(self._cuts_deciding(bit), "_hot"), "_bits") <= col(
                "_position"
            )
            search_df = search_df.withColumn(
                "_bits", expr("2 * _bits") + indicator(in_upper_half)
            )
        return search_df.select(
            *map(quoted, df.columns), prevent_inlining(col("_bits"), SLICE)
        )

    def _cuts_deciding(self, bit: int) -> Column:
        """Return each hot key's binary search pivots for ``bit``, indexed by the higher bits."""
        pivots_per_key = [
            bounds[2**bit - 1 :: 2 ** (bit + 1)] for bounds in self.cuts.values()
        ]
        json_arrays = [f"[{','.join(pivots)}]" for pivots in pivots_per_key]
        return _array_literal(json_arrays, f"array<{self.position_type}>")


def _compute_range_boundaries(sample: DataFrame, step: int) -> dict[str, list[str]]:
    """Return every ``step``-th sampled position of each hot key, collecting one row per slice."""
    key_window = Window.partitionBy("key")
    ranked = sample.select(
        to_json("key", _MICROSECONDS),
        row_number().over(key_window.orderBy("position")).alias("rank"),
        to_json("position", _MICROSECONDS),
        count("*").over(key_window).alias("sampled"),
    )
    boundary_rows = ranked.filter(
        f"rank % {step} = 0 AND sampled >= {_HOT_KEY_SLICES * step}"
    ).collect()
    boundaries: dict[str, list[str]] = {}
    for key, _, position, _ in sorted(boundary_rows):
        boundaries.setdefault(key, []).append(position)
    return boundaries


def _compute_salt_boundaries(sample: DataFrame, step: int) -> dict[str, list[str]]:
    """Return placeholder boundaries for each hot key.

    Salting needs only the number of boundaries, so a count avoids moving a key's rows to one task.
    """
    hot_keys = (
        sample.groupBy("key").count().filter(f"count >= {_HOT_KEY_SLICES * step}")
    )
    key_counts = hot_keys.select(to_json("key", _MICROSECONDS), "count").collect()
    return {
        key: ["{}"] * (sample_count // step) for key, sample_count in sorted(key_counts)
    }


def _build_sort_key(order: Sequence[str]) -> Column:
    """Build a struct that sorts by the ``order`` columns with nulls last."""
    fields = [
        f"isnull({quoted(name)}) AS null_{index}, {quoted(name)} AS value_{index}"
        for index, name in enumerate(order)
    ]
    return expr(f"struct({', '.join(fields or ['0 AS unordered'])})")


def _array_literal(json_items: Iterable[str], item_type: str) -> Column:
    """Build a constant array from JSON values, which Spark parses once at planning time."""
    return from_json(
        lit(f"[{','.join(json_items)}]"), f"array<{item_type}>", _MICROSECONDS
    )


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check a single sample for keys that would be hot at the minimum slice size."""
    slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS))
    )
    step = min(_SAMPLES_PER_SLICE, slice_rows)
    sample = df.select(struct(*keys).alias("key")).sample(step / slice_rows, seed=0)
    return bool(_compute_salt_boundaries(sample, step))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``left``.

    AQE skew join handling applies only when both sides come directly from a shuffle, so it does
    not help when ``right`` is aggregated on the join keys, which is the usual case here.
    """
    return Slices.measure(left, keys).join(left, right, how)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count that gives about one maximum-size slice per partition.

    Return None if both the shuffle partition count and the default parallelism are sufficient.
    Spark sizes tasks by input bytes and cannot account for row fan-out within a task.
    """
    required = math.ceil(
        row_count / int(spark.conf.get(MAX_SLICE_ROWS_SETTING, str(_MAX_SLICE_ROWS)))
    )
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        required
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_keys(
    df: DataFrame, partitions: int | None, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, or leave the shuffle to the next step if ``partitions`` is None."""
    return df.repartition(partitions, *keys) if partitions else df


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast limit, which assumes narrow rows."""
    return row_count <= int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(_MAX_BROADCAST_ROWS))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` has few enough rows to broadcast, assuming they are narrow."""
    return fits_broadcast(df.sparkSession, df.count())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is within the broadcast row limit."""
    return broadcast(df) if is_broadcastable(df) else df


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    slices: Slices | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, broadcasting small key sets to avoid a shuffle.

    The salt hashes every column of ``df``, so prune columns first. Pass ``slices`` if already
    computed for ``df``. Large key sets are never broadcast, regardless of their size on disk.
    ``at_most`` is a known upper bound on the number of keys, which avoids a count.
    """
    if fits_broadcast(df.sparkSession, keys_df.count() if at_most is None else at_most):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    hinted_keys_df = keys_df.hint("merge")
    return (slices or Slices.measure(df, keys_df.columns)).join(
        df, hinted_keys_df, "left_semi"
    )
