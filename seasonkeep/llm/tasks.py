"""Helpers for running NumPy code over each partition's texts in bounded-size blocks."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seasonkeep.llm.arrays import run_starts
from seasonkeep.llm.corpus import unused_column_name, text_or_empty

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_BYTES = 1 << 19
_ROW_BYTES = 128
_CHUNK_CELLS = 4096
_MAX_RECENT_DOCS = 1 << 16


def iter_text_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield whole rows in blocks of about 512 KiB of ``text``, sized to fit in the CPU cache."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        starts = run_starts(np.cumsum(sizes) // _BLOCK_BYTES).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def drop_recent_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Drop rows whose ``doc`` key was seen recently. Like a combiner, this may miss duplicates."""
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        if len(seen) > _MAX_RECENT_DOCS:
            seen.clear()
        keys = zip(*(field.to_pylist() for field in batch["doc"].flatten()))
        if unseen := {key: row for row, key in enumerate(keys) if key not in seen}:
            seen.update(unseen)
            yield batch.take(list(unseen.values()))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield its output columns in schema order."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (_batch(columns, arrow_schema) for columns in func(batches)),
        schema,
    )


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of a DataFrame that has a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_blocks(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(
            _batch(func(group.combine_chunks().to_batches()[0]), arrow_schema)
        )

    return df.groupBy(key).applyInArrow(apply, schema)


def map_batched_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but pass ``func`` many small groups at once, sorted by numeric keys."""

    def process_groups(batches: Batches) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            if last_group_start := run_starts(*(batch[key].to_numpy() for key in keys))[
                -1
            ]:
                yield func(
                    pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
                )
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield func(pa.concat_batches(buffered))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes for each text to ``docs``, without a shuffle."""
    _limit_arrow_batch_size(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def measure_texts(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        results = [
            _batch(func(block["text"]), arrow_schema).to_struct_array()
            for block in blocks
        ]
        return pa.concat_arrays(results)

    temp_col = unused_column_name(docs)
    # Mark the UDF nondeterministic, or Spark re-evaluates it for each filter on its output.
    result_df = docs.withColumn(
        temp_col, measure_texts.asNondeterministic()(text_or_empty())
    )
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` computes for each partition.

    The vectors are reduced chunk by chunk on the executors, so the driver collects a single vector
    regardless of the number of partitions.
    """

    def compute_chunks(batches: Batches) -> Iterator[Columns]:
        vector = func(batches).astype(np.float64).ravel()
        for start in range(0, size, _CHUNK_CELLS):
            if (cells := vector[start : start + _CHUNK_CELLS]).any():
                yield [start // _CHUNK_CELLS], [cells.tobytes()]

    def sum_chunks(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for chunk, cells in _iter_chunks(batches):
            sums[chunk] = sums.get(chunk, 0) + cells
        yield list(sums), [cells.tobytes() for cells in sums.values()]

    schema = "chunk int, cells binary"
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_reducers = min(shuffle_partitions, math.ceil(size / _CHUNK_CELLS))
    partials = map_partitions(df, compute_chunks, schema).repartitionById(
        num_reducers, col("chunk") % num_reducers
    )
    total = np.zeros(size)
    for chunk, cells in _iter_chunks(
        map_partitions(partials, sum_chunks, schema).toArrow().to_batches()
    ):
        total[chunk * _CHUNK_CELLS :][: len(cells)] = cells
    return total


def _iter_chunks(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        yield from zip(
            batch["chunk"].to_pylist(), map(np.frombuffer, batch["cells"].to_pylist())
        )


def _batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless a limit is already configured.

    Spark defaults to 64 MB, and several copies of each batch are held off-heap on the executor.
    """
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, "4m")
