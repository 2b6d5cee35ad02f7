"""Document keys, and helpers for joining per-document results back to input rows.

All operators follow the same rules:

- Null text is treated as an empty string. Texts are never truncated.
- A *document* is an (id, text) pair. Duplicate rows are one document, and each row gets its
  result. Rows with the same id but different texts are separate documents, ordered by text hash.
- Ids are integers. A null id maps to the largest 64-bit integer, so it sorts last.
- Other columns are never read. An operator that returns its input columns overwrites those that
  share a name with a result column, and passes the rest through regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from seasonkeep.functions.sampling import sampling_hash
from seasonkeep.operators.skew import Slices, broadcast_if_small
from seasonkeep.sources.scratch import Store, stored

DOC_TYPE = "struct<id: long, text_hash: long>"
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_NULL_ID = 2**63 - 1
# One row can represent a whole text, so hot keys are split much more finely than for narrow tables.
_MIN_SLICE_ROWS = 16


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def doc_key() -> Column:
    """Build a ``DOC_TYPE`` key that identifies a row's document and sorts by id."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID))
    return struct(doc_id.alias("id"), xxhash64(text_or_empty()).alias("text_hash"))


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a ``doc_key``."""
    return nullif(key["id"], lit(_NULL_ID))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``doc`` and ``text`` columns for every row."""
    return docs.select(doc_key().alias("doc"), text_or_empty().alias("text"))


def uniform_hash(key: Column | str, purpose: str) -> Column:
    """Hash a key to a deterministic value in [0, 1) for reproducible sampling."""
    return shiftrightunsigned(sampling_hash(key, purpose), 11) / 2.0**53


def hot_keys(df: DataFrame, *keys: str) -> Slices:
    """Find the keys of a materialised table that have too many rows for one task."""
    return Slices.measure(df, keys, min_rows=_MIN_SLICE_ROWS)


def salted_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join two tables, salting the hot keys of ``left``, which should be cheap to scan."""
    return hot_keys(left, *keys).join(left, right, how)


def lookup_texts(
    docs: DataFrame, doc_keys: DataFrame, store: Store = stored
) -> DataFrame:
    """Materialise ``doc`` and ``text``, with one row per distinct ``doc`` in ``doc_keys``."""
    keys = broadcast_if_small(store(doc_keys.select("doc").distinct(), "wanted"))
    return store(
        keyed_texts(docs).join(keys, "doc", "left_semi").dropDuplicates(["doc"]),
        "texts",
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` on the document key and add columns derived from them.

    ``results`` must have at most one row per ``doc``. ``build_columns`` receives that row as a
    struct, or null if unmatched. Only duplicate rows can skew this join, and Spark splits those
    partitions automatically.
    """
    temp_name = unused_column_name(docs)
    result_col = col(temp_name)
    # Results contain arrays, so a small file does not guarantee a safe broadcast. A shuffle hash
    # join avoids sorting the texts.
    packed = results.select(struct("*").alias(temp_name)).hint("shuffle_hash")
    conditions = [
        doc_key()[field] == result_col["doc"][field] for field in ("id", "text_hash")
    ]
    return (
        docs.join(packed, conditions, "left")
        .withColumns(dict(build_columns(result_col)))
        .drop(temp_name)
    )
