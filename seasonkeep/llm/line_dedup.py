"""Deduplicate lines shared by many documents, using only built-in Spark functions.

Line hashes are range-partitioned and sorted by hash, document and position, so a single pass over
each group sees the document that keeps the line first. The result is a bitmap per document rather
than text, and the bitmap is applied where the text is read.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    flatten,
    get,
    getbit,
    lag,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from seasonkeep.functions.expressions import prevent_inlining
from seasonkeep.llm.corpus import (
    ASCII_WHITESPACE,
    hot_keys,
    keyed_texts,
    text_or_empty,
    join_doc_results,
)
from seasonkeep.sources.scratch import stored

_WORD_BITS = 64


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove shared lines from ``text`` and add ``n_lines`` and ``n_dropped`` columns.

    Lines are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_chars`` code points and occurs under at least
    ``min_docs`` distinct ids, its lines are dropped everywhere except under the largest such id.

    No rows are dropped, even if all their lines are. A null or empty text counts as one empty line
    and is unchanged. Duplicate rows count once and get the same text; null sorts as the largest id.
    Other columns pass through, and empty input returns no rows.
    """

    def build_output_columns(doc_result: Column) -> dict[str, Column]:
        bitmap = doc_result["keep_bitmap"]
        kept_lines = transform(
            array(_split_lines()), lambda lines: _apply_keep_bitmap(lines, bitmap)
        )[0]
        return {
            "text": when(bitmap.isNotNull(), array_join(kept_lines, "\n")).otherwise(
                col("text")
            ),
            "n_lines": size(_split_lines()).cast("long"),
            "n_dropped": coalesce(doc_result["n_dropped"], lit(0)),
        }

    return join_doc_results(
        docs,
        stored(build_keep_bitmaps(docs, min_chars, min_docs), "bitmaps"),
        build_output_columns,
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``doc``, ``n_dropped`` and ``keep_bitmap`` for each document with lines to drop.

    The bitmap has one bit per line, set if the line is kept. It is sparse: only the 64-bit words
    that are not all ones are stored, each with the index of its ``first_line``.
    """
    position = col("position")
    bitmap_words = (
        _find_lines_to_drop(_line_hashes(docs, min_chars), min_docs)
        .groupBy("doc", (position - position % _WORD_BITS).alias("first_line"))
        .agg(expr(f"bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("dropped"))
    )
    keep_word = struct("first_line", bitwise_not("dropped").alias("bits"))
    return bitmap_words.groupBy("doc").agg(
        F.sum(bit_count("dropped")).alias("n_dropped"),
        sort_array(collect_list(keep_word)).alias("keep_bitmap"),
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit hash, document and position of each line key that meets ``min_chars``."""
    lines = keyed_texts(docs).select(
        "doc", posexplode(_split_lines()).alias("position", "line")
    )
    keys = lines.select(
        "doc", "position", prevent_inlining(btrim("line", lit(ASCII_WHITESPACE)), "key")
    )
    # For ASCII input, lower() is equivalent to translate() and much faster.
    lowercased = when(octet_length("key") == length("key"), lower("key")).otherwise(
        translate("key", string.ascii_uppercase, string.ascii_lowercase)
    )
    line_hash = unhex(substring(sha2(lowercased, 256), 1, 32)).alias("line_hash")
    eligible_keys = keys.filter(length("key") >= min_chars)
    return stored(eligible_keys.select(line_hash, "doc", "position"), "line-hashes")


def _find_lines_to_drop(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return the document and position of each line to drop.

    To handle skew, a hot hash is split across several window partitions, even if most of its lines
    belong to one id. No partition then sees every document, so the distinct document count and the
    largest id come from a separate aggregation.
    """
    salting = hot_keys(lines, "line_hash")
    window = Window.partitionBy(*salting.columns).orderBy(desc("id"), "position")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_stats = (
        salting.assign(lines.withColumn("id", col("doc.id")))
        .repartitionByRange(*salting.columns)
        .withColumns(
            {
                "owner": first("id").over(window),
                "opens_doc": ~lag("id").over(window).eqNullSafe(col("id")),
            }
        )
        .withColumn("holders", count_if("opens_doc").over(unbounded_window))
    )
    if salting.any_hot:
        hot_key_stats = (
            lines.filter(salting.is_hot())
            .groupBy("line_hash")
            .agg(F.max("doc.id").alias("last"), count_distinct("doc.id").alias("total"))
        )
        line_stats = line_stats.join(
            broadcast(hot_key_stats), "line_hash", "left"
        ).withColumns(
            {
                "owner": coalesce("last", "owner"),
                "holders": coalesce("total", "holders"),
            }
        )
    return line_stats.filter(f"holders >= {min_docs} AND id != owner").select(
        "doc", "position"
    )


def _apply_keep_bitmap(lines: Column, bitmap: Column) -> Column:
    """Filter ``lines`` by a sparse bitmap, keeping any line not covered by a stored word."""

    def filter_segment(word: Column, index: Column) -> Column:
        stop = coalesce(get(bitmap, index + 1)["first_line"], size(lines))
        return F.filter(
            F.slice(lines, word["first_line"] + 1, stop - word["first_line"]),
            lambda _, bit: when(bit < _WORD_BITS, getbit(word["bits"], bit)).otherwise(
                1
            )
            == 1,
        )

    leading_lines = F.slice(lines, 1, bitmap[0]["first_line"])
    return concat(leading_lines, flatten(transform(bitmap, filter_segment)))
