"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each partition starts with a run of digests. In every round the partitions form merge groups
``fan_in`` times larger than before, as in a binomial tree. Each merge group range-partitions its
runs by digest, and each partition merges what it receives into one sorted run with one entry per
text. Since a merged run stays distributed over its merge group, no task ever holds the root of the
tree. A task exchanges data with at most ``fan_in`` others per round, and the first round reduces
any number of duplicates to one entry per merge group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from seasonkeep.errors import SeasonkeepError
from seasonkeep.llm.corpus import (
    ASCII_WHITESPACE,
    doc_id_from_key,
    keyed_texts,
    salted_join,
    lookup_texts,
)
from seasonkeep.sources.scratch import stored

_IDENTITY = ("text_sha256", "witness")
_RANGE_DIGITS = 8


class DigestCollisionError(SeasonkeepError):
    """Raised when different texts collide on both hashes, so one would be wrongly dropped."""


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. The row with the longest original text is kept; ties go to the
    smallest id, with nulls last. Identical rows all count in ``group_size``, and exactly one row of
    each group is ``kept``. Other columns are ignored, and empty input returns no rows.

    At every level, entries merge only if both the SHA-256 and a second, independent hash match.
    With ``compare_texts``, the texts of the final groups are also re-read and compared byte by byte.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = keyed_texts(docs).select(
        "doc", length("text").alias("size"), _text_without_whitespace()
    )
    sort_key = struct(
        (-col("size")).alias("shortness"),
        "doc",
        monotonically_increasing_id().alias("row"),
    )
    entries = stored(texts.select(*_identity(), sort_key.alias("entry")), "digests")
    groups = stored(merge_runs(entries, fan_in).filter("group_size > 1"), "copies")
    if compare_texts:
        duplicates = salted_join(entries, groups, *_IDENTITY, how="left_semi").select(
            "entry.doc"
        )
        _check_digest_collisions(lookup_texts(docs, duplicates))

    canonical = coalesce("keeper", "entry")
    return salted_join(entries, groups, *_IDENTITY, how="left").select(
        doc_id_from_key(col("entry.doc")).alias("doc_id"),
        doc_id_from_key(canonical["doc"]).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical == col("entry")).alias("kept"),
        "text_sha256",
    )


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Group by both hashes, returning the minimum ``entry`` as ``keeper`` and the ``group_size``."""
    width = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = entries.select(
        (spark_partition_id() % width).alias("member"),
        *_IDENTITY,
        col("entry").alias("keeper"),
        lit(1).alias("group_size"),
    )
    merge_group_size = 1
    while True:
        merge_group_size *= fan_in
        runs = (
            runs.withColumn("member", _range_owner(merge_group_size, width))
            .repartitionById(width, "member")
            .sortWithinPartitions("member", *_IDENTITY)
            .groupBy("member", *_IDENTITY)
            .agg(
                F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
            )
        )
        if merge_group_size >= width:
            return runs.drop("member")


def _range_owner(merge_group_size: int, width: int) -> Column:
    """Return the partition in an entry's merge group that owns its digest range."""
    first_partition = col("member") - col("member") % merge_group_size
    n_members = least(lit(merge_group_size), width - first_partition)
    prefix = conv(substring("text_sha256", 1, _RANGE_DIGITS), 16, 10).cast("long")
    return (first_partition + shiftright(prefix * n_members, 4 * _RANGE_DIGITS)).cast(
        "int"
    )


def _text_without_whitespace() -> Column:
    return regexp_replace("text", f"[{ASCII_WHITESPACE}]+", "").alias("squeezed")


def _identity() -> list[Column]:
    return [
        sha2("squeezed", 256).alias("text_sha256"),
        xxhash64("squeezed").alias("witness"),
    ]


def _check_digest_collisions(duplicates: DataFrame) -> None:
    texts_differ = (F.min("squeezed") != F.max("squeezed")).alias("differ")
    groups = (
        duplicates.select(_text_without_whitespace())
        .groupBy(*_identity())
        .agg(texts_differ)
    )
    if colliding_digest := groups.filter("differ").agg(F.min("text_sha256")).first()[0]:
        raise DigestCollisionError(
            f"different texts share the digest {colliding_digest}"
        )
