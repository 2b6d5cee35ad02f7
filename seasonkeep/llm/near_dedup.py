"""Near-duplicate detection with MinHash LSH, Bayesian pruning and exact shingle set verification.

Documents with identical shingle sets are deduplicated first. Rather than enumerating every pair
in an LSH bucket, matching runs in two passes:

1. Compare each bucket member with the bucket's pivot (its most central member). This is linear
   and connects even very large clusters of near duplicates.
2. If a bucket's non-pivot members still span multiple components, compare those outside the
   largest component with all the others, skipping pairs that share an earlier bucket. This
   recovers the links missed by the first pass.

Both passes partition the work into tiles, each a pair of bounded-size blocks of documents. Tiles
are screened using signatures only. Texts are joined only for the remaining candidates, and only
links that merge two components are emitted.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    struct,
)

from seasonkeep.llm.arrays import distinct, to_list_array
from seasonkeep.llm.components import connected_components
from seasonkeep.llm.corpus import (
    DOC_TYPE,
    doc_key,
    doc_id_from_key,
    keyed_texts,
    salted_join,
    lookup_texts,
    unused_column_name,
)
from seasonkeep.llm.minhash import MinHash
from seasonkeep.llm.tasks import Columns, map_blocks, map_groups
from seasonkeep.llm.words import text_bytes
from seasonkeep.sources.scratch import stored

# Target shingles per block. A fixed per-document overhead also bounds the documents per block.
BLOCK_SHINGLES = 1 << 18
_SHINGLES_PER_DOC = 1 << 10
_TILE_TYPE = "struct<group: long, low: long, high: long>"


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id
    in the connected component (nulls last), and that document is marked as ``kept``. Null texts
    and texts without words never match. Duplicate rows get the same result. Other columns are
    ignored, and empty input produces an empty result.
    """
    return _assign_components(docs, minhash).select(
        doc_id_from_key(col("doc")).alias("doc_id"),
        "n_shingles",
        doc_id_from_key(col("root")).alias("component_id"),
        (col("doc") == col("root")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicates``, preserving all columns."""
    key_col = unused_column_name(docs)
    duplicates = (
        _assign_components(docs, minhash)
        .filter("doc != root")
        .select(col("doc").alias(key_col))
    )
    keyed_docs = docs.withColumn(key_col, doc_key()).dropDuplicates([key_col])
    return keyed_docs.join(
        stored(duplicates.distinct(), "surplus"), key_col, "left_anti"
    ).drop(key_col)


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``doc``, ``n_shingles`` and the component ``root`` for each input row."""
    sketches = map_blocks(
        keyed_texts(docs),
        lambda block: [block["doc"], *minhash.sketch(block["text"])],
        f"doc {DOC_TYPE}, n_shingles long, digest binary, signature binary, buckets array<long>",
    )
    sketches = stored(sketches, "sketches")
    representative = F.min(struct("doc", "n_shingles", "signature", "buckets")).alias(
        "first"
    )
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative)
        .select("digest", "first.*")
    )
    shingle_sets = stored(shingle_sets, "sets")

    roots = _with_roots(
        shingle_sets.select("digest", "doc"),
        _cluster_shingle_sets(docs, shingle_sets, minhash),
    ).drop("doc")
    assignments = salted_join(
        sketches.select("doc", "n_shingles", "digest"), roots, "digest", how="left"
    )
    return assignments.select(
        "doc", "n_shingles", coalesce("root", "doc").alias("root")
    )


def _cluster_shingle_sets(
    docs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute the connected components of the distinct shingle sets."""
    non_pivots = _non_pivot_members(shingle_sets)
    texts = lookup_texts(
        docs, non_pivots.select(explode(array("doc", "pivot")).alias("doc"))
    )

    components = connected_components(
        _find_verified_links(_pivot_groups(non_pivots), shingle_sets, texts, minhash)
    )
    unresolved = _cross_component_buckets(non_pivots, components)
    if unresolved.isEmpty():
        return components
    return connected_components(
        components.union(_find_verified_links(unresolved, shingle_sets, texts, minhash))
    )


def _non_pivot_members(shingle_sets: DataFrame) -> DataFrame:
    """Return the non-pivot members of each multi-document bucket, with the bucket's ``pivot``.

    The pivot is the member whose buckets have the largest total size. In a cluster of edited copies
    this is the text closest to the original, which the others resemble more than each other.
    """
    members = shingle_sets.select(
        explode("buckets").alias("bucket"), "doc", "n_shingles"
    )
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("doc"))
    scored_members = stored(
        salted_join(members, bucket_sizes, "bucket").withColumn("company", centrality),
        "buckets",
    )
    pivots = scored_members.groupBy("bucket").agg(
        F.max(struct("company", "doc"))["doc"].alias("pivot")
    )
    non_pivots = salted_join(
        scored_members.select(*members.columns), pivots, "bucket"
    ).filter("doc != pivot")
    return stored(non_pivots, "followers")


def _with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc"), "doc", "left")
    return joined.withColumn("root", coalesce("root", "doc"))


def _pivot_groups(non_pivots: DataFrame) -> DataFrame:
    """Build one group per pivot, so each pivot-member pair is compared once across all buckets."""
    members = non_pivots.selectExpr(
        "xxhash64(pivot) AS group",
        "stack(2, doc, n_shingles, false, pivot, 0L, true) AS (doc, n_shingles, probes)",
    )
    return stored(members.distinct().withColumn("root", col("doc")), "stars")


def _cross_component_buckets(non_pivots: DataFrame, components: DataFrame) -> DataFrame:
    """Build a group per multi-component bucket; members outside its largest component are probes."""
    members = non_pivots.select(col("bucket").alias("group"), "doc", "n_shingles")
    members = stored(_with_roots(members, components), "members")
    largest_components = (
        members.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            count("*").alias("roots"),
        )
        .filter("roots > 1")
    )
    unresolved = salted_join(members, largest_components, "group").withColumn(
        "probes", expr("root != largest")
    )
    return stored(unresolved.drop("largest", "roots"), "unsettled")


def _find_verified_links(
    groups: DataFrame, shingle_sets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified links that transitively connect each probe to all matches in its group."""
    candidates = map_groups(
        _build_tiles(groups, shingle_sets.select("doc", "signature", "buckets")),
        "tile",
        partial(_screen_tile, minhash),
        f"tile {_TILE_TYPE}, doc {DOC_TYPE}, component long, seat int, partners array<int>",
    )
    return map_groups(
        salted_join(stored(candidates, "survivors"), texts, "doc"),
        "tile",
        partial(_verify_tile, minhash),
        f"one {DOC_TYPE}, other {DOC_TYPE}",
    )


def _build_tiles(groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks and pair each probe block with every block."""
    block_fraction = f"(n_shingles + {_SHINGLES_PER_DOC}) / {BLOCK_SHINGLES}"
    group_sizes = groups.groupBy("group").agg(
        expr(f"ceil(sum(if(probes, {block_fraction}, 0)))").alias("probe_blocks"),
        expr(f"ceil(sum(if(probes, 0, {block_fraction})))").alias("other_blocks"),
        count_if("probes").alias("probers"),
    )
    block_expr = """if(probes, pmod(xxhash64(doc), probe_blocks),
                  probe_blocks + pmod(xxhash64(doc), other_blocks))"""
    paired_block_expr = (
        "explode(sequence(0L, probe_blocks + if(probes, other_blocks, 0) - 1))"
    )
    return (
        salted_join(groups, group_sizes, "group")
        .join(sketches, "doc")
        .selectExpr("*", f"{block_expr} AS block", f"{paired_block_expr} AS opposite")
        .filter("block != opposite OR probers > 1")
        .selectExpr(
            "struct(group, least(block, opposite) low, greatest(block, opposite) high) AS tile",
            "block <= opposite AS on_left",
            "block >= opposite AS on_right",
            "xxhash64(root) AS component",
            "doc",
            "signature",
            "slice(buckets, 1, greatest(array_position(buckets, group) - 1, 0)) AS earlier_buckets",
        )
    )


def _screen_tile(minhash: MinHash, tile: pa.RecordBatch) -> Columns:
    """Return the tile's documents that are in a candidate pair, with their partners' row indices."""
    on_left, on_right = (np.asarray(tile[side]) for side in ("on_left", "on_right"))
    component_ids = tile["component"].to_numpy()
    compare = np.less if (on_left & on_right).any() else np.not_equal
    left, right = np.nonzero(
        compare.outer(component_ids, component_ids) & np.outer(on_left, on_right)
    )
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), dtype=np.uint8)
    left, right = minhash.plausible_pairs(
        signatures.reshape(tile.num_rows, -1), left, right
    )
    earlier_buckets = (
        tile["earlier_buckets"].flatten().to_numpy().reshape(tile.num_rows, -1)
    )
    is_first_collision = (earlier_buckets[left] != earlier_buckets[right]).all(axis=1)
    left = left[is_first_collision]
    right = right[is_first_collision]
    row_indices = distinct(np.concatenate([left, right]))
    partners = to_list_array(left, right, tile.num_rows).take(row_indices)
    return [
        *tile.select(["tile", "doc", "component"]).take(row_indices).columns,
        row_indices,
        partners,
    ]


def _verify_tile(minhash: MinHash, tile: pa.RecordBatch) -> Columns:
    """Return a spanning forest of the tile's verified links, skipping already connected pairs."""
    row_by_original_index = {
        original_index: row
        for row, original_index in enumerate(tile["seat"].to_pylist())
    }
    texts = text_bytes(tile["text"])
    get_shingles = cache(lambda row: minhash.shingles(texts[row]))
    component_ids = tile["component"].to_numpy().copy()
    links = []
    for left, partners in enumerate(tile["partners"].to_pylist()):
        for right in map(row_by_original_index.get, partners):
            is_cross_component = component_ids[left] != component_ids[right]
            if is_cross_component and minhash.are_linked(
                get_shingles(left), get_shingles(right)
            ):
                component_ids[component_ids == component_ids[right]] = component_ids[
                    left
                ]
                links.append((left, right))
    return [
        tile["doc"].take(endpoints)
        for endpoints in np.array(links, dtype=np.int64).reshape(-1, 2).T
    ]
