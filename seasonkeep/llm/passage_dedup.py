"""Remove passages that are near-duplicates of a passage in an earlier document.

1. Compute the compact windows of each text: a min-hash and the interval of passages that share it.
2. Shuffle once by min-hash to link each window to the first and previous occurrence of that hash.
   This resolves most duplicates in linear time, regardless of how often a passage occurs.
3. Per document, combine the intervals of the linked windows across hash functions. Where enough
   of them overlap, merge those with the same source into a candidate.
4. Extract both excerpts of each candidate and verify the match by comparing their shingles.
   A candidate nested in a longer one is deferred, and skipped if a confirmed passage covers it.
5. In a span with enough matching min-hashes (a "stretch") but no confirmed match, other occurrences
   may have masked the source. Hash its minimum-length passages and match them exactly against
   those of all other stretches.
6. Compare each stretch that still has uncovered words with every distinct earlier stretch that
   could cover them. Look these up by its rarer shingles, at least one of which any such source must
   contain. Pairs are never materialized: a stretch is routed to the source blocks containing those
   shingles, and within a block a match counts only if it covers text that better matches do not.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from seasonkeep.llm.arrays import segment_offsets, distinct, concat_ranges, run_starts
from seasonkeep.llm.compact_windows import PassageMatchConfig
from seasonkeep.llm.corpus import (
    DOC_TYPE,
    hot_keys,
    doc_id_from_key,
    keyed_texts,
    salted_join,
    lookup_texts,
    uniform_hash,
    join_doc_results,
)
from seasonkeep.llm.source_block import SourceBlock
from seasonkeep.llm.tasks import (
    Batches,
    Columns,
    map_blocks,
    map_partitions,
    map_batched_groups,
    iter_text_blocks,
    drop_recent_duplicates,
)
from seasonkeep.llm.words import Words
from seasonkeep.operators.skew import SLICE, broadcast_if_small, is_broadcastable
from seasonkeep.sources.scratch import Store, stored, working_tables

_PAIR_SCHEMA = f"""doc {DOC_TYPE}, start int, stop int,
                   source {DOC_TYPE}, source_start int, source_stop int"""
_PASSAGE_SCHEMA = f"{_PAIR_SCHEMA}, similarity double, whole_start int, whole_stop int"
_SPAN = ("doc", "start", "stop")
_PLACE_TYPE = "struct<id: long, text_hash: long, start: int, size: int>"
_LINK_SCHEMA = f"""hot_hash long, slack int,
                   own {_PLACE_TYPE}, first {_PLACE_TYPE}, previous {_PLACE_TYPE}"""
# Fraction of documents sampled to detect hot min-hashes. Only affects load balancing.
_PROBED_SHARE = 0.02
# Approximate size of the text on each side of a tile.
_TILE_BYTES = 1 << 18


def find_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return one row per repeated passage and earlier document it was confirmed against.

    The columns are ``doc_id``, ``start``, ``stop``, ``source_id``, ``source_start``,
    ``source_stop`` and ``similarity``. Positions are UTF-8 byte offsets, and a document's
    passages may overlap. See ``drop_repeated_passages`` for the matching rules.
    """
    first_segments = _find_passages(docs, rule).filter("start = whole_start")
    return first_segments.select(
        doc_id_from_key(col("doc")).alias("doc_id"),
        "start",
        col("whole_stop").alias("stop"),
        doc_id_from_key(col("source")).alias("source_id"),
        "source_start",
        "source_stop",
        "similarity",
    )


def drop_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``n_cuts``, ``cut_bytes`` and ``source_ids``.

    Words are split on ASCII whitespace, with A-Z lowercased. A passage is kept in the document with
    the smallest id (nulls last); repeats within a document are ignored. Texts that are null or
    shorter than a passage are unchanged. No rows are dropped, and identical rows count as one
    document, not as duplicates of each other. Other columns pass through; empty input gives empty
    output. A long insertion inside a repeated passage is kept, and the parts around it are removed.
    """
    preceding_rows = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = _find_passages(docs, rule).withColumn(
        "reach", F.max("stop").over(preceding_rows)
    )
    is_new_cut = col("reach").isNull() | (col("start") > col("reach"))
    gap = struct(coalesce("reach", lit(0)).alias("start"), col("start").alias("stop"))
    cuts = passages.groupBy("doc").agg(
        sort_array(collect_list(when(is_new_cut, gap))).alias("gaps"),
        F.max("stop").alias("last_stop"),
        sort_array(collect_set(doc_id_from_key(col("source")))).alias("source_ids"),
    )
    return join_doc_results(docs, stored(cuts, "cuts"), _apply_cuts)


def _excerpt(start: Column, stop: Column) -> Column:
    return substring(col("text").cast("binary"), start + 1, stop - start).cast("string")


def _apply_cuts(cuts: Column) -> dict[str, Column]:
    gaps = cuts["gaps"]
    retained_text = array_join(
        transform(gaps, lambda gap: _excerpt(gap["start"], gap["stop"])), ""
    )
    tail = _excerpt(cuts["last_stop"], octet_length("text"))
    cut_bytes = aggregate(
        gaps, cuts["last_stop"], lambda acc, gap: acc - gap["stop"] + gap["start"]
    )
    return {
        "text": coalesce(concat(retained_text, tail), "text"),
        "n_cuts": coalesce(array_size(gaps), lit(0)).cast("long"),
        "cut_bytes": coalesce(cut_bytes, lit(0)).cast("long"),
        "source_ids": coalesce(cuts["source_ids"], array()),
    }


def _find_passages(docs: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return one row per segment to remove, with the bounds of its enclosing passage."""
    spark = docs.sparkSession
    with working_tables(spark) as outer_store:
        with working_tables(spark) as store:
            # The number of links per document is bounded by the document's length.
            candidates = map_batched_groups(
                _link_windows(docs, rule, store),
                ["id", "text_hash"],
                partial(_merge_intervals, rule),
                f"{_PAIR_SCHEMA}, waits boolean",
            )
            candidates = outer_store(candidates, "candidates")

        with working_tables(spark) as store:
            doc_keys = candidates.select(explode(array("doc", "source")).alias("doc"))
            texts = lookup_texts(docs, doc_keys, store)
            confirmed = store(
                _confirm_candidates(candidates.filter("NOT waits"), texts, rule),
                "passages",
            )
            deferred = _uncovered_spans(
                candidates.filter("waits AND doc != source"), confirmed
            )
            deferred = store(deferred, "candidates")
            confirmed = stored(
                confirmed.union(_confirm_candidates(deferred, texts, rule)), "passages"
            )

            # These stretches contain any source that is not the first occurrence of a matching min-hash.
            stretches = candidates.filter("doc = source").join(texts, "doc")
            excerpt = _excerpt(col("start"), col("stop")).alias("text")
            stretches = outer_store(stretches.select(*_SPAN, excerpt), "stretches")

        originals = stretches.groupBy("text").agg(F.min(struct(*_SPAN)).alias("first"))
        originals = outer_store(
            _repartition_spans(originals.select("first.*", "text")), "originals"
        )
        is_covered = "exists(cuts, cut -> cut.start <= start AND stop <= cut.stop)"
        unresolved = _with_cuts(stretches, confirmed).filter(f"NOT {is_covered}")
        unresolved = outer_store(_repartition_spans(unresolved), "unsettled")
        with working_tables(spark) as store:
            exact_matches = _find_missed_repeats(
                unresolved, originals, rule, store
            ).toDF(*confirmed.columns)
            confirmed = confirmed.union(stored(exact_matches, "passages"))
        unresolved = _repartition_spans(_with_cuts(unresolved.drop("cuts"), confirmed))
        with_ids = unresolved.withColumn("stretch", monotonically_increasing_id())
        unresolved = outer_store(with_ids, "unsettled")
        with working_tables(spark) as store:
            tiles = outer_store(
                _hidden_candidates(unresolved, originals, rule, store), "tiles"
            )
        near_matches = _confirm_tiles(tiles, unresolved, originals, rule)
        return confirmed.union(stored(near_matches, "passages"))


def _repartition_spans(spans: DataFrame) -> DataFrame:
    """Repartition across all cores, as Spark would size partitions by bytes, not by output rows."""
    spark = spans.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spans.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *_SPAN
    )


def _uncovered_spans(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the spans that are not contained in any passage of the same document."""
    bounds = passages.select("doc", "start", "stop").toDF("holder", "low", "high")
    return spans.join(
        bounds, expr("doc = holder AND low <= start AND stop <= high"), "left_anti"
    )


def _with_cuts(stretches: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``cuts``, the sorted bounds of the passages that overlap each stretch."""
    bounds = sort_array(collect_set(struct("start", "stop"))).alias("cuts")
    cuts = passages.groupBy("doc").agg(bounds).hint("shuffle_hash")
    overlapping = expr("filter(cuts, cut -> cut.start < stop AND start < cut.stop)")
    joined = stretches.join(cuts, "doc", "left")
    return joined.withColumn("cuts", coalesce(overlapping, array()))


def _find_missed_repeats(
    stretches: DataFrame, originals: DataFrame, rule: PassageMatchConfig, store: Store
) -> DataFrame:
    """Find unconfirmed minimum-length passages in the stretches that occur in an earlier original.

    A confirmed passage can also be a source, since its edits do not appear in its own source.
    """

    def hash_unconfirmed_passages(block: pa.RecordBatch) -> Columns:
        excerpts = _Excerpts(block["text"], block["start"], rule.min_words)
        is_uncovered = excerpts.lies_outside(block["cuts"])
        rows, positions, hashes = (
            column[is_uncovered] for column in excerpts.flattened()
        )
        return (
            block["doc"].take(rows),
            *excerpts.places(rows, positions, positions + 1),
            hashes,
        )

    # Deduplicate within each block before the shuffle, so a common passage does not cause skew.
    def hash_first_occurrences(block: pa.RecordBatch) -> Columns:
        block = block.take(np.lexsort(_span_keys(block)[::-1]))
        excerpts = _Excerpts(block["text"], block["start"], rule.min_words)
        rows, positions, hashes = excerpts.flattened()
        first_idx = np.sort(np.unique(hashes, return_index=True)[1])
        rows = rows[first_idx]
        positions = positions[first_idx]
        return (
            block["doc"].take(rows),
            *excerpts.places(rows, positions, positions + 1),
            hashes[first_idx],
        )

    schema = f"doc {DOC_TYPE}, start int, stop int, passage long"
    unconfirmed = store(
        map_blocks(stretches, hash_unconfirmed_passages, schema), "unexplained"
    )
    lookup_hashes = _store_lookup_table(unconfirmed.select("passage").distinct(), store)
    sources = map_blocks(originals, hash_first_occurrences, schema).join(
        lookup_hashes, "passage", "left_semi"
    )
    first_sources = sources.groupBy("passage").agg(F.min(struct(*_SPAN)).alias("first"))
    duplicates = salted_join(unconfirmed, first_sources, "passage").filter(
        "doc != first.doc"
    )
    return duplicates.select(*_SPAN, "first.*", lit(1.0), "start", "stop")


def _store_lookup_table(rows: DataFrame, store: Store) -> DataFrame:
    """Materialize a narrow per-hash lookup; hint a hash join to avoid sorting the other side."""
    rows = store(rows, "lookup")
    return broadcast(rows) if is_broadcastable(rows) else rows.hint("shuffle_hash")


def _span_keys(spans: pa.RecordBatch) -> list[np.ndarray]:
    """Return the sort keys of the spans: id, text hash and start offset."""
    return [column.to_numpy() for column in (*spans["doc"].flatten(), spans["start"])]


def _hidden_candidates(
    stretches: DataFrame, originals: DataFrame, rule: PassageMatchConfig, store: Store
) -> DataFrame:
    """Build tiles that pair each stretch with all earlier originals that could cover more of it."""

    def explode_shingles(block: pa.RecordBatch) -> Columns:
        excerpts = _Excerpts(block["text"], block["start"], rule.shingle_words)
        rows, positions, hashes = excerpts.flattened()
        return (
            block["stretch"].take(rows),
            block["doc"].field("id").take(rows),
            positions,
            hashes,
        )

    def compute_shingle_sets(block: pa.RecordBatch) -> Columns:
        excerpts = _Excerpts(block["text"], block["start"], rule.shingle_words)
        shingle_sets = [
            distinct(shingles).view(np.int64) for shingles in excerpts.shingles
        ]
        return *block.select(_SPAN).columns, shingle_sets

    span_schema = f"doc {DOC_TYPE}, start int, stop int"
    source_shingles = map_blocks(
        originals, compute_shingle_sets, f"{span_schema}, shingles array<long>"
    )
    source_shingles = source_shingles.select(
        *_SPAN, explode("shingles").alias("shingle")
    )
    shingle_stats = source_shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("doc.id").alias("first_id"),
        bit_xor(xxhash64(*_SPAN)).alias("holder_set"),
    )
    shared_shingles = (
        map_blocks(
            stretches,
            explode_shingles,
            "stretch long, id long, place int, shingle long",
        )
        .join(
            _store_lookup_table(shingle_stats.filter("holders > 1"), store), "shingle"
        )
        .filter("first_id <= id")
        .repartition("stretch")
        .groupBy("stretch")
        .agg(
            collect_list(struct("place", "holders", "first_id", "holder_set")).alias(
                "known"
            )
        )
    )
    with_stats = stretches.join(shared_shingles.hint("merge"), "stretch")
    probes = map_blocks(
        with_stats,
        partial(_select_probe_shingles, rule),
        f"{span_schema}, shingle long, first_id long",
    )
    probes = store(probes, "probes")
    sources = source_shingles.join(
        _store_lookup_table(probes.select("shingle", "first_id").distinct(), store),
        "shingle",
    )
    return _build_tiles(probes, sources, store)


def _select_probe_shingles(
    rule: PassageMatchConfig, stretches: pa.RecordBatch
) -> Columns:
    """Select each stretch's shingles for source lookup, keeping one per distinct set of sources."""
    excerpts = _Excerpts(stretches["text"], stretches["start"], rule.shingle_words)
    rows, positions, hashes = excerpts.flattened()
    is_uncovered = excerpts.has_word_outside(stretches["cuts"], rows, positions)
    shared_positions, *stats = (
        field.to_numpy() for field in stretches["known"].flatten().flatten()
    )
    shared_rows = stretches["known"].value_parent_indices().to_numpy()
    source_counts, first_ids, source_set_hashes = columns = np.zeros(
        (3, len(rows)), dtype=np.int64
    )
    columns[:, excerpts.bounds[shared_rows] + shared_positions] = stats
    selected = [rows[:0]]
    for idx in np.split(np.arange(len(rows)), excerpts.bounds[1:-1]):
        if is_uncovered[idx].any() and len(
            idx := idx[rule.probes(hashes[idx], source_counts[idx], is_uncovered[idx])]
        ):
            selected.append(
                idx[np.unique(source_set_hashes[idx], return_index=True)[1]]
            )
    probes = np.concatenate(selected)
    return (
        *stretches.select(_SPAN).take(rows[probes]).columns,
        hashes[probes],
        first_ids[probes],
    )


def _confirm_candidates(
    candidates: DataFrame, texts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    sides = candidates.selectExpr(
        "struct(*) AS pair",
        """stack(2, true, doc, start, stop, false, source, source_start, source_stop)
           AS (is_own, doc, start, stop)""",
    )
    excerpts = salted_join(sides, texts, "doc").select(
        "pair", "is_own", _excerpt(col("start"), col("stop")).alias("excerpt")
    )
    pairs = excerpts.groupBy("pair").agg(
        max_by("excerpt", "is_own").alias("text"),
        min_by("excerpt", "is_own").alias("other"),
    )
    pairs = pairs.select("pair.*", "text", "other")
    return map_blocks(pairs, partial(_verify_pairs, rule), _PASSAGE_SCHEMA)


def _build_tiles(probes: DataFrame, sources: DataFrame, store: Store) -> DataFrame:
    """Return one row per span, ``tile`` and side; only query-side rows have ``probes``.

    Both inputs have one row per span and ``shingle``. A query and a source that share a shingle
    are co-located in one tile.
    """
    # Sources whose shingles first appear in the same document tend to match the same stretches.
    source_spans = sources.groupBy(*_SPAN).agg(
        F.min("first_id").alias("family"), collect_list("shingle").alias("shingles")
    )
    source_spans = store(source_spans, "families")
    num_salts = coalesce("parts", lit(1))
    salt = pmod(xxhash64(*_SPAN), num_salts)
    source_spans = source_spans.join(
        _find_oversized_keys(source_spans, "family", store), "family", "left"
    )
    source_spans = source_spans.select(
        *_SPAN, "shingles", xxhash64("family", salt).alias("block")
    )

    block_shingles = source_spans.select("block", explode("shingles").alias("shingle"))
    inverted_index = block_shingles.groupBy("shingle").agg(
        sort_array(collect_set("block")).alias("blocks")
    )
    query_spans = (
        probes.join(store(inverted_index, "blocks").hint("merge"), "shingle")
        .groupBy(*_SPAN)
        .agg(
            collect_list("shingle").alias("probes"),
            array_distinct(flatten(collect_set("blocks"))).alias("blocks"),
        )
    )
    query_spans = store(
        query_spans.select(*_SPAN, "probes", explode("blocks").alias("block")), "askers"
    )

    skewed_blocks = _find_oversized_keys(query_spans, "block", store)
    query_spans = query_spans.join(skewed_blocks, "block", "left").withColumn(
        "band", salt
    )
    source_spans = source_spans.drop("shingles").join(skewed_blocks, "block", "left")
    source_spans = source_spans.withColumn(
        "band", explode(sequence(lit(0), num_salts - 1))
    )
    sides = query_spans.unionByName(source_spans, allowMissingColumns=True)
    return sides.select(xxhash64("block", "band").alias("tile"), *_SPAN, "probes")


def _find_oversized_keys(spans: DataFrame, key: str, store: Store) -> DataFrame:
    """Return keys with more than ``_TILE_BYTES`` of text and the number of ``parts`` each needs."""
    num_parts = ceil(F.sum(col("stop") - col("start")) / _TILE_BYTES).alias("parts")
    return broadcast_if_small(
        store(spans.groupBy(key).agg(num_parts).filter("parts > 1"), "sizes")
    )


def _confirm_tiles(
    tiles: DataFrame,
    stretches: DataFrame,
    originals: DataFrame,
    rule: PassageMatchConfig,
) -> DataFrame:
    # Use sort-merge joins: with array and text columns, a small file may be too large to broadcast.
    query_spans = (
        tiles.filter("probes IS NOT NULL").hint("merge").join(stretches, list(_SPAN))
    )
    source_spans = (
        tiles.filter("probes IS NULL").hint("merge").join(originals, list(_SPAN))
    )
    sides = query_spans.unionByName(source_spans, allowMissingColumns=True)
    return map_batched_groups(
        sides, ["tile"], partial(_verify_tiles, rule), _PASSAGE_SCHEMA
    )


def _compute_windows(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Compute the compact windows of each text.

    A window's passages begin within ``slack`` bytes of ``start`` and span ``size`` bytes in total.
    """

    def compute_block_windows(block: pa.RecordBatch) -> Columns:
        words = Words(block["text"])
        min_hashes, earliest, latest = rule.windows(words)
        order = np.argsort(earliest, kind="stable")
        earliest, latest = earliest[order], latest[order]
        rows = words.rows[earliest]
        starts = words.starts[earliest]
        return (
            min_hashes[order].view(np.int64),
            *block["doc"].take(rows).flatten(),
            starts - words.text_starts[rows],
            words.starts[latest] - starts,
            words.ends[latest + rule.min_words - 1] - starts,
        )

    # Hot-key detection samples documents, not rows, so it would miss a heavily duplicated row.
    def process_unique_docs(batches: Batches) -> Iterator[Columns]:
        return map(
            compute_block_windows, iter_text_blocks(drop_recent_duplicates(batches))
        )

    schema = "min_hash long, id long, text_hash long, start int, slack int, size int"
    return map_partitions(texts, process_unique_docs, schema)


def _link_windows(docs: DataFrame, rule: PassageMatchConfig, store: Store) -> DataFrame:
    """Link windows whose min-hash is in an earlier document to its first and previous occurrence."""
    texts = keyed_texts(docs)
    sampled = texts.filter(uniform_hash("doc", "hot passages") < _PROBED_SHARE)
    slices = hot_keys(
        store(_compute_windows(sampled, rule).select("min_hash"), "probe"), "min_hash"
    )

    # Spark sorts by a single numeric key much faster than by two.
    group_key = (
        col("min_hash").bitwiseXOR(col(SLICE)) if slices.any_hot else col("min_hash")
    )
    hot_hash = when(slices.is_hot(), col("min_hash"))
    windows = slices.assign(_compute_windows(texts, rule))
    windows = windows.withColumns({"group": group_key, "hot_hash": hot_hash}).drop(
        "min_hash", SLICE
    )
    linked = map_batched_groups(windows, ["group"], _link_window_groups, _LINK_SCHEMA)
    has_source = ~_in_same_document("first")
    linked = store(linked.filter(has_source | col("hot_hash").isNotNull()), "links")
    if slices.any_hot:
        first_occurrences = linked.groupBy("hot_hash").agg(
            F.min("first").alias("very_first")
        )
        linked = linked.join(broadcast(first_occurrences), "hot_hash", "left")
        linked = linked.withColumn("first", coalesce("very_first", "first"))
    previous = when(~_in_same_document("previous"), col("previous")).otherwise(
        col("first")
    )
    return linked.filter(has_source).select(
        "own.*", "slack", array_distinct(array("first", previous)).alias("sources")
    )


def _link_window_groups(windows: pa.RecordBatch) -> Columns:
    """Link each distinct window to the first and previous window in its group.

    Single-window groups are skipped unless hot. A group's first window is its own predecessor.
    """
    is_same_group = np.diff(windows["group"].to_numpy()) == 0
    is_shared = np.append(is_same_group, False) | np.append(False, is_same_group)
    windows = windows.filter(is_shared | np.asarray(windows["hot_hash"].is_valid()))
    locations = windows.select(["id", "text_hash", "start", "size"])
    keys = [column.to_numpy() for column in (windows["group"], *locations.columns)]
    order = np.lexsort(keys[::-1])
    current = order[run_starts(*(key[order] for key in keys))]
    group_starts = run_starts(keys[0][current])
    first = np.repeat(current[group_starts], np.diff(group_starts, append=len(current)))
    previous = np.roll(current, 1)
    previous[group_starts] = current[group_starts]
    linked = (
        locations.take(rows).to_struct_array() for rows in (current, first, previous)
    )
    return windows["hot_hash"].take(current), windows["slack"].take(current), *linked


def _in_same_document(location_col: str) -> Column:
    return expr(
        f"{location_col}.id = own.id AND {location_col}.text_hash = own.text_hash"
    )


def _merge_intervals(rule: PassageMatchConfig, links: pa.RecordBatch) -> Columns:
    """Merge linked windows into candidates; ``waits`` flags those nested in a longer candidate."""
    starts, sizes, slacks = (
        links[name].to_numpy() for name in ("start", "size", "slack")
    )
    doc_offsets = _group_offsets(links["id"].to_numpy(), links["text_hash"].to_numpy())
    lows = doc_offsets + starts
    highs = doc_offsets + starts + slacks
    sorted_lows = np.sort(lows)
    sorted_highs = np.sort(highs)
    overlap_counts = np.searchsorted(
        sorted_lows, sorted_lows, "right"
    ) - np.searchsorted(sorted_highs, sorted_lows)

    def has_min_overlap(min_count: int) -> np.ndarray:
        positions = sorted_lows[overlap_counts >= min_count]
        return np.searchsorted(positions, highs, "right") > np.searchsorted(
            positions, lows
        )

    # Where enough hashes match, also link the document to itself to mark the span as a stretch.
    link_idx = links["sources"].value_parent_indices().to_numpy()
    is_eligible = has_min_overlap(rule.min_agreeing)
    source_mask = is_eligible[link_idx]
    eligible_idx = np.flatnonzero(is_eligible)
    sources = pa.RecordBatch.from_struct_array(links["sources"].flatten()).filter(
        source_mask
    )
    link_idx = np.concatenate([link_idx[source_mask], eligible_idx])
    ids, hashes, source_starts, source_sizes = (
        np.concatenate([sources[name], links[name].take(eligible_idx)])
        for name in sources.schema.names
    )
    order = np.lexsort([starts[link_idx], hashes, ids, doc_offsets[link_idx]])
    link_idx = link_idx[order]
    ids = ids[order]
    hashes = hashes[order]
    starts, stops = starts[link_idx], (starts + sizes)[link_idx]
    pair_offsets = _group_offsets(doc_offsets[link_idx], ids, hashes)
    group_starts = np.flatnonzero(
        pair_offsets + starts > _exclusive_running_max(pair_offsets + stops)
    )

    link_idx = link_idx[group_starts]
    starts = starts[group_starts]
    stops = np.maximum.reduceat(stops, group_starts)
    nesting_order = np.lexsort([-stops, starts, doc_offsets[link_idx]])
    ends = np.where(
        order[group_starts] < sources.num_rows, doc_offsets[link_idx] + stops, 0
    )[nesting_order]
    return (
        links.select(["id", "text_hash"]).take(link_idx).to_struct_array(),
        starts,
        stops,
        pa.StructArray.from_arrays(
            [ids[group_starts], hashes[group_starts]], ["id", "text_hash"]
        ),
        np.minimum.reduceat(source_starts[order], group_starts),
        np.maximum.reduceat((source_starts + source_sizes)[order], group_starts),
        (ends <= _exclusive_running_max(ends))[np.argsort(nesting_order)],
    )


def _group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Offset each run of equal keys by more than any text position, so one sweep covers all runs."""
    return np.searchsorted(run_starts(*keys), np.arange(len(keys[0])), "right") << 32


def _exclusive_running_max(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.append(0, values))[:-1]


class _Excerpts:
    """Shingles for one side of a block of candidates, with their positions in the full texts."""

    def __init__(self, texts: pa.Array, offsets: pa.Array, shingle_words: int):
        self._words = Words(texts)
        self._last_word = shingle_words - 1
        self._shifts = offsets.to_numpy() - self._words.text_starts[:-1]
        first_word_idx, hashes = self._words.ngrams(shingle_words)
        self.bounds = np.searchsorted(first_word_idx, self._words.bounds)
        self.shingles = np.split(hashes, self.bounds[1:-1])
        self._firsts = first_word_idx
        self._hashes = hashes

    def flattened(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's row index, position within that row, and hash."""
        positions = concat_ranges(0, np.diff(self.bounds))
        return self._words.rows[self._firsts], positions, self._hashes.view(np.int64)

    def has_word_outside(
        self, spans: pa.Array, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return whether each given shingle has a word outside its row's sorted byte spans."""
        uncovered_cumsum = segment_offsets(self._reach(spans) < self._words.ends)
        first_word_idx = self._words.bounds[rows] + positions
        return (
            uncovered_cumsum[first_word_idx + self._last_word + 1]
            > uncovered_cumsum[first_word_idx]
        )

    def lies_outside(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of shingles not fully contained in any of their row's sorted byte spans."""
        return (
            self._reach(spans)[self._firsts]
            < self._words.ends[self._firsts + self._last_word]
        )

    def _reach(self, spans: pa.Array) -> np.ndarray:
        """For each word, return the maximum block-relative end of spans starting at or before it."""
        words = self._words
        row_offsets = spans.value_parent_indices().to_numpy() << 32
        lows, highs = (
            row_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
        )
        shifts = (words.rows << 32) + self._shifts[words.rows]
        max_ends = np.maximum.accumulate(np.append(0, highs))
        return max_ends[np.searchsorted(lows, words.starts + shifts, "right")] - shifts

    def places(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Columns:
        """Convert shingle ranges to start and stop byte offsets."""
        words = self._words
        base = self._words.bounds[rows]
        bounds = (
            words.starts[base + starts],
            words.ends[base + stops - 1 + self._last_word],
        )
        return [bound + self._shifts[rows] for bound in bounds]


def _verify_pairs(rule: PassageMatchConfig, pairs: pa.RecordBatch) -> Columns:
    doc_excerpts = _Excerpts(pairs["text"], pairs["start"], rule.shingle_words)
    source_excerpts = _Excerpts(
        pairs["other"], pairs["source_start"], rule.shingle_words
    )
    matches = [
        (row, row, *match)
        for row in range(pairs.num_rows)
        for match in rule.matches(
            doc_excerpts.shingles[row], source_excerpts.shingles[row]
        )
    ]
    return _matches_to_passages(
        matches, pairs["doc"], doc_excerpts, pairs["source"], source_excerpts
    )


def _verify_tiles(rule: PassageMatchConfig, spans: pa.RecordBatch) -> Columns:
    excerpts = _Excerpts(spans["text"], spans["start"], rule.shingle_words)
    is_uncovered = np.split(excerpts.lies_outside(spans["cuts"]), excerpts.bounds[1:-1])
    tiles = spans["tile"].to_numpy()
    is_query = np.asarray(spans["probes"].is_valid())
    ids, hashes, starts = _span_keys(spans)
    doc_keys = list(zip(ids.tolist(), hashes.tolist()))
    matches = []
    for rows in np.split(
        np.lexsort([starts, hashes, ids, tiles]), run_starts(tiles)[1:]
    ):
        source_rows = rows[~is_query[rows]]
        block = SourceBlock(rule, [excerpts.shingles[row] for row in source_rows])
        for row in rows[is_query[rows]]:
            hits = block.holding(spans["probes"][row].values.to_numpy().view(np.uint64))
            earlier_hits = hits[
                hits < bisect_left(source_rows, doc_keys[row], key=doc_keys.__getitem__)
            ]
            row_matches = block.matches(
                excerpts.shingles[row], earlier_hits, is_uncovered[row]
            )
            matches += [
                (row, source_rows[source_idx], *match)
                for source_idx, *match in row_matches
            ]
    return _matches_to_passages(matches, spans["doc"], excerpts, spans["doc"], excerpts)


def _matches_to_passages(
    matches: list[tuple],
    docs: pa.Array,
    doc_excerpts: _Excerpts,
    sources: pa.Array,
    source_excerpts: _Excerpts,
) -> Columns:
    """Convert matches to passage columns.

    Each match starts with its row indices into ``doc_excerpts`` and ``source_excerpts``.
    """
    *indices, similarity = np.array(matches).reshape(-1, 9).T
    rows, source_rows, starts, stops, whole_starts, whole_stops, *source_bounds = (
        np.array(indices, dtype=np.int64)
    )
    return (
        docs.take(rows),
        *doc_excerpts.places(rows, starts, stops),
        sources.take(source_rows),
        *source_excerpts.places(source_rows, *source_bounds),
        similarity,
        *doc_excerpts.places(rows, whole_starts, whole_stops),
    )
