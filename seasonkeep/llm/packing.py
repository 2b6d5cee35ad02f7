"""Pack documents into training sequences so that lexically related ones share a context window.

One pass computes document frequencies over the whole corpus. A single shuffle then partitions the
texts into evenly sized shards, ordered by a min-hash of their vocabulary to co-locate similar
texts. Each shard is tokenised and indexed, and its windows are filled greedily with a seed document
followed by its highest-scoring unused BM25 neighbours. A document that overflows a window is split,
and the remainder seeds the next window, so only the last sequence of a shard can be short.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from seasonkeep.llm.arrays import segment_offsets, count_pairs, run_starts
from seasonkeep.llm.bm25 import (
    TERM_BITS,
    Bm25Params,
    ShardIndex,
    TermStatistics,
    hash_terms,
)
from seasonkeep.llm.corpus import hot_keys, text_or_empty
from seasonkeep.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    sum_over_partitions,
    iter_text_blocks,
    with_text_columns,
)
from seasonkeep.llm.tokenizing import WordwiseTokenizer, read_vocabulary
from seasonkeep.llm.words import text_bytes

_PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""
_TOPICS = 1 << 16
_COUNT_PARTS, _COUNT_CELLS = [2, 2 + _TOPICS], 2 + _TOPICS + 2**TERM_BITS
# Fixed per-document overhead, which bounds the number of documents in a shard.
_BYTES_PER_DOC = 256
_SHARDS_PER_TASK = 16
_PIECES_PER_BATCH = 512


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, target shard size and BM25 parameters."""

    window: int = 2048
    end_id: int = 1
    shard_bytes: int = 8 << 20
    bm25: Bm25Params = Bm25Params()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents and return one row per piece. Every token belongs to exactly one piece.

    A piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    A null or empty text produces only the end token, and a long text spans several sequences. Every
    row is packed, including duplicates and rows with a null id. Ties between neighbours go to the
    smallest id. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    counts = sum_over_partitions(texts, _count_terms, _COUNT_CELLS)
    totals, topic_bytes, doc_frequencies = np.split(counts, _COUNT_PARTS)
    corpus = TermStatistics.of(doc_frequencies, *totals)
    sharded = _assign_shards(texts, topic_bytes.astype(np.int64), packing.shard_bytes)
    return map_partitions(
        sharded, partial(_pack_partition, vocabulary, corpus, packing), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces and return ``sequence_id``, ``n_tokens`` and ``ids`` per sequence.

    A sequence is padded to ``window`` tokens unless its length is already a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def fill_windows(
    lengths: list[int], score_neighbours: Callable[[int], np.ndarray], window: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document index, start, length, window index, offset) for each piece in a shard.

    ``score_neighbours`` returns every document's score for a given seed. If no unused document
    scores above zero, the first unused one is selected.
    """
    used = np.zeros(len(lengths), dtype=bool)
    doc = seed = position = 0
    scores = None
    for _ in lengths:
        used[doc] = True
        start = 0
        while start < lengths[doc]:
            window_index, offset = divmod(position, window)
            if offset == 0:
                seed, scores = doc, None
            length = min(lengths[doc] - start, window - offset)
            yield doc, start, length, window_index, offset
            start = start + length
            position = position + length
        if scores is None:
            scores = np.where(used, -1.0, score_neighbours(seed))
        scores[doc] = -1.0
        doc = int(scores.argmax())


def _estimate_doc_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_DOC


def _assign_topics(terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Assign each text a topic based on its minimum term hash.

    Two texts share that hash with probability equal to their vocabularies' Jaccard similarity.
    """
    topics = np.zeros(len(lengths), dtype=np.int64)
    topics[lengths > 0] = np.minimum.reduceat(
        terms, segment_offsets(lengths)[:-1][lengths > 0]
    )
    return topics % _TOPICS


def _count_terms(batches: Batches) -> np.ndarray:
    """Return document and term totals, bytes per topic and document frequencies in one array."""
    counts = np.zeros(_COUNT_CELLS, dtype=np.int64)
    totals, topic_bytes, doc_frequencies = np.split(counts, _COUNT_PARTS)
    for block in iter_text_blocks(batches):
        terms, lengths = hash_terms(block["text"])
        totals += len(lengths), len(terms)
        np.add.at(
            topic_bytes,
            _assign_topics(terms, lengths),
            _estimate_doc_bytes(block["text"]),
        )
        rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        np.add.at(doc_frequencies, count_pairs(terms, rows)[0], 1)
    return counts


def _assign_shards(
    texts: DataFrame, topic_bytes: np.ndarray, shard_bytes: int
) -> DataFrame:
    """Shard texts by cumulative byte offset across topics, so a hot topic spans many shards."""
    topic_starts = segment_offsets(topic_bytes)

    def get_topic_ranges(block: pa.Array) -> Columns:
        topics = _assign_topics(*hash_terms(block))
        return topic_starts[topics], topic_bytes[topics]

    # Rows with a hot id may be identical, so salt only those with their source partition id.
    salt = when(hot_keys(texts, "doc_id").is_hot(), spark_partition_id())
    with_ranges = with_text_columns(
        texts, get_topic_ranges, "topic_start long, topic_bytes long"
    )
    with_ranges = with_ranges.withColumn("draw", xxhash64("doc_id", "text", salt))
    shard = expr(f"(topic_start + pmod(draw, topic_bytes)) div {shard_bytes}")

    n_shards = max(1, math.ceil(topic_starts[-1] / shard_bytes))
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_shards, parallelism * math.ceil(n_shards / (parallelism * _SHARDS_PER_TASK))
    )
    return (
        with_ranges.select(shard.alias("shard"), "doc_id", "draw", "text")
        .repartitionById(n_partitions, (col("shard") % n_partitions).cast("int"))
        .sortWithinPartitions("shard", asc_nulls_last("doc_id"), "draw")
    )


def _iter_shards(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Yield each shard's id and blocks, splitting oversized shards into several chunks."""

    def iter_single_shard_blocks() -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            starts = run_starts(block["shard"].to_numpy()).tolist()
            for start, stop in zip(starts, [*starts[1:], block.num_rows]):
                yield block.slice(start, stop - start)

    for shard, blocks in groupby(
        iter_single_shard_blocks(), lambda block: block["shard"][0].as_py()
    ):
        chunk, chunk_bytes = [], 0
        for block in blocks:
            if chunk_bytes > max_bytes:
                yield shard, chunk
                chunk, chunk_bytes = [], 0
            chunk.append(block)
            chunk_bytes += _estimate_doc_bytes(block["text"]).sum()
        yield shard, chunk


def _pack_partition(
    vocabulary: str, corpus: TermStatistics, packing: PackingConfig, batches: Batches
) -> Iterator[Columns]:
    tokenizer = WordwiseTokenizer(vocabulary)
    end_token = packing.end_id.to_bytes(4, "little")
    next_sequence_id = 0

    def pack_shard(shard: int, blocks: list[pa.RecordBatch]) -> Iterator[Columns]:
        nonlocal next_sequence_id
        texts = [text for block in blocks for text in text_bytes(block["text"])]
        ids = [encoded.tobytes() + end_token for encoded in tokenizer.encode(texts)]
        token_counts = [len(encoded) // 4 for encoded in ids]
        terms = map(
            np.concatenate, zip(*(hash_terms(block["text"]) for block in blocks))
        )
        index = ShardIndex(*terms, corpus, packing.bm25)

        doc_ids = pa.concat_arrays([block["doc_id"] for block in blocks])
        first_sequence_id = max(next_sequence_id, shard << 32)
        piece_iter = fill_windows(token_counts, index.scores, packing.window)
        while pieces := list(islice(piece_iter, _PIECES_PER_BATCH)):
            doc_indices, starts, lengths, window_indices, offsets = np.array(pieces).T
            next_sequence_id = first_sequence_id + window_indices[-1] + 1
            yield (
                doc_ids.take(doc_indices),
                starts,
                lengths,
                np.take(token_counts, doc_indices),
                first_sequence_id + window_indices,
                offsets,
                [
                    ids[doc][4 * start : 4 * (start + length)]
                    for doc, start, length, *_ in pieces
                ],
            )

    return chain.from_iterable(
        starmap(pack_shard, _iter_shards(batches, 2 * packing.shard_bytes))
    )
