"""Benchmark contamination detection using word-level Wu-Manber search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The search tables are
sent to the executors, so no text is shuffled. A benchmark too large for one set of tables is
sharded, and the corpus is scanned once per shard.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from seasonkeep.llm.arrays import count_pairs, to_list_array, concat_ranges
from seasonkeep.llm.corpus import keyed_texts, text_or_empty, join_doc_results
from seasonkeep.llm.tasks import Columns, with_text_columns
from seasonkeep.llm.words import PUNCTUATION_AND_WHITESPACE, Words, hash_ngrams
from seasonkeep.sources.scratch import stored

_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    percent: int = 5,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to ``docs``.

    Text is tokenised on non-alphanumeric ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item, or the whole item if it is shorter.
    ``hit_words`` lists the zero-based positions of the words in any matched window, and
    ``item_ids`` the matching items, as sorted strings. A text is ``contaminated`` if it has hits
    and they cover at least ``percent`` per cent of its words. About ``shard_bytes`` of items are
    loaded at a time.

    Null or empty text has no words, in either table. Items with the same id count as one item; an
    item with a null id produces hits but is not listed. Rows are searched independently and other
    columns pass through. An empty corpus returns no rows, and an empty benchmark produces no hits.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def search_shard(texts: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).toArrow()
        words = Words(shard_items["text"].combine_chunks(), PUNCTUATION_AND_WHITESPACE)
        lengths = set(np.minimum(words.counts, window_words).tolist()) - {0}
        tables = [
            WuManber(words, length, whole=length < window_words) for length in lengths
        ]
        item_ids = shard_items["item_id"].combine_chunks()
        return with_text_columns(
            texts, partial(_find_hits, tables, item_ids), _HITS_SCHEMA
        )

    results = search_shard(docs, 0)
    if n_shards > 1:
        shard_results = (
            search_shard(keyed_texts(docs), shard) for shard in range(1, n_shards)
        )
        results = join_doc_results(
            results,
            _merge_hits([*map(_store_hits, shard_results)]),
            _merged_hit_columns,
        )
    n_hits = size("hit_words").cast("long")
    return results.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "contaminated": (n_hits > 0) & (100 * n_hits >= percent * col("n_words")),
        }
    )


class WuManber:
    """Wu-Manber search tables for benchmark windows of a single length.

    If ``whole`` is set, the patterns are the items of exactly that length; otherwise they are all
    n-grams of that length. Each length has its own tables, so that one short item does not reduce
    every shift distance.
    """

    def __init__(self, items: Words, length: int, whole: bool):
        self.length = length
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._words = items.strings
        starts = items.ngrams(length)[0]
        if whole:
            starts = starts[items.counts[items.rows[starts]] == length]

        # Shift table: how far a cursor can advance from a block without passing any window's end.
        self._bits = min(24, max(16, (8 * len(starts)).bit_length()))
        max_shift = length - self._block + 1
        self._shifts = np.full(
            2**self._bits, max_shift, dtype=np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self._shifts[self._slots(items, starts + offset)] = max_shift - 1 - offset

        keys = self._keys(items, starts)
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        tied = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        duplicates = tied[self._are_equal(items, starts[tied], starts[tied - 1])]
        patterns = np.delete(np.arange(len(keys)), duplicates)
        self._pattern_keys = keys[patterns]
        self._pattern_firsts = starts[patterns]
        self._item_bounds = np.append(patterns, len(keys))
        self._items = items.rows[starts]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        starts = self._unskipped(words)
        starts = starts[words.rows[starts] == words.rows[starts + self.length - 1]]
        keys = self._keys(words, starts)
        low, high = (
            np.searchsorted(self._pattern_keys, keys, side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts, high - low)
        patterns = concat_ranges(low, high - low)
        is_match = self._are_equal(words, starts, self._pattern_firsts[patterns])
        return starts[is_match], patterns[is_match]

    def items_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of items containing each pattern, and the indices of those items."""
        counts = self._item_bounds[patterns + 1] - self._item_bounds[patterns]
        return counts, self._items[concat_ranges(self._item_bounds[patterns], counts)]

    def _unskipped(self, words: Words) -> np.ndarray:
        """Return positions with a zero shift, using a vectorised scan with one cursor per chunk."""
        n_positions = len(words.starts) - self.length + 1
        cursors = np.arange(0, n_positions, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _slots(self, words: Words, starts: np.ndarray) -> np.ndarray:
        return hash_ngrams(words.hashes, starts, self._block) >> (64 - self._bits)

    def _keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Build each window's sort key from its last block's bucket, followed by its prefix hash."""
        prefix_words = self.length - self._block
        prefix = hash_ngrams(words.hashes, starts, prefix_words) >> self._bits
        return self._slots(words, starts + prefix_words) << (64 - self._bits) | prefix

    def _are_equal(
        self, words: Words, starts: np.ndarray, item_starts: np.ndarray
    ) -> np.ndarray:
        """Compare windows byte by byte, so that no hash collision can produce a hit."""
        is_equal = np.ones(len(starts), dtype=bool)
        for offset in range(self.length if len(starts) else 0):
            pair = words.strings.take(starts + offset), self._words.take(
                item_starts + offset
            )
            is_equal &= np.asarray(pc.equal(*pair))
        return is_equal


def _find_hits(tables: list[WuManber], item_ids: pa.Array, texts: pa.Array) -> Columns:
    words = Words(texts, PUNCTUATION_AND_WHITESPACE)
    is_hit = np.zeros(len(words.starts), dtype=bool)
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    for table in tables:
        starts, patterns = table.search(words)
        for offset in range(table.length):
            is_hit[starts + offset] = True
        rows, patterns, _ = count_pairs(words.rows[starts], patterns)
        counts, items = table.items_of(patterns)
        pairs.append(np.stack([np.repeat(rows, counts), items]))
    rows, items, _ = count_pairs(*np.hstack(pairs))
    hit_rows = words.rows[is_hit]
    return (
        words.counts,
        to_list_array(
            hit_rows, np.flatnonzero(is_hit) - words.bounds[hit_rows], len(texts)
        ),
        to_list_array(rows, item_ids.take(items), len(texts)),
    )


def _store_hits(found: DataFrame) -> DataFrame:
    return stored(
        found.filter("size(hit_words) > 0").select("doc", "hit_words", "item_ids"),
        "hits",
    )


def _merge_hits(hits: list[DataFrame]) -> DataFrame:
    agg_exprs = [
        flatten(collect_set(name)).alias(name) for name in ("hit_words", "item_ids")
    ]
    return stored(reduce(DataFrame.union, hits).groupBy("doc").agg(*agg_exprs), "hits")


def _merged_hit_columns(more: Column) -> dict[str, Column]:
    return {
        name: sort_array(array_union(name, coalesce(more[name], array())))
        for name in ("hit_words", "item_ids")
    }
