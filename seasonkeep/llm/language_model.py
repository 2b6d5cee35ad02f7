"""Score texts with a neural language model trained on the same corpus.

A token is either a word (split on ASCII whitespace, with A-Z lowercased) or an end-of-text marker,
and is identified by a 64-bit hash. The most frequent tokens get their own symbol in the
log-bilinear model. Every other token maps to a suffix symbol and receives a count-weighted share of
its probability. This normalises the model over the full vocabulary with a bounded parameter count.

Counting and training use every text, without sampling. Token counts stay in a DataFrame: only a
bounded set of the most frequent (the head) is shipped to tasks, and rare words are looked up with a
join. Each task trains on its own partition, so the network, unlike the counts, depends slightly on
the partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from seasonkeep.llm.arrays import to_list_array
from seasonkeep.llm.corpus import keyed_texts, salted_join, uniform_hash, text_or_empty
from seasonkeep.llm.log_bilinear import CONTEXT_SIZE, LogBilinear
from seasonkeep.llm.tasks import (
    Batches,
    Columns,
    map_blocks,
    map_partitions,
    sum_over_partitions,
    iter_text_blocks,
)
from seasonkeep.llm.words import Words
from seasonkeep.sources.scratch import stored

_END_SYMBOL = 0
_SUFFIX_BYTES = 3
_TOKENS_PER_FLUSH = 1 << 21
# Fraction of the texts used in each training round. Per-task models are averaged after each round;
# the short warm-up rounds align their embedding spaces before the full pass.
_ROUNDS = (1 / 16, 1 / 4, 1)


@dataclass(frozen=True)
class ModelSize:
    """Size limits: word and suffix symbols, embedding width, and token counts shipped to tasks."""

    words: int = 384
    endings: int = 638
    width: int = 16
    head_words: int = 1 << 19


class Tokens:
    """A tokenised block of texts, with the hash, suffix and row index of each token."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        suffix_lengths = np.minimum(words.ends - words.starts, _SUFFIX_BYTES)
        suffixes = words.load(words.ends - suffix_lengths, suffix_lengths).view(
            np.int64
        )
        self.hashes = np.insert(
            words.hashes.view(np.int64), words.bounds[1:], _END_SYMBOL
        )
        self.endings = np.insert(suffixes, words.bounds[1:], 0)
        self.rows = np.repeat(np.arange(len(texts)), words.counts + 1)


@dataclass(frozen=True)
class SymbolTable:
    """Symbol ids, in order: end of text, frequent words, unknown suffix, frequent suffixes."""

    words: pd.Index
    endings: pd.Index

    def ngrams(self, tokens: Tokens) -> np.ndarray:
        """Return a row of context and target symbols per token, left-padded with end symbols."""
        word_ids = self.words.get_indexer(tokens.hashes)
        suffix_ids = len(self.words) + 1 + self.endings.get_indexer(tokens.endings)
        positions = np.arange(len(word_ids)) + CONTEXT_SIZE * tokens.rows
        padded = np.zeros(positions[-1] + CONTEXT_SIZE + 1, dtype=np.int64)
        padded[positions + CONTEXT_SIZE] = np.where(word_ids >= 0, word_ids, suffix_ids)
        return np.stack(
            [padded[positions + offset] for offset in range(CONTEXT_SIZE + 1)], axis=1
        )


@dataclass(frozen=True)
class Scorer:
    """The bounded-size part of a trained model that is shipped to tasks.

    A symbol's mass is the sum of count + 1 over its words, plus 1 if unseen words map to it.
    """

    symbols: SymbolTable
    masses: np.ndarray
    network: LogBilinear
    log_normalisers: np.ndarray
    head_tokens: pd.Index
    head_counts: np.ndarray

    @cached_property
    def _log_counts(self) -> np.ndarray:
        return np.append(np.log10(self.head_counts + 1), 0.0)

    def symbol_scores(self, tokens: Tokens) -> np.ndarray:
        """Return each token's log10 probability minus log10(count + 1)."""
        ngrams = self.symbols.ngrams(tokens)
        chunks = np.array_split(ngrams, 1 + len(ngrams) // 8192)
        scores = np.concatenate([self.network.scores(chunk) for chunk in chunks])
        log_probs = scores - self.log_normalisers[ngrams[:, 0], ngrams[:, 1]]
        return log_probs / np.log(10) - np.log10(self.masses)[ngrams[:, -1]]

    def partial_scores(self, block: pa.RecordBatch) -> Columns:
        """Return per-text sums that need no rare-token counts, and the tokens left to look up."""
        tokens = Tokens(block["text"])
        head_indices = self.head_tokens.get_indexer(tokens.hashes)
        is_rare = head_indices < 0
        return (
            block["doc_id"],
            np.bincount(tokens.rows),
            np.bincount(tokens.rows[~is_rare], minlength=block.num_rows),
            np.bincount(tokens.rows, self._log_counts[head_indices]),
            np.bincount(tokens.rows, self.symbol_scores(tokens)),
            to_list_array(tokens.rows[is_rare], tokens.hashes[is_rare], block.num_rows),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: training token totals, the scorer and the rare-token counts."""

    train_tokens: int
    distinct_tokens: int
    scorer: Scorer
    rare_counts: DataFrame


def train_language_model(
    docs: DataFrame, size: ModelSize = ModelSize()
) -> LanguageModel:
    """Train on all tokens of all rows, including duplicates. Empty input gives a uniform model."""
    texts = keyed_texts(docs)
    partial_counts = map_partitions(
        texts.select("text"), _count_tokens, "token long, ending long, count long"
    )
    counts = stored(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count")),
        "counts",
    )
    # Safe to collect: there are at most about sqrt(2 * total tokens) distinct counts.
    count_levels = sorted(
        counts.groupBy(col("count").alias("level")).count().collect(), reverse=True
    )
    count_levels, n_words = np.array(count_levels, dtype=np.int64).reshape(-1, 2).T
    is_rare = col("count") <= int(
        count_levels[np.cumsum(n_words) > size.head_words].max(initial=0)
    )
    head = counts.where(~is_rare).toArrow()

    symbols, masses = _choose_symbols(counts, size)
    network = LogBilinear(masses / masses.sum(), size.width)
    for fraction in _ROUNDS:
        sample = texts.where(uniform_hash("doc", "rounds") < fraction).select("text")
        sums = sum_over_partitions(
            sample, partial(_learn, symbols, network), 1 + network.state.size
        )
        if sums[0]:
            network = LogBilinear(network.frequencies, size.width, sums[1:] / sums[0])

    head_tokens = pd.Index(head["token"].to_numpy())
    head_counts = head["count"].to_numpy()
    scorer = Scorer(
        symbols,
        masses,
        network,
        _compute_log_normalisers(docs, network),
        head_tokens,
        head_counts,
    )
    rare_counts = counts.where(is_rare).select("token", "count")
    return LanguageModel(
        int(count_levels @ n_words), int(n_words.sum()), scorer, rare_counts
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is a unigram
    baseline with add-one smoothing. ``n_known`` counts the tokens seen in training. A null or empty
    text consists of only the end token. Rows are scored independently, regardless of id. Other
    columns are ignored, and empty input returns no rows.
    """
    partial_scores = map_blocks(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
        model.scorer.partial_scores,
        """doc_id long, n_tokens long, n_known long, counted double, modelled double,
           rare array<long>""",
    )
    partial_scores = stored(
        partial_scores.withColumn("row", monotonically_increasing_id()),
        "partial-scores",
    )
    rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
    rare_scores = (
        salted_join(rare_tokens, model.rare_counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_counted"),
        )
    )
    log_count_sum = col("counted") + coalesce("rare_counted", lit(0.0))
    log_denominator = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_count_sum - col("n_tokens") * log_denominator).alias("base_score"),
        (log_count_sum + col("modelled")).alias("score"),
    )


def _count_tokens(batches: Batches) -> Iterator[Columns]:
    """Yield token counts, pre-aggregated in Python over a few million tokens at a time."""

    def aggregate_counts(blocks: list[Tokens]) -> Columns:
        codes, hashes = pd.factorize(
            np.concatenate([tokens.hashes for tokens in blocks])
        )
        suffixes = np.zeros_like(hashes)
        suffixes[codes] = np.concatenate([tokens.endings for tokens in blocks])
        return hashes, suffixes, np.bincount(codes)

    buffer: list[Tokens] = []
    for block in iter_text_blocks(batches):
        buffer.append(Tokens(block["text"]))
        if sum(len(tokens.rows) for tokens in buffer) >= _TOKENS_PER_FLUSH:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _choose_symbols(
    counts: DataFrame, size: ModelSize
) -> tuple[SymbolTable, np.ndarray]:
    """Return symbols and masses for the top words and the top suffixes of the remaining words."""
    mass = coalesce(F.sum(col("count") + 1), lit(0))
    is_end = col("token") == _END_SYMBOL
    totals = dict(counts.groupBy(is_end).agg(mass).collect())
    words = counts.where(~is_end).select("token", (col("count") + 1).alias("mass"))
    words = {_END_SYMBOL: totals.get(True, 1), **_top_by_mass(words, size.words)}
    remaining_counts = counts.where(~col("token").isin(list(words)))
    suffixes = _top_by_mass(
        remaining_counts.groupBy("ending").agg(mass.alias("mass")), size.endings
    )
    residual_mass = (
        totals.get(False, 0)
        + words[_END_SYMBOL]
        - sum(words.values())
        - sum(suffixes.values())
    )
    masses = [
        *words.values(),
        *(1 + seen_mass for seen_mass in (residual_mass, *suffixes.values())),
    ]
    indexes = (pd.Index(list(keys), dtype=np.int64) for keys in (words, suffixes))
    return SymbolTable(*indexes), np.array(masses, dtype=np.float64)


def _top_by_mass(masses: DataFrame, limit: int) -> dict[int, int]:
    return dict(masses.orderBy(desc("mass"), masses.columns[0]).limit(limit).collect())


def _learn(symbols: SymbolTable, start: LogBilinear, batches: Batches) -> np.ndarray:
    """Train on one partition and return its token count followed by the count-weighted state."""
    network = LogBilinear(start.frequencies, start.width, start.state)
    n_tokens = 0
    for block in iter_text_blocks(batches):
        ngrams = symbols.ngrams(Tokens(block["text"]))
        network.learn(ngrams, np.random.default_rng([n_tokens, ngrams.sum()]))
        n_tokens += len(ngrams)
    return n_tokens * np.append(1.0, network.state)


def _compute_log_normalisers(docs: DataFrame, network: LogBilinear) -> np.ndarray:
    """Precompute each context's exact log normaliser, so scoring a token costs one dot product."""
    n_symbols = len(network.frequencies)

    def compute_rows(batches: Batches) -> np.ndarray:
        table = np.zeros((n_symbols, n_symbols))
        for batch in batches:
            for first_symbol in batch["id"].to_pylist():
                table[first_symbol] = network.log_normalisers(first_symbol)
        return table

    table = sum_over_partitions(
        docs.sparkSession.range(n_symbols), compute_rows, n_symbols * n_symbols
    )
    return table.reshape(n_symbols, n_symbols).astype(np.float32)
