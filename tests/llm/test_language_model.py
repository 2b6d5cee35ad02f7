import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from seasonkeep.llm import queries
from seasonkeep.llm.language_model import ModelSize, score_texts, train_language_model
from seasonkeep.llm.log_bilinear import LogBilinear
from tests.llm.corpora import corpus, make_edge_case_rows, with_clashing_columns, words

SMALL_MODEL_SIZE = ModelSize(words=20, endings=5, width=8, head_words=10)


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def fit_unigram_scorer(training_texts):
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    denominator = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            pytest.approx(base_score, rel=1e-9),
        )

    return score, counts.total()


def test_query_has_exact_counts_and_beats_unigram_baseline_on_holdout(
    spark, medium_dir
):
    texts = dict(
        queries.read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    unigram_scorer, train_tokens = fit_unigram_scorer(
        texts[doc_id] for doc_id in texts.keys() - held_out_ids
    )
    rows = queries.language_model_scores(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            train_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == unigram_scorer(
            texts[row.doc_id]
        )
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out) / sum(
        row.n_tokens for row in held_out
    )
    assert gain > 0.15


@pytest.fixture(scope="module")
def cyclic(spark):
    """Return a vocabulary and a model trained on texts that cycle through it in order."""
    vocabulary, rng = words(0, 40), random.Random(0)
    texts = [
        (vocabulary * 20)[rng.randrange(40) :][: rng.randint(1, 600)]
        for _ in range(600)
    ]
    rows = enumerate(map(" ".join, texts))
    return vocabulary, train_language_model(corpus(spark, rows), SMALL_MODEL_SIZE)


def test_model_learns_word_order(spark, cyclic):
    vocabulary, model = cyclic
    docs = corpus(
        spark, [(0, " ".join(vocabulary)), (1, " ".join(reversed(vocabulary)))]
    )
    forward, backward = sorted(score_texts(docs, model).collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > forward.base_score + 15 and backward.score < backward.base_score
    )


def test_next_symbol_probabilities_sum_to_one(cyclic):
    scorer = cyclic[1].scorer
    size = len(scorer.masses)
    ngrams = np.indices((size, size, size)).reshape(3, -1).T
    scores = scorer.network.scores(ngrams).reshape(size, size, size)
    assert np.exp(scores - scorer.log_normalisers[..., None]).sum(
        axis=2
    ) == pytest.approx(1, 1e-4)
    oov_slots = 1 + len(scorer.symbols.endings)
    assert (
        scorer.masses.sum()
        == cyclic[1].train_tokens + cyclic[1].distinct_tokens + oov_slots
    )


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    frequencies = rng.dirichlet(np.ones(5))
    state = rng.normal(0, 0.5, LogBilinear(frequencies, 3).state.size)
    ngrams = rng.integers(5, size=(8, 3))
    noise = rng.integers(5, size=(2, 3))

    def objective(state):
        def odds(rows):
            scores = LogBilinear(frequencies, 3, state).scores(rows)
            return np.exp(scores.astype(float)) / (3 * frequencies[rows[:, -1]])

        negatives = [
            [*row[:2], word] for n, row in enumerate(ngrams) for word in noise[n // 4]
        ]
        return (
            -np.log1p(1 / odds(ngrams)).sum()
            - np.log1p(odds(np.array(negatives))).sum()
        )

    steps = 0.01 * np.eye(len(state))[: len(state) // 2]
    numerical_gradient = [
        (objective(state + step) - objective(state - step)) / 0.02 for step in steps
    ]
    gradient = LogBilinear(frequencies, 3, state).gradient(ngrams, noise)
    assert gradient == pytest.approx(numerical_gradient, abs=2e-3)


def test_edge_case_rows_and_clashing_columns_when_most_counts_are_joined(spark):
    rows = make_edge_case_rows()
    model = train_language_model(
        with_clashing_columns(corpus(spark, rows[:-2])), SMALL_MODEL_SIZE
    )
    scored = score_texts(with_clashing_columns(corpus(spark, rows)), model).collect()
    unigram_scorer, train_tokens = fit_unigram_scorer(text for _, text in rows[:-2])
    assert model.train_tokens == train_tokens and len(scored) == len(rows)
    for doc_id, text in rows:
        assert (doc_id, *unigram_scorer(text)) in [row[:4] for row in scored]
    assert all(-math.inf < row.score < 0 for row in scored)


def test_empty_tables(spark):
    model = train_language_model(corpus(spark, []))
    assert score_texts(corpus(spark, []), model).collect() == []
    scored = score_texts(corpus(spark, [(1, "a b")]), model).collect()
    assert scored == [(1, 3, 0, 0.0, pytest.approx(3 * math.log10(0.5)))]
