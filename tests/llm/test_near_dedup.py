import random

import numpy as np
import pyarrow as pa
import pytest

from seasonkeep.llm import near_dedup, queries
from seasonkeep.llm.components import connected_components
from seasonkeep.llm.minhash import MinHash
from seasonkeep.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from seasonkeep.llm.queries_sql import NEAR_DEDUP_SQL
from seasonkeep.sources.inputs import create_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    clashing_columns_preserved,
    generate_text,
    run_sql_on_tables,
    with_clashing_columns,
    words,
)

BIGRAM_MINHASH = MinHash(shingle_words=2)


def test_query_matches_reference_sql(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir)
    expected = run_sql_on_tables(NEAR_DEDUP_SQL, documents=docs)
    assert_same_rows(queries.near_dedup(spark, medium_dir), expected)


def test_finds_duplicates_in_large_buckets_in_chains_and_at_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 20_000)
    template, chain = words(0, 60), words(1, 200)
    # Texts sharing the template have Jaccard similarity 0.7, so they collide in LSH buckets.
    # Only pairs with the same n // 2 meet the threshold, and only narrowly.
    texts = [template + words(n // 2 + 10, 5) + words(n + 100, 8) for n in range(80)]
    texts += [chain[start : start + 50] for start in range(0, 150, 5)]
    texts += [
        words(2, 11),
        words(2, 9),
        words(3, 100),
        words(3, 80),
        ["A"],
        ["a"],
        ["b"],
    ]
    texts += [words(4, 90) + [str(n % 70)] for n in range(200)]
    random.Random(0).shuffle(texts)
    docs = corpus(spark, enumerate(map(" ".join, texts)))
    expected = run_sql_on_tables(NEAR_DEDUP_SQL, documents=docs)
    assert len(expected["component_id"].unique()) == 40 + 1 + 5 + 1
    assert_same_rows(find_near_duplicates(docs, BIGRAM_MINHASH), expected)


def test_edge_case_rows_and_clashing_columns(spark):
    rows = make_edge_case_rows()
    rows += [(10, dict(rows)[8] + " and more"), (11, generate_text(6, 60).upper())]
    docs = with_clashing_columns(corpus(spark, rows))
    result = find_near_duplicates(docs).collect()
    assert len(result) == len(rows)
    assert {row for row in result if not row.kept} == {
        (10, 95_998, 8, False),
        (None, 56, 11, False),
    }
    assert {(1, 0, 1, True), (None, 0, None, True), (2**40, 1, 2**40, True)} <= set(
        result
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and clashing_columns_preserved(
        deduplicated
    )
    assert deduplicated.count() == len(rows) - 3


def test_empty_table(spark):
    assert find_near_duplicates(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("own_words, survivors", [(10, 300), (40, 0)])
def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    own_words, survivors
):
    texts = [
        f"{generate_text(n // 2, 81)} {generate_text(1000 + n, own_words)}"
        for n in range(600)
    ]
    _, _, signatures, buckets = BIGRAM_MINHASH.sketch(pa.array(texts))
    signatures = np.array([list(signature) for signature in signatures])
    left, _ = BIGRAM_MINHASH.plausible_pairs(
        signatures, np.arange(0, 600, 2), np.arange(1, 600, 2)
    )
    assert len(left) == survivors

    buckets = np.array(buckets.to_pylist())
    similarity = 80 / (80 + 2 * own_words)
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(
        similarity**6, rel=0.2
    )


def test_lower_miss_probability_adds_bands_and_prunes_less():
    aggressive_minhash = MinHash(miss_probability=0.01)
    assert aggressive_minhash.bands < BIGRAM_MINHASH.bands
    assert all(np.greater(aggressive_minhash.min_matches, BIGRAM_MINHASH.min_matches))


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, n) for n in range(1000, 1700)),
        (5000, 5000),
    ]
    roots = dict(
        connected_components(create_dataframe(spark, edges, "a long, b long")).collect()
    )
    assert roots == {n: 0 for n in range(1, 300)} | {
        n: 1000 for n in [*range(1001, 1700), 2000]
    }
