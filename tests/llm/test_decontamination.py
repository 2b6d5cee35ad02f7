import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonkeep.llm import queries
from seasonkeep.llm.decontamination import WuManber, find_contamination
from seasonkeep.llm.queries_sql import BENCHMARK_CONTAMINATION_SQL
from seasonkeep.llm.words import Words
from seasonkeep.sources.inputs import create_dataframe
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    clashing_columns_preserved,
    generate_text,
    run_sql_on_tables,
    with_clashing_columns,
    write_corpus_tables,
)

TEXTS = st.lists(st.lists(st.sampled_from("ab"), max_size=300), min_size=1, max_size=4)


def items(spark, rows):
    return create_dataframe(spark, rows, "item_id long, text string")


def test_query_matches_reference_sql_without_shuffle(spark, medium_dir):
    names = ("documents", "benchmark")
    tables = {
        name: queries.read_corpus_table(spark, medium_dir, name) for name in names
    }
    result = queries.benchmark_contamination(spark, medium_dir)
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(result, run_sql_on_tables(BENCHMARK_CONTAMINATION_SQL, **tables))


@settings(max_examples=60, deadline=None, database=None)
@given(benchmark=TEXTS, texts=TEXTS, length=st.integers(1, 9))
def test_wu_manber_matches_brute_force_search(benchmark, texts, length):
    def get_ngrams(sequence):
        return [
            tuple(sequence[n : n + length]) for n in range(len(sequence) - length + 1)
        ]

    patterns = {ngram for item in benchmark for ngram in get_ngrams(item)}
    doc_words = Words(pa.array(map(" ".join, texts)))
    matcher = WuManber(Words(pa.array(map(" ".join, benchmark))), length, whole=False)
    assert sorted(matcher.search(doc_words)[0]) == [
        offset + n
        for offset, text in zip(doc_words.bounds, texts)
        for n, ngram in enumerate(get_ngrams(text))
        if ngram in patterns
    ]


def test_hash_collision_is_not_a_match():
    benchmark = Words(pa.array(["one two three"]))
    text = Words(pa.array(["one two other"]))
    text.hashes = benchmark.hashes
    assert len(WuManber(benchmark, 3, whole=True).search(text)[0]) == 0


def test_flags_contamination_at_five_percent_word_overlap(spark):
    excerpt = generate_text(0, 13).upper().replace(" ", ",_")
    rows = [
        (1, f"{generate_text(1, 247)} {excerpt}"),
        (2, f"{generate_text(2, 248)} {excerpt}"),
        (3, generate_text(0, 12)),
    ]
    benchmark = items(spark, [(9, generate_text(0, 20)), (10, generate_text(0, 13))])
    assert sorted(
        find_contamination(corpus(spark, rows), benchmark).drop("text").collect()
    ) == [
        (1, 260, list(range(247, 260)), ["10", "9"], True),
        (2, 261, list(range(248, 261)), ["10", "9"], False),
        (3, 12, [], [], False),
    ]


def test_handles_edge_case_rows_in_both_tables(spark, tmp_path):
    rows = [
        (1, None),
        (2, "?!"),
        (3, "WORD"),
        (3, generate_text(4, 5)),
        (3, generate_text(4, 5)),
    ]
    rows += [
        (None, generate_text(5, 30)),
        (6, f"{generate_text(1500, 12)} {generate_text(1501, 12)}"),
        (7, "你好 😀"),
    ]
    tables = {
        "documents": corpus(spark, make_edge_case_rows()),
        "benchmark": items(spark, rows),
    }
    result = queries.benchmark_contamination(
        spark, write_corpus_tables(tmp_path, **tables)
    )
    assert_same_rows(result, run_sql_on_tables(BENCHMARK_CONTAMINATION_SQL, **tables))


def test_sharded_benchmark_matches_unsharded_with_clashing_columns(spark):
    rng = random.Random(0)
    excerpts = [generate_text(seed, rng.randint(1, 30)) for seed in range(40)]
    rows = [(n % 25, " ".join(rng.choices(excerpts, k=3))) for n in range(30)]
    docs = with_clashing_columns(
        corpus(spark, [*rows, *rows[:5], (None, excerpts[0]), (99, None)])
    )
    benchmark = items(spark, enumerate(excerpts[:30]))
    sharded = find_contamination(docs, benchmark, shard_bytes=2000)
    assert clashing_columns_preserved(sharded)
    assert_same_rows(sharded, find_contamination(docs, benchmark))


def test_handles_empty_tables(spark):
    assert (
        find_contamination(corpus(spark, []), items(spark, [(1, "a")])).collect() == []
    )
    result = find_contamination(corpus(spark, [(1, "a b")]), items(spark, []))
    assert result.collect() == [(1, "a b", 2, [], [], False)]
