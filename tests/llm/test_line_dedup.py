import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from seasonkeep.llm import line_dedup, queries
from seasonkeep.llm.line_dedup import drop_shared_lines, build_keep_bitmaps
from seasonkeep.llm.queries_sql import LINE_DEDUP_SQL
from seasonkeep.session import session_settings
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

SHARED_LINE = "é" * 10 + "shared line of exactly forty c"


def test_query_matches_reference_sql(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir)
    expected = run_sql_on_tables(LINE_DEDUP_SQL, documents=docs)
    assert_same_rows(queries.line_dedup(spark, medium_dir), expected)


def test_respects_length_case_and_document_count_rules(spark):
    rare_line = "found in four documents only, though twice in each of them"
    retained_text = f"{SHARED_LINE[1:]}\n{rare_line}\n\n{rare_line}"
    rows = [
        (n, f" {SHARED_LINE.replace('s', 'S')}\r\n{retained_text}\n{SHARED_LINE}")
        for n in range(4)
    ]
    rows += [
        (7, f"{SHARED_LINE}\n{SHARED_LINE[1:]}\n{SHARED_LINE}"),
        (8, SHARED_LINE.upper()),
    ]
    assert sorted(drop_shared_lines(corpus(spark, rows)).collect()) == [
        *((n, retained_text, 6, 2) for n in range(4)),
        (*rows[4], 3, 0),
        (*rows[5], 1, 0),
    ]


def test_hot_line_is_range_partitioned_and_matches_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    line_pool = [SHARED_LINE] * 150 + [generate_text(seed, 6) for seed in range(150)]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.choice([1, 2, 3]))))
        for n in range(600)
    ]
    rows.append(
        (
            -1,
            "\n".join(rng.choice([SHARED_LINE, *"abcdefgh" * 12]) for _ in range(5000)),
        )
    )
    docs = corpus(spark, rows)
    plan = physical_plan(build_keep_bitmaps(docs))
    assert "rangepartitioning(line_hash" in plan and "_slice" in plan
    result = queries.line_dedup(spark, write_corpus_tables(tmp_path, documents=docs))
    assert_same_rows(result, run_sql_on_tables(LINE_DEDUP_SQL, documents=docs))


@pytest.mark.parametrize(
    "hot_rows",
    [
        [(0, SHARED_LINE)] * 3000,
        [(0, f"{SHARED_LINE}\n{n}") for n in range(3000)],
        [(0, f"{SHARED_LINE}\n" * 3000)],
    ],
    ids=["one repeated row", "one id with many texts", "one long text"],
)
def test_lines_of_skewed_doc_id_are_spread_across_partitions(spark, hot_rows):
    docs = corpus(spark, [*hot_rows, *((n, SHARED_LINE) for n in range(1, 5))], 8)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": "8",
    }
    with session_settings(spark, settings):
        lines_to_drop = line_dedup._find_lines_to_drop(
            line_dedup._line_hashes(docs, 40), 5
        )
        sizes = [
            size
            for _, size in lines_to_drop.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 3003 and max(sizes) < 2000


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [SHARED_LINE if n in (63, 640, 642) else "short" for n in range(1000)]
    docs = corpus(spark, [(0, "\n".join(lines)), (1, SHARED_LINE)])
    bitmaps = build_keep_bitmaps(docs, min_docs=2).select(
        col("doc.id"), "n_dropped", "keep_bitmap"
    )
    assert bitmaps.collect() == [(0, 3, [(0, 2**63 - 1), (640, ~0b101)])]


def test_duplicate_rows_count_once_and_null_id_sorts_last(spark):
    rows = [(n, SHARED_LINE) for n in (1, 1, 1, 2, 3, None)]
    assert {row.text for row in drop_shared_lines(corpus(spark, rows)).collect()} == {
        SHARED_LINE
    }
    cleaned = drop_shared_lines(
        corpus(spark, [*rows, (4, SHARED_LINE), (4, "other")])
    ).collect()
    assert len(cleaned) == 8
    assert {row[:2] for row in cleaned if row.text} == {
        (None, SHARED_LINE),
        (4, "other"),
    }


def test_edge_case_rows_and_clashing_columns(spark):
    rows = make_edge_case_rows()
    cleaned = drop_shared_lines(with_clashing_columns(corpus(spark, rows)))
    assert clashing_columns_preserved(cleaned)
    assert_same_rows(cleaned.select("doc_id", "text"), corpus(spark, rows))
    line_counts = dict(cleaned.select("doc_id", "n_lines").collect())
    assert (line_counts[1], line_counts[2], line_counts[8]) == (1, 1, 8000)


def test_empty_table(spark):
    assert drop_shared_lines(corpus(spark, [])).collect() == []
