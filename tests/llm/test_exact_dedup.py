import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from seasonkeep.llm import exact_dedup, queries
from seasonkeep.llm.exact_dedup import (
    DigestCollisionError,
    find_exact_duplicates,
    merge_runs,
)
from seasonkeep.llm.queries_sql import EXACT_DEDUP_SQL
from seasonkeep.session import session_settings
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    run_sql_on_tables,
    with_clashing_columns,
)


def test_query_matches_reference_sql(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir)
    expected = run_sql_on_tables(EXACT_DEDUP_SQL, documents=docs)
    assert_same_rows(queries.exact_dedup(spark, medium_dir), expected)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (None, "a\x0bb"),
        (3, "a\tb"),
        (2, "ab\n"),
        (4, "a b"),
        (5, "AB"),
    ]
    results_by_id = {
        row.doc_id: row for row in find_exact_duplicates(corpus(spark, rows)).collect()
    }
    assert {doc_id: row[1:4] for doc_id, row in results_by_id.items()} == {
        1: (2, 4, False),
        2: (2, 4, True),
        3: (2, 4, False),
        None: (2, 4, False),
        4: (4, 1, True),
        5: (5, 1, True),
    }
    assert results_by_id[3].text_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = corpus(spark, make_edge_case_rows())
    expected = run_sql_on_tables(EXACT_DEDUP_SQL, documents=docs)
    assert_same_rows(find_exact_duplicates(with_clashing_columns(docs)), expected)


def test_handles_empty_table(spark):
    assert find_exact_duplicates(corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    "partitions, fan_in, rounds", [(1, 2, 1), (11, 2, 4), (27, 3, 3)]
)
def test_tree_merge_reduces_hot_key_to_one_entry(spark, partitions, fan_in, rounds):
    entries = spark.range(3000, numPartitions=13).selectExpr(
        "sha2(string(if(id % 3 = 0, -1, id % 700)), 256) AS text_sha256",
        "0 AS witness",
        "id AS entry",
    )
    expected = entries.groupBy("text_sha256", "witness").agg(
        F.min("entry").alias("keeper"), count("*").alias("group_size")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        merged = merge_runs(entries, fan_in)
        assert physical_plan(merged).count("Exchange") == rounds
        assert_same_rows(merged, expected)


def test_digest_collision_does_not_merge_different_texts(spark, monkeypatch):
    docs = corpus(spark, [(1, "one"), (2, "two"), (3, "o ne")])
    digest = lit("0" * 64).alias("text_sha256")
    secondary_hash = exact_dedup._identity()[1]
    monkeypatch.setattr(exact_dedup, "_identity", lambda: [digest, secondary_hash])
    assert {row[:2] for row in find_exact_duplicates(docs).collect()} == {
        (1, 3),
        (2, 2),
        (3, 3),
    }

    monkeypatch.setattr(
        exact_dedup, "_identity", lambda: [digest, lit(0).alias("witness")]
    )
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(docs)
