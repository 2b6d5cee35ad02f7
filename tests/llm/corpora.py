"""Small test corpora. All text, names and numbers in these tests are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonkeep.sources.inputs import create_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa".split()

# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = (
    """doc row id root size count group _slice _ first key value kind line position
    draw shard target rank entry start""".split()
)


def words(seed: int, count: int) -> list[str]:
    """Generate random words that rarely repeat, so different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(4, 6))) for _ in range(count)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def corpus(spark, rows, num_partitions: int = 3) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def make_edge_case_rows() -> list[tuple]:
    """Build edge cases: nulls, blanks, duplicate rows and IDs, non-ASCII and megabyte-sized text."""
    long_text = "\n".join(generate_text(seed, 12) for seed in range(1000, 9000))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, generate_text(4, 80)),
        (4, generate_text(4, 80)),
        (5, generate_text(5, 70)),
        (5, generate_text(55, 70)),
        (None, generate_text(6, 60)),
        (None, None),
        (-7, "Ünï côdé 你好 😀 İ x \x00 ǅ\r\n\r\n"),
        (8, long_text),
        (9, "x" * 300_000),
        (2**40, "word"),
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    names = [*INTERNAL_COLUMN_NAMES, "odd.name"]
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def clashing_columns_preserved(result: DataFrame) -> bool:
    distinct_rows = (
        result.select(*INTERNAL_COLUMN_NAMES, "`odd.name`").distinct().collect()
    )
    return [set(row) for row in distinct_rows] == [{"mine"}]


def write_corpus_tables(folder, **tables: DataFrame) -> str:
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_sql_on_tables(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        return connection.sql(sql).to_arrow_table()
