"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
See each stage's operator for how it handles null or empty text, null ids, duplicate rows and extra
columns. Duplicate rows are removed at ``near_dedup``, and empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from seasonkeep.jobs.publish import publish
from seasonkeep.llm.decontamination import find_contamination
from seasonkeep.llm.line_dedup import drop_shared_lines
from seasonkeep.llm.near_dedup import drop_near_duplicates
from seasonkeep.llm.packing import assemble_sequences, pack_documents
from seasonkeep.llm.quality import score_quality, train_quality_model
from seasonkeep.llm.queries import default_tokenizer, read_corpus_table
from seasonkeep.session import get_session
from seasonkeep.sources import filesystem
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.scratch import stored
from seasonkeep.sources.warehouse import Warehouse


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out low-quality documents.

    Null text is scored as empty, and duplicate rows score the same. With no labels, keeps all rows.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_quality(_with_row_struct(docs), model)
        .filter("predicted = 1")
        .select("row.*")
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` for the modified documents.

    Rows are kept even if all their lines are removed. Null and empty texts are unchanged.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return (
        drop_shared_lines(_with_row_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Null ids sort last. Texts with no words are never near-duplicates; identical rows are collapsed.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Rows are checked independently. Texts with no words are kept; an empty benchmark drops nothing.
    """
    flagged_df = find_contamination(
        _with_row_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, packing related ones into 2,048-token sequences.

    Every row is packed: null or empty text yields only the EOS token, and long texts span sequences.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_filter", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def prepare_sequences(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> DataFrame:
    """Publish ``<output_dir>/sequences`` as plain Parquet and return per-stage row counts.

    Stage outputs are checkpointed under ``<output_dir>/_stages``, so a rerun with the same
    directories resumes after the last completed stage. Use a new output directory if the corpus
    has changed.
    """
    corpus_id = hashlib.sha256(
        filesystem.qualify_path(spark, corpus_dir).encode()
    ).hexdigest()[:16]
    checkpoints = Warehouse.open(spark, f"{output_dir}/_stages/{corpus_id}")
    docs = read_corpus_table(spark, corpus_dir)
    report, rows_in = [], docs.count()
    for name, stage in STAGES:
        table = checkpoints.table(name)
        if not (reused := table.exists()):
            table.replace(stage(spark, docs, corpus_dir))
        docs = table.read()
        rows_out = docs.count()
        report.append((name, rows_in, rows_out, reused))
        rows_in = rows_out
    publish(spark, {"sequences": assemble_sequences(docs)}, output_dir)
    return create_dataframe(
        spark, report, "stage string, rows_in long, rows_out long, reused boolean"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``prepare_sequences`` from the command line and print its report."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="folder for the sequences; use it again to resume"
    )
    options = parser.parse_args(argv)
    prepare_sequences(get_session(), options.corpus, options.output).show()


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select operator inputs, nesting the original columns in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
