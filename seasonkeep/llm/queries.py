"""Predefined corpus queries, each applying one operator to a directory's full ``documents`` table.

Queries that train a model exclude one fold of documents, selected by id, and flag it as
``held_out``, so the output can be used to evaluate the model on unseen text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from seasonkeep.llm.corpus import text_or_empty
from seasonkeep.llm.decontamination import find_contamination
from seasonkeep.llm.exact_dedup import find_exact_duplicates
from seasonkeep.llm.language_id import identify_languages, train_language_identifier
from seasonkeep.llm.language_model import score_texts, train_language_model
from seasonkeep.llm.line_dedup import drop_shared_lines
from seasonkeep.llm.minhash import MinHash
from seasonkeep.llm.near_dedup import find_near_duplicates
from seasonkeep.llm.packing import pack_documents
from seasonkeep.llm.passage_dedup import drop_repeated_passages
from seasonkeep.llm.quality import score_quality, train_quality_model
from seasonkeep.llm.surrogates import replace_personal_data

SURROGATE_KEY_SETTING = "spark.seasonkeep.surrogates.secret"
# For demos only: this key is public and does not protect any data.
PUBLIC_SURROGATE_KEY = "public example key"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the 50,000-token byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(num_folds: int, fold: int) -> Column:
    """Flag rows where the id's CRC-32 modulo ``num_folds`` equals ``fold``, or the id is null."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(assigned_fold == fold, lit(True)).alias("held_out")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    return find_exact_duplicates(read_corpus_table(spark, sf_dir))


def retrieval_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the chunks with token id checksums."""
    chunks = pack_documents(read_corpus_table(spark, sf_dir), default_tokenizer())
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    cleaned = drop_repeated_passages(read_corpus_table(spark, sf_dir))
    has_repeats = (col("n_cuts") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", has_repeats, "n_cuts", "cut_bytes", "source_ids", "text"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's log10 probability under the neural model and an add-one unigram model."""
    docs = read_corpus_table(spark, sf_dir)
    is_held_out = held_out(7, 2)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def personal_data_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates, using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)
    pseudonymized = replace_personal_data(read_corpus_table(spark, sf_dir), key)
    return pseudonymized.select("doc_id", "n_replaced", "kinds", "text")


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by a word-bigram Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, sf_dir), MinHash(shingle_words=2)
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of dropped shared lines and a digest of the remaining text."""
    cleaned = drop_shared_lines(read_corpus_table(spark, sf_dir))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probability that each text is high quality, from a model trained on ``labels``."""
    docs = read_corpus_table(spark, sf_dir)
    is_held_out = held_out(5, 0)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out)
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", is_held_out, "score", "predicted")


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each text's most likely language, with a calibrated probability."""
    docs = read_corpus_table(spark, sf_dir)
    is_held_out = held_out(5, 0)
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each text's word 13-gram overlap with ``benchmark`` and summarize matching items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
