import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, when

from seasonkeep.llm import queries
from seasonkeep.llm.ftrl import Ftrl, margins_to_probabilities
from seasonkeep.llm.language_id import (
    CharacterFeatures,
    fit_temperature,
    identify_languages,
    train_language_identifier,
)
from seasonkeep.llm.quality import WordFeatures, score_quality, train_quality_model
from seasonkeep.sources.inputs import create_dataframe
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
    write_corpus_tables,
)

FEW_WORDS = WordFeatures(bits=12)
FEW_CHARACTERS = CharacterFeatures(bits=12)


def make_labels_df(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, quality int")


def make_multilingual_docs(spark, rows):
    return create_dataframe(spark, rows, "doc_id long, text string, lang string")


def test_ftrl_update_matches_hand_computed_values():
    ftrl = Ftrl(rate=2, smoothing=1, l1=0.25, l2=0.5)
    state = np.zeros((2, 3, 1))
    ftrl.update(state, np.array([0, 2]), np.array([2.0, 0.4]), np.array([1.0]))
    assert state[:, :, 0] == pytest.approx(np.array([[-1, 0, -0.2], [1, 0, 0.04]]))
    assert ftrl.weights(*state)[:, 0].tolist() == [0.5, 0, 0]


def test_predicts_quality_for_held_out_documents(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    assert "Exchange" not in physical_plan(scores)
    rows = scores.join(
        queries.read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_predicts_language_for_held_out_documents(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir).select("doc_id", "lang")
    rows = (
        queries.language_id(spark, medium_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert accuracy >= 0.97
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.03)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    def corrupt_held_out_labels(name, column, value):
        table = queries.read_corpus_table(spark, small_dir, name)
        label = when(queries.held_out(5, 0), value).otherwise(table[column])
        return table.withColumn(column, label)

    corrupted_dir = write_corpus_tables(
        tmp_path,
        documents=corrupt_held_out_labels("documents", "lang", "xx").repartition(3),
        labels=corrupt_held_out_labels("labels", "quality", 0),
    )
    for query in (queries.quality_scores, queries.language_id):
        assert_same_rows(query(spark, corrupted_dir), query(spark, small_dir))


def test_sharded_training_on_capped_sample_learns_low_quality_bigram(spark):
    def make_text(n):
        return f"{generate_text(n, 10)} {'buy now' if n % 2 else 'now buy'} {generate_text(-n, 10)}"

    docs = corpus(spark, [(n, make_text(n)) for n in range(1, 900)])
    labels = make_labels_df(spark, [(n, 1 - n % 2) for n in range(1, 900)])
    model = train_quality_model(
        docs, labels, 300, FEW_WORDS, Ftrl(shard_rows=100, l1=0.5)
    )
    assert (
        model.scores(pa.array(map(make_text, range(1000, 1040)))).round().tolist()
        == [1, 0] * 20
    )
    assert np.count_nonzero(model.weights) < 100


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(corpus(spark, rows)).withColumn(
        "score", lit("replaced")
    )
    labels = [
        (1, 0),
        (4, 1),
        (4, 1),
        (5, 1),
        (5, 0),
        (8, 1),
        (9, None),
        (None, 0),
        (77, 1),
        (2, 9),
    ]
    model = train_quality_model(docs, make_labels_df(spark, labels), features=FEW_WORDS)
    scored = score_quality(docs, model)
    assert clashing_columns_preserved(scored) and scored.count() == len(rows)
    scores = dict(scored.select("doc_id", "score").collect())
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[4] <= 1


def test_quality_model_handles_empty_inputs(spark):
    model = train_quality_model(
        corpus(spark, []), make_labels_df(spark, []), features=FEW_WORDS
    )
    assert score_quality(corpus(spark, []), model).collect() == []
    assert score_quality(corpus(spark, [(1, "a")]), model, 0.5).collect() == [
        (1, "a", 0.5, 1)
    ]


def test_tf_idf_matches_hand_computed_values():
    features = CharacterFeatures(max_chars=2)
    (_, values), (_, empty_text_values) = features.tf_idf(
        np.ones(2**17), pa.array(["Éé", ""])
    )
    # " " and "é" occur twice; " é", "éé" and "é " once.
    weights = np.array([1, 1, 1, 1 + np.log(2), 1 + np.log(2)])
    assert np.sort(values) == pytest.approx(weights / np.linalg.norm(weights))
    assert len(empty_text_values) == 2


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, (5000, 3))
    targets = rng.multinomial(1, margins_to_probabilities(margins / 3))
    assert fit_temperature(margins, targets) == pytest.approx(3, rel=0.1)


def test_language_id_learns_rare_language_and_uses_full_text(spark):
    def generate_greek_text(seed, count):
        return "".join(random.Random(seed).choices("αβγδε ", k=10 * count))

    rows = [(n, generate_text(n, 20), "common") for n in range(600)]
    rows += [(None, generate_greek_text(n, 20), "rare") for n in range(4)] * 2
    rows += [
        (1, "12345", "digits"),
        (2, None, "nothing"),
        (3, generate_greek_text(9, 20), None),
    ]
    model = train_language_identifier(
        with_clashing_columns(make_multilingual_docs(spark, rows)), 20, FEW_CHARACTERS
    )
    assert model.languages == ["common", "rare"]
    assert model.idf.max() == pytest.approx(1 + np.log(1 + 608))

    rows = [
        *make_edge_case_rows(),
        (10, f"{generate_text(0, 1000)} {generate_greek_text(5, 90_000)}"),
        (11, "12 ... 34 😀"),
    ]
    result = identify_languages(with_clashing_columns(corpus(spark, rows)), model)
    assert clashing_columns_preserved(result) and result.count() == len(rows)
    predictions = {
        row[0]: row[1:]
        for row in result.select("doc_id", "lang_pred", "score").collect()
    }
    assert {predictions[doc_id] for doc_id in (1, 2, 3, 11)} == {("und", 0.0)}
    assert (predictions[8][0], predictions[10][0]) == ("common", "rare")


def test_language_id_handles_empty_inputs(spark):
    model = train_language_identifier(
        make_multilingual_docs(spark, []), features=FEW_CHARACTERS
    )
    assert identify_languages(corpus(spark, []), model).collect() == []
    assert identify_languages(corpus(spark, [(1, "a")]), model).collect() == [
        (1, "a", "und", 0.0)
    ]
