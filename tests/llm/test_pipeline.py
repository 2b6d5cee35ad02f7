import pytest

import corpus_pipeline
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.scratch import stored
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    write_corpus_tables,
)

BOILERPLATE = "this line stands at the foot of a great many pages"
BENCHMARK_TEXT = generate_text(500, 30)


def write_pipeline_inputs(spark, input_dir, docs, labels=()):
    return write_corpus_tables(
        input_dir,
        documents=docs,
        labels=create_dataframe(spark, labels, "doc_id long, quality int"),
        benchmark=create_dataframe(
            spark, [(0, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    )


def iter_stage_results(spark, docs, input_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, input_dir), name)
        yield docs


@pytest.mark.usefixtures("tokenizer_path")
def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    texts = {n: f"{generate_text(n, 90)}\n{BOILERPLATE}" for n in range(30)}
    # Synthetic low-quality documents: uppercase words with exclamation marks.
    texts |= {
        n: generate_text(n, 90).upper().replace(" ", "!! ") for n in range(30, 40)
    }
    texts |= {
        40: f"{generate_text(0, 90)} again",
        41: f"{generate_text(41, 90)} {BENCHMARK_TEXT}",
    }
    docs = corpus(spark, texts.items()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dir = write_pipeline_inputs(
        spark, tmp_path, docs, [(n, int(n < 30)) for n in range(10, 37)]
    )
    *filtered, pieces = iter_stage_results(spark, docs, input_dir)

    assert all(result.dtypes == docs.dtypes for result in filtered)
    ids_by_stage = [
        {row.doc_id for row in result.collect()} for result in (*filtered, pieces)
    ]
    assert [ids ^ set(range(30)) for ids in ids_by_stage] == [
        {40, 41},
        {40, 41},
        {41},
        set(),
        set(),
    ]
    cleaned = filtered[-1].collect()
    assert [row.doc_id for row in cleaned if BOILERPLATE in row.text] == [29]
    assert all(row.n_chars == len(row.text) for row in cleaned)


@pytest.mark.usefixtures("tokenizer_path")
def test_edge_case_rows_and_clashing_columns_pass_through(spark, tmp_path):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(corpus(spark, rows)).selectExpr(
        "*",
        "0 AS predicted",
        "true AS contaminated",
        "9 AS n_dropped",
        "bigint(NULL) AS n_chars",
    )
    *filtered, pieces = iter_stage_results(
        spark, docs, write_pipeline_inputs(spark, tmp_path, docs)
    )
    for result in filtered:
        assert result.dtypes == docs.dtypes and set(result.collect()) == set(
            docs.collect()
        )
    assert pieces.filter("start = 0").count() == len(set(rows))


@pytest.mark.usefixtures("tokenizer_path")
def test_interrupted_job_resumes_only_for_same_corpus(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    def run_pipeline(input_dir, last_stage):
        stages = [("clean", corpus_pipeline.remove_contaminated), ("pack", last_stage)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        report = corpus_pipeline.prepare_sequences(
            spark, input_dir, f"{tmp_path}/out"
        ).collect()
        [sequence] = spark.read.parquet(f"{tmp_path}/out/sequences").collect()
        return report, sequence.n_tokens

    first_dir = write_pipeline_inputs(
        spark, tmp_path / "first", corpus(spark, enumerate(["a", None, BENCHMARK_TEXT]))
    )
    with pytest.raises(InterruptedError):
        run_pipeline(first_dir, interrupt)
    resumed = run_pipeline(first_dir, corpus_pipeline.pack_sequences)
    assert resumed == ([("clean", 3, 2, True), ("pack", 2, 2, False)], 3)

    second_dir = write_pipeline_inputs(
        spark, tmp_path / "second", corpus(spark, [(0, "a")])
    )
    fresh = run_pipeline(second_dir, corpus_pipeline.pack_sequences)
    assert fresh == ([("clean", 1, 1, False), ("pack", 1, 1, False)], 2)


@pytest.mark.usefixtures("tokenizer_path")
def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, corpus(spark, []))
    ).isEmpty()
