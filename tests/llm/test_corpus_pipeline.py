"""Tests that each pipeline stage's output feeds the next. The insult and password are synthetic."""

import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.checking import assert_rows_equal
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text


def run_corpus_pipeline(spark, data_dir, rows):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        str(data_dir / "labels.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    return [
        spark.read.parquet(str(data_dir / "out" / name)) for name in stage_names
    ], packed_df


def test_each_stage_removes_its_target_content(spark, tmp_path):
    rewrapped_text = generate_text(21, 90).replace(" ", "\n").replace("\n", " ", 40)
    rows = [
        (20, "You worthless idiot, you moron."),
        (21, generate_text(21, 90)),
        (22, f"{generate_text(22, 50)}\n{generate_text(21, 88)}"),
        (23, generate_text(21, 90)),
        (24, rewrapped_text),
        (25, "The password=madeup123 opens it."),
    ]
    stage_dfs, packed_df = run_corpus_pipeline(spark, tmp_path, rows + EDGE_CASE_ROWS)
    assert all(df.columns == documents(spark, []).columns for df in stage_dfs)
    target_dfs = [df.filter("doc_id BETWEEN 20 AND 25") for df in stage_dfs]
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in target_dfs]
    assert ids_by_stage == [
        [21, 22, 23, 24, 25],
        [21, 22, 24, 25],
        [21, 22, 25],
        [21, 22, 25],
    ]

    expected_texts = [
        generate_text(21, 90),
        generate_text(22, 50),
        "The [REDACTED] opens it.",
    ]
    assert_rows_equal(
        target_dfs[-1].select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )
    assert_rows_equal(
        packed_df.filter("start = 0").select("doc_id"),
        stage_dfs[-1].select("doc_id").collect(),
    )


def test_handles_empty_corpus_and_rejects_existing_output(spark, tmp_path):
    _, packed_df = run_corpus_pipeline(spark, tmp_path, [])
    assert packed_df.count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
