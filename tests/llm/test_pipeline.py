"""Tests for the corpus pipeline: resuming after a failure and handling empty input."""

import shutil

import pytest

import corpus_pipeline
from tests.llm.corpus import documents


def test_resumes_from_failed_stage(spark, small_dir, tmp_path, monkeypatch, capsys):
    calls = []

    def make_stage(name, condition):
        def run_stage(_, docs_df, __):
            calls.append(name)
            if calls == ["first", "second"]:
                raise OSError("made-up failure")
            return docs_df.filter(condition)

        return name, run_stage

    stages = [make_stage("first", "doc_id < 10"), make_stage("second", "doc_id > 5")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(OSError, match="made-up"):
        corpus_pipeline.main([small_dir, str(tmp_path)])
    corpus_pipeline.main([small_dir, str(tmp_path), "--start-at=second"])
    assert calls == ["first", "second", "second"]
    assert capsys.readouterr().out.splitlines() == ["first: 10 rows", "second: 4 rows"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, small_dir, stage):
    assert stage(spark, documents(spark, []), small_dir).collect() == []
