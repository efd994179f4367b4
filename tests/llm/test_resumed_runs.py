"""Tests for resuming an interrupted pipeline run, using stub stages that record their calls."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from feedmart.errors import JobFailure
from tests.llm.support import make_docs, write_corpus


class Stages:
    """Stub stages where stage n drops ``doc_id`` n. The stage named by ``broken`` fails while writing its last row."""

    NAMES = ("first", "second", "third")

    def __init__(self):
        self.calls, self.broken = [], None

    def named(self, name):
        def run_stage(spark, docs, sf_dir):
            self.calls.append(name)
            assertion_passes = F.assert_true(
                (F.col("doc_id") < 4) | F.lit(name != self.broken)
            ).isNull()
            return docs.filter(
                (F.col("doc_id") != self.NAMES.index(name)) & assertion_passes
            )

        return name, run_stage


@pytest.fixture
def stages(monkeypatch):
    stages = Stages()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [stages.named(name) for name in Stages.NAMES]
    )
    return stages


@pytest.fixture
def dataset(tmp_path):
    return write_corpus(tmp_path, make_docs("abcde"))


def test_run_resumes_from_failed_stage(spark, stages, dataset, tmp_path, capsys):
    output_dir = tmp_path / "prepared"
    args = ["--dataset", dataset, "--output", str(output_dir)]
    stages.broken = "second"
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.main(args, spark)
    assert [path.name for path in output_dir.iterdir() if path.is_dir()] == ["first"]

    stages.broken = None
    for _ in range(2):
        corpus_pipeline.main(args, spark)
        assert json.loads(capsys.readouterr().out) == {
            "first": 4,
            "second": 3,
            "third": 2,
        }
    assert stages.calls == ["first", "second", "second", "third"]


def test_rejects_output_dir_from_another_dataset(
    spark, stages, dataset, tmp_path, tmp_path_factory
):
    output_dir = str(tmp_path / "prepared")
    corpus_pipeline.run(spark, dataset, output_dir)
    with pytest.raises(JobFailure, match="does not belong"):
        corpus_pipeline.run(
            spark,
            write_corpus(tmp_path_factory.mktemp("other"), make_docs("xyz")),
            output_dir,
        )


def test_rejects_stage_output_with_unknown_provenance(spark, stages, dataset, tmp_path):
    (tmp_path / "prepared" / "first").mkdir(parents=True)
    with pytest.raises(JobFailure, match="does not belong"):
        corpus_pipeline.run(spark, dataset, str(tmp_path / "prepared"))


def test_rejects_stage_rerun_when_downstream_output_exists(
    spark, stages, dataset, tmp_path
):
    output_dir = tmp_path / "prepared"
    corpus_pipeline.run(spark, dataset, str(output_dir))
    (output_dir / "second").rename(tmp_path / "set_aside")
    with pytest.raises(JobFailure, match="stages before it"):
        corpus_pipeline.run(spark, dataset, str(output_dir))
