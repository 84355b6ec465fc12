"""Tests for saving and resuming stages and for the CLI entry points. All texts are synthetic."""

import os

import pytest
from pyspark.sql.functions import col

from cabstand.llm.cli import run_operator, run_stages
from cabstand.llm.stages import save_stages
from tests.builders import values
from tests.llm.corpora import write_corpus

EXPECTED_STAGE_SIZES = [
    (0, "input", 4, 9),
    (1, "first", 3, 5),
    (2, "second", 2, 2),
    (3, "third", 1, 0),
]


class RecordingPipeline:
    """A three-stage pipeline in which each stage drops one document and records that it ran."""

    side_tables = {"second": ["benchmark"]}

    def __init__(self, spark, data_dir: str, output_dir: str) -> None:
        self.spark = spark
        self.folders = (data_dir, output_dir)
        self.ran = []
        self.failing = None
        names = ["first", "second", "third"]
        self.stages = [
            (name, self._stage(name, doc_id)) for doc_id, name in enumerate(names)
        ]

    def run(self, resume: bool, failing: str | None = None) -> list[str]:
        self.ran, self.failing = [], failing
        sizes = save_stages(
            self.spark, self.stages, self.side_tables, *self.folders, resume
        )
        assert sizes.collect() == EXPECTED_STAGE_SIZES
        return self.ran

    def _stage(self, name: str, doc_id: int):
        def stage(spark, docs, data_dir):
            if name == self.failing:
                raise OSError("stopped by the test")
            self.ran.append(name)
            return docs.where(col("doc_id") != doc_id)

        return stage


@pytest.fixture
def data_dir(spark, tmp_path_factory) -> str:
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate(["abcd", "abc", "ab", None])
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)


@pytest.fixture
def chain(spark, data_dir, tmp_path) -> RecordingPipeline:
    return RecordingPipeline(spark, data_dir, str(tmp_path))


def test_resume_reruns_from_first_stage_with_modified_input(chain, data_dir):
    assert chain.run(resume=True) == ["first", "second", "third"]
    assert chain.run(resume=True) == []
    os.utime(f"{data_dir}/benchmark.parquet", (0, 0))
    assert chain.run(resume=True) == ["second", "third"]
    os.utime(f"{data_dir}/documents.parquet", (0, 0))
    assert chain.run(resume=True) == ["first", "second", "third"]


def test_resume_after_failed_rerun_ignores_stale_outputs(chain):
    chain.run(resume=False)
    with pytest.raises(OSError, match="stopped by the test"):
        chain.run(resume=False, failing="second")
    assert chain.ran == ["first"]
    assert chain.run(resume=True) == ["second", "third"]


def test_stages_run_from_the_command_line(chain, data_dir, tmp_path, capsys):
    argv = ["--data", data_dir, "--output", str(tmp_path), "--resume"]
    assert [run_stages(chain.stages, chain.side_tables, argv) for _ in range(2)] == [
        0,
        0,
    ]
    assert chain.ran == ["first", "second", "third"]
    assert "|2|second|2|2|" in capsys.readouterr().out.replace(" ", "")


def test_operator_output_is_saved_under_operator_name(spark, data_dir, tmp_path):
    assert (
        run_operator(
            ["document_fingerprints", "--data", data_dir, f"--output={tmp_path}"]
        )
        == 0
    )
    saved = spark.read.parquet(str(tmp_path / "document_fingerprints"))
    assert saved.columns == ["doc_id", "fingerprint"]
    assert values(saved, "doc_id") == [0, 1, 2, 3]


def test_missing_table_is_reported_by_name(spark, tmp_path, capsys):
    assert (
        run_operator(["url_verdicts", f"--data={tmp_path}", f"--output={tmp_path}"])
        == 1
    )
    assert "pages.parquet" in capsys.readouterr().err
