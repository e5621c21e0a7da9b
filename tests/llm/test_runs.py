"""Tests for resuming an interrupted pipeline run."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kithstar.llm.runs import PipelineRun


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "input"
    path.write_text("first delivery")
    return path


def test_resume_skips_completed_steps(spark, source, tmp_path):
    output_dir = tmp_path / "out"
    run = PipelineRun(spark, str(source), str(output_dir))
    run.step("first", lambda: spark.range(5))
    with pytest.raises(PySparkException):
        run.step(
            "second", lambda: spark.range(5).select(F.raise_error("lost").cast("long"))
        )

    resumed_run = PipelineRun(spark, str(source), str(output_dir))
    assert resumed_run.step("first", lambda: pytest.fail("computed twice")).count() == 5
    assert resumed_run.step("second", lambda: spark.range(0)).collect() == []
    row_counts = {
        path.stem: json.loads(path.read_text())["rows"]
        for path in output_dir.glob("*.json")
    }
    assert row_counts == {"first": 5, "second": 0}


def test_resume_rejects_changed_input(spark, source, tmp_path):
    PipelineRun(spark, str(source), str(tmp_path / "out")).step(
        "first", lambda: spark.range(5)
    )
    source.write_text("a second, longer delivery")
    with pytest.raises(ValueError, match="another input"):
        PipelineRun(spark, str(source), str(tmp_path / "out")).step(
            "first", lambda: spark.range(5)
        )


def test_rejects_output_dir_inside_input_dir(spark, tmp_path):
    with pytest.raises(ValueError):
        PipelineRun(spark, str(tmp_path), str(tmp_path / "out"))
