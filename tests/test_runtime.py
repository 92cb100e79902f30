"""Tests for scratch directories and background jobs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tiercast import runtime


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = runtime.materialize(spark.range(3), "rows").inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_step_materializer_deletes_files_and_restores_config(spark):
    original_conf = spark.conf.getAll
    with runtime.step_materializer(spark, "steps") as materialize_step:
        step_df = materialize_step(spark.range(3))
        result_df = runtime.materialize(step_df, "kept")
        files = step_df.inputFiles()
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert result_df.count() == 3 and spark.conf.getAll == original_conf


def test_explicit_partition_count_is_respected_in_local_mode(spark, spread_out):
    assert runtime.get_task_count(spark) == 8


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=context), "rows"
        )


def test_background_job_error_propagates_when_with_block_returns(spark):
    def run_stage():
        with runtime.run_in_background(spark, lambda: 1 / 0):
            return "written"

    with pytest.raises(ZeroDivisionError):
        run_stage()


def test_state_materializer_retains_only_latest_state(spark):
    def files_exist(files):
        return all(Path(urlparse(file).path).exists() for file in files)

    with runtime.state_materializer(spark, "loop") as materialize_state:
        first_df = materialize_state(spark.range(3))
        first_files = first_df.inputFiles()
        second_df = materialize_state(first_df.selectExpr("id + 1 AS id"))
        assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]
        assert files_exist(second_df.inputFiles()) and not files_exist(first_files)
    assert not files_exist(second_df.inputFiles())
