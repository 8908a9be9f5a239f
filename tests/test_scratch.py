"""Tests that scratch tables are written to the shared checkpoint directory and cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from patentloom import scratch


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_snapshot_collects_metrics_on_write_and_can_be_discarded(spark):
    snapshot = scratch.Snapshot(spark.range(10), total=F.sum("id"))
    folder = get_input_folder(snapshot.rows)
    assert (snapshot.count, snapshot.aggregates["total"]) == (10, 45)
    assert folder.is_relative_to(urlparse(scratch.get_checkpoint_folder(spark)).path)
    snapshot.discard()
    assert not folder.exists()


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    unscoped_dir = get_input_folder(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope():
        scoped_dir = get_input_folder(scratch.materialize(spark.range(1)))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_keeps_only_result_removes_intermediate_tables(spark):
    intermediate_dfs = []

    @scratch.keeps_only_result
    def run_job():
        intermediate_dfs.append(scratch.materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    with scratch.scratch_scope():
        result_df = run_job()
        assert (
            result_df.count() == 2
            and not get_input_folder(intermediate_dfs[0]).exists()
        )
    assert not get_input_folder(result_df).exists()


def test_release_scratch_preserves_checkpoint_dir(spark):
    table_dir = get_input_folder(scratch.materialize(spark.range(1)))
    scratch.release_scratch(spark)
    assert not table_dir.parent.exists()
    assert table_dir.parent.parent.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
