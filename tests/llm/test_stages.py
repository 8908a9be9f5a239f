"""Test checkpointing pipeline stages and resuming after an interruption."""

import pytest

from patentloom.llm.stages import run_stages


def make_increment_stage(increment):
    return lambda spark, docs, folder: docs.selectExpr(f"id + {increment} AS id")


def failing(spark, docs, folder):
    raise RuntimeError("stopped")


def collect_ids_by_stage(outputs):
    return {
        name: sorted(row.id for row in df.collect()) for name, df in outputs.items()
    }


def test_resumes_after_last_completed_stage(spark, tmp_path):
    with pytest.raises(RuntimeError, match="stopped"):
        run_stages(
            [("first", make_increment_stage(10)), ("second", failing)],
            spark.range(2),
            "",
            str(tmp_path),
        )
    # Simulate an interrupted write: a finished task's output is staged but not committed.
    spark.range(7, 9).write.parquet(
        str(tmp_path / "second" / "_temporary" / "0" / "task_0")
    )

    outputs = run_stages(
        [("first", failing), ("second", make_increment_stage(100))],
        spark.range(2),
        "",
        str(tmp_path),
    )
    assert collect_ids_by_stage(outputs) == {"first": [10, 11], "second": [110, 111]}


def test_skips_stages_upstream_of_completed_stage(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "second"))
    stages = [
        ("first", failing),
        ("second", failing),
        ("third", make_increment_stage(1)),
    ]
    assert collect_ids_by_stage(
        run_stages(stages, spark.range(0), "", str(tmp_path))
    ) == {"second": [0, 1], "third": [1, 2]}


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "first").mkdir()
    (tmp_path / "first" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        run_stages(
            [("first", make_increment_stage(1))], spark.range(2), "", str(tmp_path)
        )
    assert [file.name for file in (tmp_path / "first").iterdir()] == ["notes.txt"]


def test_empty_stage_output_preserves_schema(spark, tmp_path):
    stages = [("first", make_increment_stage(1)), ("second", make_increment_stage(1))]
    assert collect_ids_by_stage(
        run_stages(stages, spark.range(0), "", str(tmp_path))
    ) == {"first": [], "second": []}
