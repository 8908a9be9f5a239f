"""Run pipeline stages and checkpoint their outputs to durable storage, so that an interrupted run can resume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from patentloom.scratch import scratch_scope
from patentloom.sources.files import create_append_writer, exists, glob_paths

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Run the stages in order, write each output as Parquet to ``<out_dir>/<name>``, and return the stored outputs.

    The run resumes after the last completed stage in ``out_dir``, so different documents or settings need a new
    ``out_dir``. Earlier outputs are not required and are omitted if missing. Existing data is never overwritten.
    """
    spark = docs.sparkSession
    outputs = {
        name: spark.read.parquet(f"{out_dir}/{name}")
        for name, _ in stages
        if exists(spark, f"{out_dir}/{name}/_SUCCESS")
    }
    num_completed = max(
        (number for number, (name, _) in enumerate(stages, 1) if name in outputs),
        default=0,
    )
    if num_completed:
        docs = outputs[stages[num_completed - 1][0]]
    for name, stage in stages[num_completed:]:
        path = f"{out_dir}/{name}"
        if glob_paths(spark, f"{path}/[!_.]*"):
            raise FileExistsError(
                f"{path} holds files but no complete result; move them away or choose another folder"
            )
        with scratch_scope():
            create_append_writer(stage(spark, docs, data_dir)).parquet(path)
        docs = outputs[name] = spark.read.parquet(path)
    return outputs
