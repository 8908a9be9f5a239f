"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

import random
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Codec for scratch and stored tables. High-cardinality IDs only compress with entropy coding.
COMPRESSION = "zstd"

_OUTPUT_FILE_GLOB = "{part-*,.*.crc,_SUCCESS,_temporary,.spark-staging-*,bucket=*}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files in bytes."""
    files = (
        resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return sum(file_system.getFileStatus(path).getLen() for file_system, path in files)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.isDirectory(hadoop_path):
        raise FileExistsError(f"{path} is a folder, so it is not replaced")
    if file_system.getScheme() == "file":
        # Use the raw local file system to avoid creating a hidden checksum sidecar file.
        file_system = file_system.getRawFileSystem()
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that does not commit staged files left behind by a killed job."""
    # Jobs stage their files under their attempt ID, which defaults to 0.
    attempt_id = random.SystemRandom().randrange(1, 1 << 31)
    return df.write.option("mapreduce.job.application.attempt.id", attempt_id).mode(
        "append"
    )


def create_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Create an overwrite-mode writer after checking that ``folder`` contains only Spark output.

    Jobs write to fixed names under their output folder. This check prevents a mistyped
    path from deleting unrelated files that happen to share one of those names.
    """
    file_system, path = resolve_hadoop_path(df.sparkSession, folder)
    if file_system.exists(path):
        spark_outputs = file_system.globStatus(
            resolve_hadoop_path(df.sparkSession, f"{folder}/{_OUTPUT_FILE_GLOB}")[1]
        )
        if len(file_system.listStatus(path)) > len(spark_outputs or ()):
            raise FileExistsError(
                f"{folder} holds files that no job wrote, so it is not replaced"
            )
    return df.write.mode("overwrite")
