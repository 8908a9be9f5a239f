"""Partition sizing for jobs that keep an in-memory entry for nearly every input row."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from patentloom.session import get_shuffle_partitions
from patentloom.sources.files import get_input_bytes

# Spark sizes tasks by compressed bytes, but a short id takes roughly 20x as much space in a hash table.
TASK_BYTES = 8 << 20

# Rows of ids are larger in a shuffle than in Parquet, and partitions can be coalesced later but not split.
PARTITIONS_PER_TASK = 2

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Spark uses the first key when AQE partition coalescing is enabled, and the second otherwise.
_PARTITION_COUNT_KEYS = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.shuffle.partitions",
)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Cap the partition size and scale the partition count with the input size of ``rows`` within this context.

    Unlike ``repartition``, this preserves partial aggregation and skew join handling for hot keys. Existing
    settings that produce smaller tasks take precedence, and the original settings are restored on exit.
    """
    spark = rows.sparkSession
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (*_PARTITION_SIZE_KEYS, *_PARTITION_COUNT_KEYS)
    }
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        key: min(parse_bytes(original_conf[key] or str(TASK_BYTES)), TASK_BYTES)
        for key in _PARTITION_SIZE_KEYS
    }
    min_partitions = PARTITIONS_PER_TASK * get_input_bytes(rows) // TASK_BYTES
    overrides |= {
        key: max(
            int(original_conf[key] or get_shuffle_partitions(spark)), min_partitions
        )
        for key in _PARTITION_COUNT_KEYS
    }
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
