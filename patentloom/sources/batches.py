"""Incremental Parquet tables whose update cost scales with batch size rather than table size.

Each batch is a ``batch=N`` partition that becomes visible once Spark writes its ``_SUCCESS`` marker.
Rewriting a batch ID overwrites that partition, so replaying a batch after a failure is idempotent.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentloom.operators.joins import skew_join, union_all
from patentloom.scratch import materialize, scratch_scope
from patentloom.sources.files import glob_paths, create_overwrite_writer

# A keyed table writes a full snapshot whenever the batch ID is a multiple of this, which bounds
# read cost. Partitions older than the latest snapshot can be expired.
FULL_BATCH_INTERVAL = 16

# Number of hash buckets for tables partitioned by patent. Must not change during a table's lifetime.
NUM_BUCKETS = 16


def patent_bucket() -> Column:
    """Hash ``patent_id`` to a bucket, ignoring the last five digits so that new grants are co-located."""
    return F.expr(
        f"int(pmod(xxhash64(left(patent_id, length(patent_id) - 5)), {NUM_BUCKETS}))"
    )


def build_bucket_filter(rows: DataFrame) -> Column:
    """Build a partition-pruning filter for the buckets that contain the patents in ``rows``."""
    return F.col("bucket").isin(
        [bucket for (bucket,) in rows.select(patent_bucket()).distinct().collect()]
    )


def create_bucket_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Create a writer that overwrites ``folder``, partitioned by bucket. Large buckets are split across tasks."""
    bucketed_df = rows.withColumn("bucket", patent_bucket()).hint("rebalance", "bucket")
    return create_overwrite_writer(bucketed_df, folder).partitionBy("bucket")


class AppendTable:
    """An append-only table partitioned by batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those less than ``before``."""
        success_markers = glob_paths(self.spark, f"{self.folder}/batch=*/_SUCCESS")
        batch_ids = (
            int(marker.split("/")[-2].removeprefix("batch="))
            for marker in success_markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the given batch. The signature is compatible with ``foreachBatch``."""
        folder = f"{self.folder}/batch={batch_id}"
        create_overwrite_writer(rows.to(self.schema), folder).parquet(folder)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._scan(self.batches(before)).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([batch_id]).drop("batch")

    def _scan(self, batch_ids: list[int]) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema]).add("batch", "long"))
        if batch_ids:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(
            *(f"{self.folder}/batch={batch_id}" for batch_id in batch_ids)
        )


class PatentLog(AppendTable):
    """A patent fact table, bucketed by ``patent_id`` so that each batch scans only the buckets it affects."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        super().__init__(spark, folder, StructType([*schema]).add("bucket", "integer"))
        self._facts = schema

    def write(self, rows: DataFrame, batch_id: int) -> None:
        folder = f"{self.folder}/batch={batch_id}"
        create_bucket_writer(rows.to(self._facts), folder).parquet(folder)

    def add_unseen(self, rows: DataFrame, batch_id: int, *keys: str) -> DataFrame:
        """Write and return distinct rows, deduplicated against earlier batches on ``keys`` (default: all columns)."""
        batch_df = materialize(rows.select(self._facts.names).distinct())
        keys = list(keys or self._facts.names)
        # Semi-join to the batch first so that the history is scanned but not shuffled.
        existing_df = (
            self.read(before=batch_id)
            .filter(build_bucket_filter(batch_df))
            .join(batch_df, keys, "left_semi")
        )
        self.write(batch_df.join(existing_df, keys, "left_anti"), batch_id)
        return self.read_batch(batch_id).drop("bucket")


class SummaryTable(AppendTable):
    """A small table, such as one row per year, that every batch writes as a full snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(self.batches(before)[-1:]).drop("batch")


class KeyedTable(AppendTable):
    """A merge-on-read table in which each batch replaces all earlier rows with matching keys."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str):
        super().__init__(spark, folder, schema)
        self.key = key

    def merge(self, updates_df: DataFrame, batch_id: int, *aggregates: Column) -> None:
        """Aggregate ``updates_df`` with the existing rows for the same keys and upsert the result."""
        existing_df = self.read(before=batch_id).join(
            updates_df.select(self.key).distinct(), self.key, "left_semi"
        )
        self.write(
            union_all([existing_df, updates_df]).groupBy(self.key).agg(*aggregates),
            batch_id,
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` as the given batch."""
        if batch_id == 0 or batch_id % FULL_BATCH_INTERVAL:
            super().write(rows, batch_id)
            return
        with scratch_scope():
            changes_df = materialize(rows.to(self.schema))
            unchanged_df = skew_join(
                self.read(before=batch_id),
                changes_df.select(self.key).distinct(),
                self.key,
                "left_anti",
            )
            super().write(unchanged_df.unionByName(changes_df), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        batch_ids = self.batches(before)
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % FULL_BATCH_INTERVAL == 0),
            default=0,
        )
        snapshot_df = self._scan(
            [batch_id for batch_id in batch_ids if batch_id == snapshot_id]
        ).drop("batch")
        incremental_ids = [batch_id for batch_id in batch_ids if batch_id > snapshot_id]
        if not incremental_ids:
            return snapshot_df
        changes_df = self._scan(incremental_ids)
        latest_versions_df = changes_df.groupBy(self.key).agg(
            F.max("batch").alias("batch")
        )
        unchanged_df = skew_join(snapshot_df, latest_versions_df, self.key, "left_anti")
        updated_df = skew_join(
            changes_df, latest_versions_df, [self.key, "batch"], "left_semi"
        ).drop("batch")
        return unchanged_df.unionByName(updated_df).select(*self.schema.names)
