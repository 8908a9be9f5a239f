"""Streaming extract reader and the base class for jobs that write streams to tables.

Each job owns a folder containing its table and checkpoint, and resumes from that checkpoint on
restart. Jobs use no watermarks because late rows must always be counted. State from earlier batches
is stored in the job's own tables, so each micro-batch is an ordinary Spark job with map-side
aggregation before any shuffle and skew handling for hot keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patentloom.functions.text import MISSING_TOKENS
from patentloom.schemas import EXTRACT_LAYOUTS
from patentloom.scratch import scratch_scope
from patentloom.sources.batches import PatentLog
from patentloom.sources.extracts import Extracts, clean_extract


def read_extract_stream(
    spark: SparkSession,
    input_folder: str,
    extract_name: str,
    files_per_batch: int | None = None,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Stream cleaned rows from the Parquet files in ``<input_folder>/<extract_name>``, oldest file first."""
    reader = spark.readStream.schema(EXTRACT_LAYOUTS[extract_name].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return clean_extract(
        reader.parquet(f"{input_folder}/{extract_name}"), extract_name, tokens
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a result in ``folder``.

    Without ``interval``, the job processes all available data and stops. With an interval such as
    ``"10 minutes"``, it keeps running on a processing-time trigger.
    """

    # Extracts passed to ``start``, in argument order: streaming inputs first, then static inputs.
    feeds: tuple[str, ...]
    static: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *extract_dfs: DataFrame) -> StreamingQuery:
        """Start the job on cleaned extracts from any source."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def run(
        self,
        input_folder: str,
        extracts: Extracts | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Process the streams in ``input_folder`` until the query terminates, propagating any failure."""
        if self.static and extracts is None:
            raise ValueError(
                f"this job also needs the static extract of {' and '.join(self.static)}"
            )
        tokens = extracts.tokens if extracts else MISSING_TOKENS
        streams = [
            read_extract_stream(self.spark, input_folder, name, files_per_batch, tokens)
            for name in self.feeds
        ]
        query = self.start(*streams, *(extracts.cleaned(name) for name in self.static))
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _on_updates(
        self,
        stream_df: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's updated rows to ``write_batch``, which must be idempotent."""

        def write_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write_batch(batch_df, batch_id)

        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        return (
            writer.trigger(**self._trigger)
            .outputMode("update")
            .foreachBatch(write_in_scratch_scope)
            .start()
        )

    def _lookup(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize a static lookup table once per job start, bucketed by ``patent_id``."""
        table = PatentLog(self.spark, f"{self.folder}/{name}", df.schema)
        table.write(df, 0)
        return table.read()
