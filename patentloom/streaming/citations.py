"""Streaming job for citation rows, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import union_all
from patentloom.operators.totals import count_by
from patentloom.plans import build
from patentloom.schemas import TABLE_SCHEMAS, build_string_schema
from patentloom.sources.batches import AppendTable, KeyedTable, PatentLog
from patentloom.streaming.feeds import StreamJob


class CitationCounts(StreamJob):
    """Appends incoming rows to the citations table and updates the counts for each cited patent."""

    feeds = ("citations",)

    def start(self, citations_df: DataFrame) -> StreamingQuery:
        """Write each micro-batch and increment the cited patents' counts by its rows and new citation pairs."""
        pair_log = PatentLog(
            self.spark,
            f"{self.folder}/pairs",
            build_string_schema("patent_id", "citation_patent_id"),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._citations.write(batch_df, batch_id)
            cited_df = drop_nulls(
                self._citations.read_batch(batch_id), "citation_patent_id"
            )
            new_pairs_df = pair_log.add_unseen(
                cited_df.filter("patent_id <> citation_patent_id"), batch_id
            )
            update_dfs = [
                count_by(cited_df, "citation_patent_id", name="citation_rows"),
                count_by(new_pairs_df, "citation_patent_id", name="citing_patents"),
            ]
            sum_exprs = (
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("citation_rows", "citing_patents")
            )
            self._counts.merge(union_all(update_dfs), batch_id, *sum_exprs)

        return self._on_updates(
            build.build_citations(citations_df), "citations", process_batch
        )

    def read(self) -> DataFrame:
        """Return total ``citation_rows`` and distinct ``citing_patents`` (excluding itself) for each cited patent."""
        return self._counts.read()

    def read_citations(self) -> DataFrame:
        """Return the current citations table."""
        return self._citations.read()

    @property
    def _citations(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder}/citations", TABLE_SCHEMAS["citations"]
        )

    @property
    def _counts(self) -> KeyedTable:
        schema = StructType.fromDDL(
            "citation_patent_id string, citation_rows bigint, citing_patents bigint"
        )
        return KeyedTable(
            self.spark, f"{self.folder}/counts", schema, "citation_patent_id"
        )
