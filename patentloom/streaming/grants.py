"""Streaming jobs for grant rows, which must arrive in ``file_pos`` order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patentloom.functions.dates import REPORT_YEARS, YearRange
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.running import OrderedRows
from patentloom.operators.totals import grand_total
from patentloom.plans import build
from patentloom.schemas import POSITION_COLUMN, TABLE_SCHEMAS, build_string_schema
from patentloom.scratch import materialize
from patentloom.sources.batches import PatentLog, SummaryTable, build_bucket_filter
from patentloom.streaming.feeds import StreamJob


class PatentLoad(StreamJob):
    """Incrementally loads the patents table, deduplicating by ``patent_id``."""

    feeds = ("patents",)
    static = ("applications",)

    def start(
        self, patents_df: DataFrame, applications_df: DataFrame
    ) -> StreamingQuery:
        """Load the patents stream, enriched with filing dates from the cleaned, static ``applications_df``."""
        filings_df = self._lookup(
            build.get_earliest_filings(applications_df), "filings"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            grants_df = materialize(build.get_first_grants(batch_df))
            matched_filings_df = filings_df.filter(build_bucket_filter(grants_df)).join(
                grants_df, "patent_id", "left_semi"
            )
            self._table.add_unseen(
                build.with_filing_date(grants_df, matched_filings_df),
                batch_id,
                "patent_id",
            )

        return self._on_updates(patents_df, "patents", process_batch)

    def read(self) -> DataFrame:
        """Return the patents loaded so far."""
        return self._table.read().drop("bucket")

    @property
    def _table(self) -> PatentLog:
        return PatentLog(self.spark, f"{self.folder}/patents", TABLE_SCHEMAS["patents"])


class YearlyTrends(StreamJob):
    """Maintains patent counts per grant year."""

    feeds = ("patents",)

    def start(self, patents_df: DataFrame) -> StreamingQuery:
        """Count each patent in the stream once, using the grant year of its first row."""
        counted_log = PatentLog(
            self.spark,
            f"{self.folder}/counted",
            build_string_schema("patent_id").add("year", "integer"),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_grants_df = counted_log.add_unseen(
                build.get_first_grants(batch_df), batch_id, "patent_id"
            )
            increments_df = drop_nulls(new_grants_df, "year").selectExpr(
                "year", "1 AS total_patents"
            )
            grouped_counts = increments_df.unionByName(
                self._table.read(before=batch_id)
            ).groupBy("year")
            self._table.write(
                grouped_counts.agg(F.sum("total_patents").alias("total_patents")),
                batch_id,
            )

        return self._on_updates(patents_df, "years", process_batch)

    def read(self, years: YearRange = REPORT_YEARS) -> DataFrame:
        """Return the current patent counts for the given years."""
        return self._table.read().filter(years.covers())

    @property
    def _table(self) -> SummaryTable:
        return SummaryTable(
            self.spark,
            f"{self.folder}/years",
            StructType.fromDDL("year int, total_patents bigint"),
        )


class LateGrants(StreamJob):
    """Counts late-arriving rows per grant month, measured against the latest grant date seen before each row."""

    feeds = ("patents",)

    def start(
        self, patents_df: DataFrame, late_threshold_days: int = 28
    ) -> StreamingQuery:
        """Monitor the stream. Rows more than ``late_threshold_days`` behind are flagged as late but still counted."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_stats_df = self._table.read(before=batch_id)
            running_max_df = (
                OrderedRows.of(batch_df, POSITION_COLUMN)
                .max_before("newest", F.col("grant_date"))
                .rows
            )
            max_grant_date = F.greatest(
                "grant_date",
                "newest",
                grand_total(previous_stats_df, F.max("newest_date")),
            )
            updates_df = running_max_df.withColumn(
                "delay", F.datediff(max_grant_date, "grant_date")
            ).select(
                F.trunc("grant_date", "month").alias("grant_month"),
                F.lit(1).alias("row_count"),
                (F.col("delay") > late_threshold_days).cast("int").alias("late_rows"),
                F.col("delay").alias("max_delay_days"),
                F.col("grant_date").alias("newest_date"),
            )
            sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "late_rows")]
            max_exprs = [
                F.max(name).alias(name) for name in ("max_delay_days", "newest_date")
            ]
            self._table.write(
                updates_df.unionByName(previous_stats_df)
                .groupBy("grant_month")
                .agg(*sum_exprs, *max_exprs),
                batch_id,
            )

        grant_dates_df = drop_nulls(
            build.parse_grants(patents_df), "grant_date"
        ).select(POSITION_COLUMN, "grant_date")
        return self._on_updates(grant_dates_df, "months", process_batch)

    def read(self) -> DataFrame:
        """Return the current row count, late row count and maximum delay per grant month."""
        return self._table.read().drop("newest_date")

    @property
    def _table(self) -> SummaryTable:
        ddl = "grant_month date, row_count bigint, late_rows bigint, max_delay_days int, newest_date date"
        return SummaryTable(
            self.spark, f"{self.folder}/months", StructType.fromDDL(ddl)
        )
