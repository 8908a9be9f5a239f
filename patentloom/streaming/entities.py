"""Streaming jobs that maintain locations, company totals and the ``patent_links`` bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.totals import count_by
from patentloom.plans import build
from patentloom.schemas import (
    LOOKUP_SCHEMAS,
    POSITION_COLUMN,
    TABLE_SCHEMAS,
    build_string_schema,
)
from patentloom.sources.batches import (
    KeyedTable,
    PatentLog,
    create_bucket_writer,
    build_bucket_filter,
)
from patentloom.streaming.feeds import StreamJob


class LocationUpsert(StreamJob):
    """Maintains the latest version of each location."""

    feeds = ("locations",)

    def start(self, locations_df: DataFrame) -> StreamingQuery:
        """Upsert the locations stream. A new version replaces the entire row, including with nulls."""
        grouped_versions = build.select_location_columns(
            drop_nulls(locations_df, "location_id")
        ).groupBy("location_id")
        latest_df = grouped_versions.agg(
            F.max_by(F.struct("city", "state", "country"), POSITION_COLUMN).alias(
                "place"
            ),
            F.count("*").alias("versions"),
        )
        return self._on_updates(
            latest_df.select("location_id", "place.*", "versions"),
            "locations",
            self._table.write,
        )

    def read(self) -> DataFrame:
        """Return the current locations, each with the number of ``versions`` seen."""
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        schema = StructType(
            [*LOOKUP_SCHEMAS["locations"], StructField("versions", LongType())]
        )
        return KeyedTable(self.spark, f"{self.folder}/locations", schema, "location_id")


class CompanyTotals(StreamJob):
    """Maintains patent counts per company for the leaderboard."""

    feeds = ("assignees",)
    static = ("inventors",)

    def start(self, assignees_df: DataFrame, inventors_df: DataFrame) -> StreamingQuery:
        """Count patents in the assignees stream that also appear in the cleaned, static ``inventors_df``."""
        linked_df = self._lookup(
            build.inventor_credits(inventors_df).select("patent_id").distinct(),
            "linked_patents",
        )
        pair_log = PatentLog(
            self.spark,
            f"{self.folder}/pairs",
            build_string_schema("patent_id", "company_id"),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_pairs_df = pair_log.add_unseen(
                build.get_patent_owner_pairs(batch_df), batch_id
            )
            pruned_linked_df = linked_df.filter(build_bucket_filter(new_pairs_df))
            update_dfs = [
                count_by(
                    skew_join(new_pairs_df, pruned_linked_df, "patent_id"),
                    "company_id",
                    name="total_patents",
                ),
                build.get_first_named_records(
                    build.select_company_mentions(batch_df), "company_id"
                ).select("company_id", "name"),
            ]
            company_name = F.coalesce(F.max("company"), F.max("name")).alias("company")
            self._table.merge(
                union_all(update_dfs),
                batch_id,
                company_name,
                F.sum("total_patents").alias("total_patents"),
            )

        return self._on_updates(assignees_df, "totals", process_batch)

    def read(self) -> DataFrame:
        """Return the current totals for companies with a name and at least one patent."""
        return drop_nulls(self._table.read(), "company", "total_patents")

    @property
    def _table(self) -> KeyedTable:
        schema = StructType.fromDDL(
            "company_id string, company string, total_patents bigint"
        )
        return KeyedTable(self.spark, f"{self.folder}/totals", schema, "company_id")


class PatentLinks(StreamJob):
    """Maintains the bridge table from independent inventor and assignee streams."""

    feeds = ("inventors", "assignees")

    def start(self, inventors_df: DataFrame, assignees_df: DataFrame) -> StreamingQuery:
        """Store the patent associations from both streams, either of which may lag the other by any amount.

        Each micro-batch then rebuilds the affected buckets, so ``patent_links`` holds the current table as plain Parquet.
        """
        association_log = PatentLog(
            self.spark, f"{self.folder}/credits", TABLE_SCHEMAS["patent_links"]
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            association_log.write(batch_df, batch_id)
            links_df = build.build_links_from_associations(
                association_log.read().filter(
                    build_bucket_filter(association_log.read_batch(batch_id))
                )
            )
            create_bucket_writer(links_df, self._bridge).option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self._bridge)

        return self._on_updates(
            build.build_patent_associations(inventors_df, assignees_df),
            "patent_links",
            process_batch,
        )

    def read(self) -> DataFrame:
        """Return the current bridge table."""
        return (
            self.spark.read.schema(TABLE_SCHEMAS["patent_links"])
            .parquet(self._bridge)
            .drop("bucket")
        )

    @property
    def _bridge(self) -> str:
        return f"{self.folder}/patent_links"
