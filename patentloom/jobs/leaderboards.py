"""Full leaderboards of inventors, companies and countries, updated incrementally with each delivery.

Leaderboards are stored as numbered revisions. A revision contains the entries that its delivery may have
affected, recomputed from the stored tables, so rewriting it after an interrupted run is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.ranking import with_ranks
from patentloom.operators.totals import count_distinct_by
from patentloom.register import Register
from patentloom.scratch import keeps_only_result, materialize
from patentloom.sizing import small_tasks
from patentloom.sources.batches import KeyedTable
from patentloom.sources.extracts import Extracts

_SCHEMA = "entry struct<board: string, entity_id: string>, patents bigint"


class Leaderboards:
    """Distinct patent counts for every named inventor, named company and inventor country."""

    def __init__(self, register: Register, folder: str):
        self._register = register
        self._table = KeyedTable(
            register.spark, folder, StructType.fromDDL(_SCHEMA), "entry"
        )

    def create(self) -> None:
        """Compute counts for all entries and write them as revision 0 in a new folder."""
        if any(self._table.batches()):
            raise FileExistsError(
                f"{self._table.folder} holds later revisions; start a new load's boards elsewhere"
            )
        self._store_counts(self._credits(), 0)

    def refresh(self, delivery: Extracts, revision: int) -> None:
        """Write a revision, numbered from 1, for a delivery that has already been applied to the register."""
        register = self._register
        inventors = delivery.cleaned("inventors")
        assignees = delivery.cleaned("assignees")
        # A patent's first inventor row also makes it count toward its existing owners.
        patents_with_inventors = inventors.select("patent_id").distinct()
        existing_owners = skew_join(
            register.patent_links, patents_with_inventors, "patent_id", "left_semi"
        )
        inventor_countries = register.inventors.join(
            inventors.select("inventor_id").distinct(), "inventor_id", "left_semi"
        )
        entry_dfs = [
            _build_board_entries(inventors, "inventor", "inventor_id"),
            _build_board_entries(assignees, "company", "assignee_id"),
            _build_board_entries(existing_owners, "company", "company_id"),
            _build_board_entries(inventor_countries, "country", "country"),
        ]
        affected_entries = union_all(df.select("entry") for df in entry_dfs).distinct()
        self._store_counts(
            skew_join(self._credits(), affected_entries, "entry", "left_semi"), revision
        )

    @keeps_only_result
    def moves(self, revision: int) -> DataFrame:
        """Return each entry's patent count and rank before and after a revision; prior values are null if it is new."""

        def read_rankings(before_revision: int, suffix: str) -> DataFrame:
            counts = materialize(
                self._table.read(before_revision).selectExpr(
                    "entry.*", f"patents AS patents_{suffix}"
                )
            )
            return with_ranks(
                counts, f"patents_{suffix}", **{f"rank_{suffix}": ("board",)}
            )

        joined = read_rankings(revision + 1, "after").join(
            read_rankings(revision, "before"), ["board", "entity_id"], "left"
        )
        return joined.select(
            "board",
            "entity_id",
            "patents_before",
            "patents_after",
            "rank_before",
            "rank_after",
        )

    def _store_counts(self, credits: DataFrame, revision: int) -> None:
        # Each task holds every distinct credit that it reads in memory.
        with small_tasks(credits):
            self._table.write(
                count_distinct_by(credits, "entry", patents="patent_id"), revision
            )

    def _credits(self) -> DataFrame:
        register = self._register
        by_inventor = skew_join(
            register.inventor_credits, register.inventors, "inventor_id"
        )
        by_company = skew_join(
            register.patent_links, register.company_ids, "company_id", "left_semi"
        )
        entry_dfs = [
            _build_board_entries(by_inventor, "inventor", "inventor_id"),
            _build_board_entries(by_inventor, "country", "country"),
            _build_board_entries(by_company, "company", "company_id"),
        ]
        return union_all(df.select("entry", "patent_id") for df in entry_dfs)


def _build_board_entries(df: DataFrame, board: str, key: str) -> DataFrame:
    entry = F.struct(F.lit(board).alias("board"), F.col(key).alias("entity_id"))
    return drop_nulls(df, key).withColumn("entry", entry)
