"""The patent register: its loaded tables and the derived DataFrames used by analyses."""

from abc import ABC, abstractmethod
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.dates import YearRange
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join
from patentloom.operators.totals import count_by, grand_total, row_count
from patentloom.plans import build
from patentloom.schemas import TABLE_SCHEMAS
from patentloom.sources.extracts import Extracts
from patentloom.sources.store import TableStore


class Register(ABC):
    """Data access interface for analyses. Each attribute is initialized lazily on first access."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return a table or lookup table by its name in ``schemas.STORED_SCHEMAS``."""

    @cached_property
    def patents(self) -> DataFrame:
        return self.table("patents")

    @cached_property
    def inventors(self) -> DataFrame:
        return self.table("inventors")

    @cached_property
    def companies(self) -> DataFrame:
        return self.table("companies")

    @cached_property
    def patent_links(self) -> DataFrame:
        return self.table("patent_links")

    @cached_property
    def classifications(self) -> DataFrame:
        return self.table("classifications")

    @cached_property
    def citations(self) -> DataFrame:
        return self.table("citations")

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @cached_property
    def lead_classes(self) -> DataFrame:
        return self.table("lead_classes")

    @cached_property
    def grants(self) -> DataFrame:
        """The patents table without the ``filing_date`` column."""
        return self.patents.drop("filing_date")

    @cached_property
    def inventor_names(self) -> DataFrame:
        """(inventor_id, name) of the loaded inventors."""
        return self.inventors.select("inventor_id", "name")

    @cached_property
    def company_names(self) -> DataFrame:
        """(company_id, name, type) of the loaded companies."""
        return self.companies.select("company_id", "name", "type")

    @cached_property
    def inventor_ids(self) -> DataFrame:
        """The ids of the loaded inventors."""
        return self.inventor_names.select("inventor_id")

    @cached_property
    def company_ids(self) -> DataFrame:
        """The ids of the loaded companies."""
        return self.company_names.select("company_id")

    @cached_property
    def inventor_credits(self) -> DataFrame:
        """All (patent_id, inventor_id) pairs in the bridge table. May contain duplicates."""
        return self.patent_links.select("patent_id", "inventor_id")

    @cached_property
    def linked_patents(self) -> DataFrame:
        """The distinct patent ids in the bridge table."""
        return self.inventor_credits.select("patent_id").distinct()

    @cached_property
    def patent_inventors(self) -> DataFrame:
        """The distinct (patent_id, inventor_id) pairs in the bridge table, including inventors with no name."""
        return self.inventor_credits.distinct()

    @cached_property
    def patent_owners(self) -> DataFrame:
        """The distinct (patent_id, company_id) pairs in the bridge table, including companies with no name."""
        return (
            drop_nulls(self.patent_links, "company_id")
            .select("patent_id", "company_id")
            .distinct()
        )

    @cached_property
    def company_patents(self) -> DataFrame:
        """``patent_owners`` filtered to the loaded companies."""
        return skew_join(
            self.patent_owners, self.company_ids, "company_id", "left_semi"
        )

    @cached_property
    def placed_inventors(self) -> DataFrame:
        """``inventor_credits`` joined to the inventor's ``country``, excluding inventors with no known country."""
        countries = drop_nulls(self.inventors, "country").select(
            "inventor_id", "country"
        )
        return skew_join(self.inventor_credits, countries, "inventor_id")

    @cached_property
    def patent_countries(self) -> DataFrame:
        """The distinct (patent_id, country) pairs, based on inventor country."""
        return self.placed_inventors.select("patent_id", "country").distinct()

    @cached_property
    def patent_classes(self) -> DataFrame:
        """The distinct (patent_id, mainclass_id) pairs."""
        pairs = self.classifications.select("patent_id", "mainclass_id")
        return drop_nulls(pairs, "patent_id", "mainclass_id").distinct()

    @cached_property
    def edge_rows(self) -> DataFrame:
        """Citation rows as (citing, cited, category), excluding self-loops and null ids."""
        citation_edges = self.citations.withColumnsRenamed(
            {"patent_id": "citing", "citation_patent_id": "cited"}
        )
        return citation_edges.filter("citing <> cited")

    @cached_property
    def edges(self) -> DataFrame:
        """The distinct (citing, cited) pairs. Either id may be missing from the patents table."""
        return self.edge_rows.select("citing", "cited").distinct()

    @cached_property
    def grant_lags(self) -> DataFrame:
        """The patents filed on or before their grant date, with the filing-to-grant lag as ``lag_days``."""
        return self.patents.withColumn(
            "lag_days", F.datediff("grant_date", "filing_date")
        ).filter("lag_days >= 0")

    @property
    def link_count(self) -> Column:
        """The row count of the bridge table, as a scalar."""
        return row_count(self.patent_links)

    def grant_years(self, years: YearRange | None = None) -> DataFrame:
        """Return (patent_id, year) for patents with a grant year, optionally filtered to a year range."""
        return self.grants.filter(
            years.covers() if years else "year IS NOT NULL"
        ).select("patent_id", "year")

    @cached_property
    def link_weights(self) -> DataFrame:
        """The bridge table columns plus a ``links`` weight that sums to each non-null id's bridge row count."""
        return self.patent_links.selectExpr("*", "1L AS links")


class StoredRegister(Register):
    """A register backed by the tables that the load job wrote."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark)
        self.store = store

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)


class BuiltRegister(Register):
    """A register computed lazily from raw extracts, without storing any tables.

    The narrower DataFrames are derived directly from the extracts, so an analysis only reads and joins
    the extracts that affect its result.
    """

    def __init__(self, extracts: Extracts):
        super().__init__(extracts.spark)
        self._cleaned = cache(extracts.cleaned)

    def table(self, name: str) -> DataFrame:
        cleaned = self._cleaned
        match name:
            case "patents":
                return build.build_patents(cleaned("patents"), cleaned("applications"))
            case "inventors":
                return build.build_inventors(cleaned("inventors"), self.locations)
            case "companies":
                return build.build_companies(cleaned("assignees"), self.locations)
            case "patent_links":
                return build.build_patent_links(
                    cleaned("inventors"), cleaned("assignees")
                )
            case "classifications":
                return build.build_classifications(cleaned("classes"))
            case "citations":
                return build.build_citations(cleaned("citations"))
            case "locations":
                return build.build_locations(cleaned("locations"))
            case "lead_classes":
                return build.build_lead_classes(cleaned("classes"))
            case "filings":
                return build.get_earliest_filings(cleaned("applications"))
            case "credits":
                return build.build_patent_associations(
                    cleaned("inventors"), cleaned("assignees")
                ).selectExpr("*", "0L AS delivery")
        raise KeyError(name)

    @cached_property
    def grants(self) -> DataFrame:
        return build.get_first_grants(self._cleaned("patents"))

    @cached_property
    def inventor_names(self) -> DataFrame:
        return build.get_first_named_records(
            self._inventor_mentions, "inventor_id"
        ).drop("location_id")

    @cached_property
    def company_names(self) -> DataFrame:
        return build.get_first_named_records(self._company_mentions, "company_id").drop(
            "location_id"
        )

    @cached_property
    def inventor_credits(self) -> DataFrame:
        return build.inventor_credits(self._inventor_mentions)

    @cached_property
    def patent_owners(self) -> DataFrame:
        owners = build.get_patent_owner_pairs(self._cleaned("assignees"))
        return skew_join(owners, self.linked_patents, "patent_id", "left_semi")

    @property
    def link_count(self) -> Column:
        return grand_total(
            self._patent_sides,
            F.expr("zeroifnull(sum(inventor_rows * greatest(owners, 1)))"),
        )

    @cached_property
    def link_weights(self) -> DataFrame:
        # A patent has inventor_rows * max(owners, 1) links, so count them without building the bridge table.
        return skew_join(
            self._credit_copies, self._patent_sides, "patent_id"
        ).selectExpr(
            "IF(company_id IS NULL, patent_id, NULL) AS patent_id",
            "inventor_id",
            "IF(inventor_rows > 0, company_id, NULL) AS company_id",
            "IF(company_id IS NULL, copies * greatest(owners, 1), inventor_rows) AS links",
        )

    @cached_property
    def _credit_copies(self) -> DataFrame:
        return count_by(
            self.table("credits"),
            "patent_id",
            "inventor_id",
            "company_id",
            name="copies",
        )

    @cached_property
    def _patent_sides(self) -> DataFrame:
        return self._credit_copies.groupBy("patent_id").agg(
            F.expr("sum(IF(company_id IS NULL, copies, 0)) AS inventor_rows"),
            F.count("company_id").alias("owners"),
        )

    @cached_property
    def _inventor_mentions(self) -> DataFrame:
        return build.select_inventor_mentions(self._cleaned("inventors"))

    @cached_property
    def _company_mentions(self) -> DataFrame:
        return build.select_company_mentions(self._cleaned("assignees"))


def open_register(spark: SparkSession, folder: str) -> Register:
    """Open the register from the stored tables in ``folder``, falling back to raw extracts (TSV or Parquet)."""
    store = TableStore(spark, folder)
    if any(name in store for name in TABLE_SCHEMAS):
        return StoredRegister(store)
    return BuiltRegister(Extracts.open(spark, folder))
