"""Schemas for the raw extracts and the tables loaded from them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Present in every extract. Only the relative order matters: it determines which row deduplication keeps.
POSITION_COLUMN = "file_pos"


def build_string_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


@dataclass(frozen=True)
class ExtractLayout:
    """The file name, columns and parsing mode of a raw extract.

    A ``verbatim`` extract keeps its values untrimmed, and skips records with malformed quoting
    instead of parsing them on a best-effort basis.
    """

    file_name: str
    columns: tuple[str, ...]
    verbatim: bool = False

    @property
    def schema(self) -> StructType:
        """The schema of the extract when it is delivered as Parquet."""
        return StructType(
            [
                StructField(POSITION_COLUMN, LongType()),
                *build_string_schema(*self.columns),
            ]
        )


# File and column names match the register's bulk download.
EXTRACT_LAYOUTS = {
    "locations": ExtractLayout(
        "g_location_disambiguated.tsv",
        ("location_id", "disambig_city", "disambig_state", "disambig_country"),
    ),
    "applications": ExtractLayout("g_application.tsv", ("patent_id", "filing_date")),
    "patents": ExtractLayout(
        "g_patent.tsv", ("patent_id", "patent_title", "patent_date")
    ),
    "inventors": ExtractLayout(
        "g_inventor_disambiguated.tsv",
        (
            "patent_id",
            "inventor_id",
            "disambig_inventor_name_first",
            "disambig_inventor_name_last",
            "location_id",
        ),
    ),
    "assignees": ExtractLayout(
        "g_assignee_disambiguated.tsv",
        (
            "patent_id",
            "assignee_id",
            "disambig_assignee_organization",
            "disambig_assignee_individual_name_first",
            "disambig_assignee_individual_name_last",
            "assignee_type",
            "location_id",
        ),
    ),
    "classes": ExtractLayout(
        "g_uspc_at_issue.tsv", ("patent_id", "uspc_mainclass_id", "uspc_subclass_id")
    ),
    "citations": ExtractLayout(
        "g_us_patent_citation.tsv",
        ("patent_id", "citation_patent_id", "citation_category"),
        verbatim=True,
    ),
}

TABLE_SCHEMAS = {
    "patents": build_string_schema("patent_id", "title")
    .add("filing_date", DateType())
    .add("grant_date", DateType())
    .add("year", IntegerType()),
    "inventors": build_string_schema("inventor_id", "name", "city", "state", "country"),
    "companies": build_string_schema(
        "company_id", "name", "type", "city", "state", "country"
    ),
    "patent_links": build_string_schema("patent_id", "inventor_id", "company_id"),
    "classifications": build_string_schema("patent_id", "mainclass_id", "subclass_id"),
    "citations": build_string_schema("patent_id", "citation_patent_id", "category"),
}

# Stored alongside the main tables, which do not retain file order or the filings and owners of late-arriving patents.
# In credits, delivery is 0 for the initial load and the delivery's fingerprint for incremental loads.
LOOKUP_SCHEMAS = {
    "locations": build_string_schema("location_id", "city", "state", "country"),
    "lead_classes": build_string_schema("patent_id", "lead_class"),
    "filings": build_string_schema("patent_id").add("filing_date", DateType()),
    "credits": build_string_schema("patent_id", "inventor_id", "company_id").add(
        "delivery", LongType()
    ),
}

STORED_SCHEMAS = {**TABLE_SCHEMAS, **LOOKUP_SCHEMAS}
