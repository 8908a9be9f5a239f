"""Build the output tables from cleaned extracts.

Duplicate ids are resolved by file order: the first row is kept for patents, inventors and companies,
and the last for locations. Rows are deduplicated by id before any join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.functions.dates import parse_date
from patentloom.functions.text import assignee_name, full_name
from patentloom.operators.cleaning import drop_blank, drop_nulls, keep_first, keep_last
from patentloom.operators.joins import skew_join, union_all
from patentloom.schemas import POSITION_COLUMN, TABLE_SCHEMAS


def select_location_columns(locations: DataFrame) -> DataFrame:
    """Rename location columns to match the table schema."""
    return locations.withColumnsRenamed(
        {f"disambig_{name}": name for name in ("city", "state", "country")}
    )


def build_locations(locations: DataFrame) -> DataFrame:
    """Keep the last row for each location, without filling its nulls from earlier rows."""
    return keep_last(select_location_columns(locations), "location_id", POSITION_COLUMN)


def with_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace ``location_id`` with city, state and country, which are null for unmatched locations."""
    return skew_join(df, locations, "location_id", "left").drop("location_id")


def parse_grants(patents: DataFrame) -> DataFrame:
    """Select the patent columns and parse the grant date."""
    title = F.col("patent_title").alias("title")
    grant_date = parse_date("patent_date").alias("grant_date")
    return patents.select(POSITION_COLUMN, "patent_id", title, grant_date)


def get_first_grants(patents: DataFrame) -> DataFrame:
    """Return the title, grant date and year from each patent's first row, even if the date is invalid."""
    return keep_first(parse_grants(patents), "patent_id", POSITION_COLUMN).withColumn(
        "year", F.year("grant_date")
    )


def get_earliest_filings(applications: DataFrame) -> DataFrame:
    """Return each patent's earliest valid filing date, or null if it has none."""
    filings = drop_nulls(applications, "patent_id")
    return filings.groupBy("patent_id").agg(
        F.min(parse_date("filing_date")).alias("filing_date")
    )


def with_filing_date(grants: DataFrame, filings: DataFrame) -> DataFrame:
    """Left join filing dates onto grants and select the patents table columns."""
    return grants.join(filings, "patent_id", "left").select(
        *TABLE_SCHEMAS["patents"].names
    )


def build_patents(patents: DataFrame, applications: DataFrame) -> DataFrame:
    """Build one row per patent, with its grant date, grant year and earliest filing date."""
    return with_filing_date(
        get_first_grants(patents), get_earliest_filings(applications)
    )


def inventor_name() -> Column:
    """Return the inventor's full name, or an empty string if missing."""
    return full_name("disambig_inventor_name_first", "disambig_inventor_name_last")


def company_name() -> Column:
    """Return the assignee's name, or an empty string if missing."""
    return assignee_name(
        "disambig_assignee_organization",
        "disambig_assignee_individual_name_first",
        "disambig_assignee_individual_name_last",
    )


def select_inventor_mentions(inventors: DataFrame) -> DataFrame:
    """Select the inventor columns, combining the name fields into ``name``."""
    return inventors.select(
        POSITION_COLUMN,
        "patent_id",
        "inventor_id",
        inventor_name().alias("name"),
        "location_id",
    )


def select_company_mentions(assignees: DataFrame) -> DataFrame:
    """Rename assignee columns to match the table schema, combining the name fields into ``name``."""
    renamed = assignees.withColumnsRenamed(
        {"assignee_id": "company_id", "assignee_type": "type"}
    )
    return renamed.select(
        POSITION_COLUMN,
        "patent_id",
        "company_id",
        company_name().alias("name"),
        "type",
        "location_id",
    )


def get_first_named_records(mentions: DataFrame, key: str) -> DataFrame:
    """Return the first row with a non-blank name for each id. Ids with no such row are dropped."""
    return keep_first(
        drop_blank(mentions, "name").drop("patent_id"), key, POSITION_COLUMN
    )


def build_inventors(inventors: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one row per named inventor id, with the location from its first named row."""
    return with_location(
        get_first_named_records(select_inventor_mentions(inventors), "inventor_id"),
        locations,
    )


def build_companies(assignees: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one row per named assignee id, including individuals, with its first named row's type and location."""
    return with_location(
        get_first_named_records(select_company_mentions(assignees), "company_id"),
        locations,
    )


def inventor_credits(inventors: DataFrame) -> DataFrame:
    """Return (patent_id, inventor_id) pairs where both ids are non-null, keeping duplicates."""
    return drop_nulls(inventors, "patent_id", "inventor_id").select(
        "patent_id", "inventor_id"
    )


def get_patent_owner_pairs(assignees: DataFrame) -> DataFrame:
    """Return distinct (patent_id, company_id) pairs, including owners without a name."""
    pairs = drop_nulls(assignees, "patent_id", "assignee_id")
    return pairs.select(
        "patent_id", F.col("assignee_id").alias("company_id")
    ).distinct()


def build_patent_associations(inventors: DataFrame, assignees: DataFrame) -> DataFrame:
    """Union the non-null patent-inventor and patent-company pairs that feed the bridge table."""
    owners = drop_nulls(assignees, "patent_id", "assignee_id").selectExpr(
        "patent_id", "assignee_id AS company_id"
    )
    return union_all([inventor_credits(inventors), owners])


def build_patent_links(inventors: DataFrame, assignees: DataFrame) -> DataFrame:
    """Build the bridge table: one row per inventor record and patent owner, with a null company if unassigned."""
    return _join_owners(inventor_credits(inventors), get_patent_owner_pairs(assignees))


def build_links_from_associations(associations: DataFrame) -> DataFrame:
    """Build the bridge table from the output of ``build_patent_associations``."""
    return build_patent_links(
        associations, associations.withColumnRenamed("company_id", "assignee_id")
    )


def _join_owners(patent_inventors: DataFrame, owners: DataFrame) -> DataFrame:
    # Avoid a left join: Spark cannot split skewed right-side partitions for patents with very many owners.
    unmatched = skew_join(
        patent_inventors,
        owners.select("patent_id").distinct(),
        "patent_id",
        "left_anti",
    )
    return union_all([skew_join(patent_inventors, owners, "patent_id"), unmatched])


def build_classifications(classes: DataFrame) -> DataFrame:
    """Build the classifications table, keeping duplicates and nulls."""
    return classes.selectExpr(
        "patent_id",
        "uspc_mainclass_id AS mainclass_id",
        "uspc_subclass_id AS subclass_id",
    )


def build_lead_classes(classes: DataFrame) -> DataFrame:
    """Return each patent's lead class: its first non-null main class in file order."""
    main_classes = classes.selectExpr(
        POSITION_COLUMN, "patent_id", "uspc_mainclass_id AS lead_class"
    )
    return keep_first(
        drop_nulls(main_classes, "lead_class"), "patent_id", POSITION_COLUMN
    )


def build_citations(citations: DataFrame) -> DataFrame:
    """Build the citations table, keeping duplicates, self-citations and nulls."""
    return citations.selectExpr(
        "patent_id", "citation_patent_id", "citation_category AS category"
    )
