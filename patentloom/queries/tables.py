"""Queries for the loaded tables, and data quality checks on the tables and extracts in ``folder``."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.plans import audits, build, quality
from patentloom.register import open_register
from patentloom.sources.extracts import Extracts
from patentloom.sources.record_table import parse_extract_records, read_record_table


def build_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each location."""
    return open_register(spark, folder).locations


def build_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per patent, with its title, earliest filing date, grant date and grant year."""
    return open_register(spark, folder).patents


def build_inventors(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per inventor id that has a name, with its location."""
    return open_register(spark, folder).inventors


def build_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per owner id that has a name, with its type and location."""
    return open_register(spark, folder).companies


def build_patent_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bridge table linking patents to their inventors and owners."""
    return open_register(spark, folder).patent_links


def build_classifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cleaned class assignments."""
    return open_register(spark, folder).classifications


def build_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all citation rows, with missing values normalized to null and no other changes."""
    return open_register(spark, folder).citations


def earliest_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest valid filing date for each patent id with filings, granted or not."""
    return build.get_earliest_filings(
        Extracts.open(spark, folder).cleaned("applications")
    )


def assignee_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct patent-owner pairs, including those the bridge table omits because they have no inventor."""
    return build.get_patent_owner_pairs(
        Extracts.open(spark, folder).cleaned("assignees")
    )


def parse_patent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw patent records into cleaned id, title and date strings."""
    return parse_extract_records(read_record_table(spark, folder), "patents")


def parse_citation_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw citation records into citations table rows, dropping malformed records."""
    return build.build_citations(
        parse_extract_records(read_record_table(spark, folder), "citations")
    )


def record_shape_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count unparsed records by file and type of structural defect."""
    return quality.record_shape_audit(read_record_table(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column for nulls, missing-value tokens, blanks, padding and distinct values."""
    return quality.raw_column_profile(Extracts.open(spark, folder))


def date_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid grant and filing dates by defect type."""
    return quality.date_defects(Extracts.open(spark, folder))


def uncredited_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patents excluded from each company's total because they have no inventor row."""
    return quality.uncredited_ownership(Extracts.open(spark, folder))


def entity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find inventors and companies whose raw rows have conflicting names or countries."""
    return quality.entity_conflicts(Extracts.open(spark, folder))


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Report violations of each of the data model's ten constraints."""
    return audits.audit_constraints(open_register(spark, folder))


def orphan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each id that violates a foreign key, with its row count."""
    return audits.orphan_ids(open_register(spark, folder))


def yearly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how completely the other tables cover each grant year's patents."""
    return audits.yearly_coverage(open_register(spark, folder))


def delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the patents in the folder's ``delta_`` delivery as new, changed or unchanged."""
    return quality.delivery_diff(
        open_register(spark, folder), Extracts.from_parquet(spark, folder, "delta")
    )
