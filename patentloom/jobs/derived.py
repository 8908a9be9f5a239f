"""Jobs that materialize derived tables. Each job overwrites its table in ``folder`` and returns it."""

from pyspark.sql import DataFrame

from patentloom.plans.details import join_patent_details
from patentloom.plans.estimates import year_summaries
from patentloom.plans.quality import rejected_rows
from patentloom.register import Register
from patentloom.sources.extracts import Extracts
from patentloom.sources.files import create_overwrite_writer


def store_patent_details(register: Register, folder: str) -> DataFrame:
    """Write the complete join of patents, inventors and owners as one denormalized table."""
    return _publish(join_patent_details(register), f"{folder}/patent_details")


def store_year_summaries(register: Register, folder: str) -> DataFrame:
    """Write one row of sketches per grant year, used by ``estimates.year_range_totals`` for range queries."""
    return _publish(year_summaries(register), f"{folder}/year_summaries")


def quarantine_rejected_rows(extracts: Extracts, folder: str) -> DataFrame:
    """Write the raw rows that the load rejects, with their field values and rejection reason."""
    return _publish(rejected_rows(extracts), f"{folder}/quarantine")


def _publish(df: DataFrame, folder: str) -> DataFrame:
    create_overwrite_writer(df, folder).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
