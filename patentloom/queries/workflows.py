"""Trial runs of the jobs that write output.

Each workflow loads the extracts in ``folder`` into the scratch folder, runs its job there, and returns
the job's output. The folder's ``delta_`` tables are the incremental delivery.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.dates import REGISTER_YEARS
from patentloom.jobs import (
    dashboard,
    deliveries,
    derived,
    dossiers,
    load,
    report,
    scripts,
)
from patentloom.jobs.leaderboards import Leaderboards
from patentloom.operators.joins import union_all
from patentloom.plans.estimates import year_range_totals
from patentloom.register import StoredRegister, open_register
from patentloom.schemas import TABLE_SCHEMAS
from patentloom.scratch import new_scratch_path
from patentloom.sources.extracts import Extracts
from patentloom.sources.store import TableStore

REPORTED_TABLES = (
    "patents",
    "inventors",
    "companies",
    "patent_links",
    "classifications",
)


def clean_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export patents, inventors and companies as CSV, and read every record back."""
    export_path = new_scratch_path(spark, "exports")
    load.export_clean_csv(
        _run_initial_load(spark, folder, load.EXPORTED_TABLES), export_path
    )
    return load.read_clean_csv(spark, export_path).select(
        "export_name",
        "id",
        "label",
        "filing_date",
        "grant_date",
        "year",
        "type",
        "city",
        "state",
        "country",
    )


def report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full report and read its six CSV files back."""
    report_path = new_scratch_path(spark, "reports")
    report.run_report(
        StoredRegister(_run_initial_load(spark, folder, REPORTED_TABLES)), report_path
    )
    return report.read_reports(spark, report_path)


def publish_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full report and return the name and content of each of its seven text files."""
    report_path = new_scratch_path(spark, "reports")
    report.run_report(
        StoredRegister(_run_initial_load(spark, folder, REPORTED_TABLES)), report_path
    )
    return spark.read.text(report_path, wholetext=True).selectExpr(
        "_metadata.file_name", "value AS content"
    )


def report_json_document(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report's JSON document and read it back as one nested row."""
    report_path = new_scratch_path(spark, "reports")
    report.write_document(
        spark, report.collect_report_metrics(open_register(spark, folder)), report_path
    )
    return report.read_document(spark, report_path)


def analysis_script_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the SQL script of the seven standard analyses against the stored tables."""
    return scripts.run_standard_analyses(
        StoredRegister(_run_initial_load(spark, folder, TABLE_SCHEMAS))
    )


def dashboard_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lines of all dashboard pages from the stored tables, using the largest top N and full year range."""
    settings = dashboard.PageSettings(
        top_n=max(dashboard.TOP_N_CHOICES), years=REGISTER_YEARS
    )
    return dashboard.build_all_pages(
        StoredRegister(_run_initial_load(spark, folder, REPORTED_TABLES)), settings
    )


def append_new_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the incremental delivery and return the stored patents; ``is_new`` flags inserted rows."""
    store = _run_initial_load(spark, folder, ["patents", "filings"])
    new_patents = deliveries.append_new_patents(
        store, _read_delta_extracts(spark, folder)
    )
    return _flag_new_rows(store.read("patents"), new_patents, "patent_id")


def merge_new_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the incremental delivery and return the stored inventors and companies; ``is_new`` flags inserted rows."""
    store = _run_initial_load(spark, folder, ["inventors", "companies", "locations"])
    new_inventors, new_companies = deliveries.merge_new_entities(
        store, _read_delta_extracts(spark, folder)
    )
    entities = {
        "inventor": _flag_new_rows(
            store.read("inventors"), new_inventors, "inventor_id"
        ),
        "company": _flag_new_rows(store.read("companies"), new_companies, "company_id"),
    }
    all_entities = union_all(
        df.withColumnRenamed(f"{entity}_id", "entity_id").withColumn(
            "entity", F.lit(entity)
        )
        for entity, df in entities.items()
    )
    return all_entities.select(
        "entity", "entity_id", "name", "type", "city", "state", "country", "is_new"
    )


def refresh_patent_links(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the incremental delivery to the stored bridge table and return the links whose row count changed."""
    store = _run_initial_load(spark, folder, ["patent_links", "credits"])
    return deliveries.refresh_patent_links(store, _read_delta_extracts(spark, folder))


def refresh_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Return patent counts and ranks per inventor, company and country, before and after the incremental delivery."""
    store = _run_initial_load(
        spark,
        folder,
        ["inventors", "companies", "locations", "patent_links", "credits"],
    )
    leaderboard_path = new_scratch_path(spark, "boards")
    delivery = _read_delta_extracts(spark, folder)
    Leaderboards(StoredRegister(store), leaderboard_path).create()
    deliveries.merge_new_entities(store, delivery)
    deliveries.refresh_patent_links(store, delivery)
    leaderboards = Leaderboards(StoredRegister(store), leaderboard_path)
    leaderboards.refresh(delivery, revision=1)
    return leaderboards.moves(revision=1)


def patent_dossier_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export one JSON record per patent with its inventors, owners, classes and references, and read them back."""
    return dossiers.export_dossiers(
        StoredRegister(_run_initial_load(spark, folder, TABLE_SCHEMAS)),
        new_scratch_path(spark, "exports"),
    )


def patent_details_full(spark: SparkSession, folder: str) -> DataFrame:
    """Store the complete join of patents, inventors and owners, and return the denormalized table."""
    return derived.store_patent_details(
        open_register(spark, folder), new_scratch_path(spark, "details")
    )


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw rows that the load skips, and return each row's source position and rejection reason."""
    return derived.quarantine_rejected_rows(
        Extracts.open(spark, folder), new_scratch_path(spark, "quarantine")
    ).drop("cells")


def approx_year_range_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary per grant year, and estimate totals for every year range using only those summaries."""
    return year_range_totals(
        derived.store_year_summaries(
            open_register(spark, folder), new_scratch_path(spark, "years")
        )
    )


def _run_initial_load(
    spark: SparkSession, folder: str, tables: Collection[str]
) -> TableStore:
    return load.store_tables(
        Extracts.open(spark, folder), new_scratch_path(spark, "tables"), tables
    )


def _read_delta_extracts(spark: SparkSession, folder: str) -> Extracts:
    return Extracts.from_parquet(spark, folder, "delta")


def _flag_new_rows(stored_df: DataFrame, inserted_df: DataFrame, key: str) -> DataFrame:
    return stored_df.join(
        inserted_df.select(key, F.lit(True).alias("is_new")), key, "left"
    ).fillna(False)
