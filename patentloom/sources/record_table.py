"""Reader for the landing table of unparsed TSV records, stored one per row without headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.operators.cleaning import clean_cells
from patentloom.schemas import EXTRACT_LAYOUTS, POSITION_COLUMN
from patentloom.sources.tsv import parse_records

# Header columns for each source file in the landing table.
RECORD_HEADERS = {
    "patents": (
        "patent_id",
        "patent_type",
        "patent_date",
        "patent_title",
        "num_claims",
    ),
    "citations": (
        "patent_id",
        "citation_sequence",
        "citation_patent_id",
        "citation_category",
    ),
}


def read_record_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_pos``, ``file_name`` and ``record`` from ``tsv_records.parquet`` in ``folder``."""
    reader = spark.read.schema(
        f"{POSITION_COLUMN} bigint, file_name string, record_text string"
    )
    return reader.parquet(f"{folder}/tsv_records.parquet").withColumnRenamed(
        "record_text", "record"
    )


def parse_extract_records(records_df: DataFrame, name: str) -> DataFrame:
    """Parse and clean the records of the named extract using the same rules as for file input."""
    layout = EXTRACT_LAYOUTS[name]
    extract_df = records_df.filter(F.col("file_name") == name)
    parsed_df = parse_records(
        extract_df, RECORD_HEADERS[name], layout.columns, skip_broken=layout.verbatim
    )
    return clean_cells(parsed_df, layout.columns, trim=not layout.verbatim).drop(
        POSITION_COLUMN
    )
