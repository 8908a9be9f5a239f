"""CSV and JSON exports in dialects that other tools can read losslessly."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patentloom.sources.files import create_overwrite_writer

# RFC 4180: header row, embedded quotes doubled, backslashes literal, whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with quoted line breaks are not splittable on read, so cap their size.
MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV part files, each with a header. Null and '' both become empty fields."""
    create_overwrite_writer(rows, folder).options(
        **CSV_DIALECT, emptyValue="", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).csv(folder)


def format_csv(records: Iterable[Sequence]) -> str:
    """Format a small set of records in the export CSV dialect with minimal quoting."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if any(char in text for char in ',"\r\n')
            else text
        )

    return "".join(",".join(map(format_field, record)) + "\n" for record in records)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. Empty fields become null, and a header that does not match ``schema`` is an error."""
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(folder, schema=schema)


def write_json(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with JSON Lines files, preserving null fields."""
    create_overwrite_writer(rows, folder).json(folder, ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, one_per_file: bool = False
) -> DataFrame:
    """Read a JSON export with one object per line or per file."""
    return spark.read.json(path, schema=schema, mode="FAILFAST", multiLine=one_per_file)
