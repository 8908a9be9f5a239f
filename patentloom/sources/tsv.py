"""A permissive reader for TSV files with ragged rows and inconsistent quoting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.records import is_blank, is_broken, split_fields, unquote
from patentloom.schemas import POSITION_COLUMN
from patentloom.sources.files import exists
from patentloom.sources.framing import TextFiles

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class MissingColumnError(ValueError):
    """Raised when a required column is missing from the header."""

    def __init__(self, source: str, missing_columns: Sequence[str]):
        super().__init__(f"{source} lacks the columns {', '.join(missing_columns)}")


def parse_records(
    records_df: DataFrame,
    header: Sequence[str],
    columns: Sequence[str],
    skip_broken: bool = False,
) -> DataFrame:
    """Parse (``file_pos``, ``record``) rows into ``file_pos`` and the requested columns as uncleaned strings.

    Blank records are dropped, short records are padded with nulls, and extra fields are ignored.
    """
    if missing_columns := [name for name in columns if name not in header]:
        raise MissingColumnError("the header", missing_columns)
    return _parse_fields(
        records_df, {name: header.index(name) for name in columns}, skip_broken
    )


def read_tsv(
    spark: SparkSession, path: str, columns: Sequence[str], skip_broken: bool = False
) -> DataFrame:
    """Read a TSV file, or a folder of files in name order, using the same rules as ``parse_records``.

    Each file has its own header, so column order may differ between files. ``file_pos`` holds the file
    name and the record's starting line number, regardless of how the files are split.
    """
    if not exists(spark, path):
        raise FileNotFoundError(path)
    header = F.split(F.btrim("header", F.lit(f"{BYTE_ORDER_MARK}\r")), "\t")
    header_names = F.transform(header, lambda name: F.btrim(name, F.lit('"')))
    required_names = F.lit(list(columns))
    missing_names = F.array_except(required_names, header_names)
    files = TextFiles(
        spark,
        path,
        fault=F.min(
            F.when(F.size(missing_names) > 0, F.concat_ws("\t", "file", missing_names))
        ),
    )
    if not files.splits.count:
        raise MissingColumnError(path, columns)
    if header_error := files.splits.aggregates["fault"]:
        file_name, *missing_columns = header_error.split("\t")
        raise MissingColumnError(f"{path}: {file_name}", missing_columns)

    records_df = files.records(
        layout=F.transform(
            required_names,
            lambda name: (F.array_position(header_names, name) - 1).cast("int"),
        )
    )
    return _parse_fields(
        records_df,
        {name: F.get("layout", index) for index, name in enumerate(columns)},
        skip_broken,
    )


def _parse_fields(
    records_df: DataFrame, field_indices: Mapping[str, Column | int], skip_broken: bool
) -> DataFrame:
    record = F.col("record")
    should_skip = (
        is_blank(record) | is_broken(record) if skip_broken else is_blank(record)
    )
    fields_df = records_df.filter(~should_skip).withColumn(
        "fields", split_fields(record)
    )
    parsed_struct = F.struct(
        *(
            unquote(F.get("fields", index)).alias(name)
            for name, index in field_indices.items()
        )
    )
    # Use a generator to block predicate pushdown. Filters pushed through a plain projection would
    # split the record again for every column reference.
    return fields_df.select(POSITION_COLUMN, F.inline(F.array(parsed_struct)))
