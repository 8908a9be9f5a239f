"""Parquet storage for the loaded tables under a single root folder."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.schemas import STORED_SCHEMAS
from patentloom.sources.files import (
    COMPRESSION,
    create_append_writer,
    exists,
    create_overwrite_writer,
)


class TableStore:
    """Reads and writes the tables in ``schemas.STORED_SCHEMAS``, enforcing their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def path(self, name: str) -> str:
        """Return the path to the table's folder."""
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the table. Raise an error rather than return partial data if its load did not finish."""
        if name not in self:
            raise FileNotFoundError(
                f"{self.path(name)} is missing or incomplete; run the load first"
            )
        return self.spark.read.schema(STORED_SCHEMAS[name]).parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        create_overwrite_writer(df.to(STORED_SCHEMAS[name]), self.path(name)).parquet(
            self.path(name), compression=COMPRESSION
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table without rewriting existing files."""
        create_append_writer(df.to(STORED_SCHEMAS[name])).parquet(
            self.path(name), compression=COMPRESSION
        )

    def create_empty(self) -> None:
        """Create or truncate every table."""
        for name, schema in STORED_SCHEMAS.items():
            self.replace(name, self.spark.createDataFrame([], schema))
