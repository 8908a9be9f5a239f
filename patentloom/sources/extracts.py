"""Readers for the raw extracts in one or more deliveries."""

from collections.abc import Callable, Collection, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.text import MISSING_TOKENS
from patentloom.operators.cleaning import clean_cells
from patentloom.operators.joins import union_all
from patentloom.schemas import EXTRACT_LAYOUTS, POSITION_COLUMN
from patentloom.scratch import materialize
from patentloom.session import run_concurrently
from patentloom.sources.files import exists
from patentloom.sources.tsv import read_tsv

# Returns the named extract from one delivery, or None if the delivery does not include it.
ExtractReader = Callable[[str], DataFrame | None]


def clean_extract(
    raw_df: DataFrame, name: str, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Clean the values of a batch or streaming extract according to its layout."""
    layout = EXTRACT_LAYOUTS[name]
    return clean_cells(raw_df, layout.columns, trim=not layout.verbatim, tokens=tokens)


class Extracts:
    """Extracts by name (see ``schemas.EXTRACT_LAYOUTS``), with string columns and a ``file_pos`` sort key.

    Extracts are opened lazily. ``tokens`` are the strings treated as null;
    omit ``NA`` to preserve Namibia's country code.
    """

    def __init__(
        self,
        spark: SparkSession,
        deliveries: Sequence[ExtractReader],
        tokens: Sequence[str] = MISSING_TOKENS,
    ):
        self.spark = spark
        self.tokens = tokens
        self._deliveries = list(deliveries)

    @classmethod
    def from_tsv(
        cls, spark: SparkSession, folder: str, tokens: Sequence[str] = MISSING_TOKENS
    ) -> "Extracts":
        """Open a folder of TSV extracts, each a single file or a folder of part files."""

        @cache
        def read_extract(name: str) -> DataFrame | None:
            layout = EXTRACT_LAYOUTS[name]
            path = f"{folder}/{layout.file_name}"
            return (
                read_tsv(spark, path, layout.columns, layout.verbatim)
                if exists(spark, path)
                else None
            )

        return cls(spark, [read_extract], tokens)

    @classmethod
    def from_parquet(
        cls,
        spark: SparkSession,
        folder: str,
        prefix: str = "raw",
        tokens: Sequence[str] = MISSING_TOKENS,
    ) -> "Extracts":
        """Open a folder of ``<prefix>_<extract>.parquet`` tables that already include ``file_pos``."""

        @cache
        def read_extract(name: str) -> DataFrame | None:
            path = f"{folder}/{prefix}_{name}.parquet"
            return (
                spark.read.schema(EXTRACT_LAYOUTS[name].schema).parquet(path)
                if exists(spark, path)
                else None
            )

        return cls(spark, [read_extract], tokens)

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, tokens: Sequence[str] = MISSING_TOKENS
    ) -> "Extracts":
        """Open a folder of extracts, detecting whether they are Parquet or TSV."""
        if any(
            exists(spark, f"{folder}/raw_{name}.parquet") for name in EXTRACT_LAYOUTS
        ):
            return cls.from_parquet(spark, folder, tokens=tokens)
        if any(
            exists(spark, f"{folder}/{layout.file_name}")
            for layout in EXTRACT_LAYOUTS.values()
        ):
            return cls.from_tsv(spark, folder, tokens)
        raise FileNotFoundError(f"{folder} holds no extracts")

    def followed_by(self, other: "Extracts") -> "Extracts":
        """Combine these extracts with a later delivery in the same format, ordering its rows last."""
        return Extracts(self.spark, self._deliveries + other._deliveries, self.tokens)

    def parsed_once(self, names: Collection[str]) -> "Extracts":
        """Return a copy with the named extracts materialized in scratch tables for reuse.

        All seven extracts are opened concurrently to fail fast on a missing file or column.
        """

        def prepare_extract(name: str) -> DataFrame:
            return materialize(self.raw(name)) if name in names else self.raw(name)

        extract_dfs = run_concurrently(
            self.spark, (partial(prepare_extract, name) for name in EXTRACT_LAYOUTS)
        )
        return Extracts(
            self.spark, [dict(zip(EXTRACT_LAYOUTS, extract_dfs)).get], self.tokens
        )

    def names(self) -> list[str]:
        """Return the names of the extracts present in at least one delivery."""
        return [
            name
            for name in EXTRACT_LAYOUTS
            if any(reader(name) is not None for reader in self._deliveries)
        ]

    def raw(self, name: str) -> DataFrame:
        """Return the uncleaned extract, unioned across deliveries."""
        delivery_dfs = [
            df for df in (reader(name) for reader in self._deliveries) if df is not None
        ]
        if not delivery_dfs:
            raise FileNotFoundError(
                f"no delivery holds the {name} extract ({EXTRACT_LAYOUTS[name].file_name})"
            )
        if len(delivery_dfs) == 1:
            return delivery_dfs[0]
        return union_all(
            df.withColumn(
                POSITION_COLUMN,
                F.struct(F.lit(index).alias("delivery"), POSITION_COLUMN),
            )
            for index, df in enumerate(delivery_dfs)
        )

    def cleaned(self, name: str) -> DataFrame:
        """Return the cleaned extract, ready for the table builders."""
        return clean_extract(self.raw(name), name, self.tokens)
