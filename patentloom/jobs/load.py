"""Full load from raw extracts to stored tables and clean CSV exports.

Every output is overwritten, so the load is idempotent and safe to rerun after a partial
failure. It is not atomic across tables.
"""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patentloom.functions.text import MISSING_TOKENS
from patentloom.operators.joins import union_all
from patentloom.register import BuiltRegister
from patentloom.schemas import STORED_SCHEMAS, TABLE_SCHEMAS, build_string_schema
from patentloom.scratch import scratch_scope
from patentloom.session import run_concurrently
from patentloom.sources.exports import read_csv, write_csv
from patentloom.sources.extracts import Extracts
from patentloom.sources.store import TableStore

EXPORTED_TABLES = ("patents", "inventors", "companies")

# The extracts that feed more than one stored table.
SHARED_EXTRACTS = ("locations", "applications", "inventors", "assignees", "classes")


def run_load(
    spark: SparkSession,
    delivery_folders: Sequence[str],
    tables_folder: str,
    exports_folder: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> TableStore:
    """Rebuild all tables and exports from ``delivery_folders``, ordered oldest first.

    Together the deliveries must contain all seven extracts. A missing file or column is reported before
    anything is overwritten.
    """
    extracts = reduce(
        Extracts.followed_by,
        (Extracts.open(spark, folder, missing_tokens) for folder in delivery_folders),
    )
    with scratch_scope():
        store = store_tables(extracts.parsed_once(SHARED_EXTRACTS), tables_folder)
    export_clean_csv(store, exports_folder)
    return store


def store_tables(
    extracts: Extracts,
    folder: str,
    table_names: Collection[str] = tuple(STORED_SCHEMAS),
) -> TableStore:
    """Build the given tables concurrently and overwrite them in ``folder``."""
    register = BuiltRegister(extracts)
    store = TableStore(extracts.spark, folder)

    def build_and_store(name: str) -> None:
        store.replace(name, register.table(name))

    run_concurrently(
        store.spark, (partial(build_and_store, name) for name in table_names)
    )
    return store


def export_clean_csv(store: TableStore, folder: str) -> None:
    """Export the full patents, inventors and companies tables to CSV folders named ``clean_<table>.csv``."""
    exports = (
        partial(write_csv, store.read(name), f"{folder}/clean_{name}.csv")
        for name in EXPORTED_TABLES
    )
    run_concurrently(store.spark, exports)


def read_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the three exports as strings, with '' for empty fields and null for missing columns."""

    def read_export(name: str) -> DataFrame:
        key, label, *other_columns = TABLE_SCHEMAS[name].names
        df = read_csv(
            spark,
            f"{folder}/clean_{name}.csv",
            build_string_schema(key, label, *other_columns),
        ).fillna("")
        return df.selectExpr(
            f"'clean_{name}' AS export_name",
            f"{key} AS id",
            f"{label} AS label",
            *other_columns,
        )

    return union_all(map(read_export, EXPORTED_TABLES))


def compute_table_metrics(store: TableStore) -> DataFrame:
    """Return load validation metrics: counts of rows, distinct ids, null values and text characters per table."""

    def profile_table(name: str) -> DataFrame:
        df = store.read(name)
        null_count_sql = " + ".join(
            f"count_if({column} IS NULL)" for column in df.columns
        )
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        char_count_sql = " + ".join(
            f"zeroifnull(sum(length({column})))" for column in string_columns
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("distinct_ids"),
            F.expr(null_count_sql).alias("null_cells"),
            F.expr(char_count_sql).alias("text_chars"),
        )

    return union_all(map(profile_table, TABLE_SCHEMAS))
