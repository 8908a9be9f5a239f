"""Column expressions shared by the operators, and a helper to join their results back to the full rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Alias the column as ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias("text")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def hash_uniform(*values: Column | str, seed: int = 0) -> Column:
    """Hash the values and the seed to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 12) + 0.5) / 2.0**52


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null ``row_key`` from the id and a content hash, to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    ).alias("row_key")


def select_rows_by_key(
    df: DataFrame, key: Column, keys_df: DataFrame, copies: Column | None = None
) -> DataFrame:
    """Return one matching row of ``df`` per distinct ``row_key`` in ``keys_df``, repeated ``copies`` times if given.

    Each task deduplicates its rows before the only shuffle of full rows, and the join reuses that shuffle.
    """
    counts_df = keys_df.select(
        "row_key", (F.lit(1) if copies is None else copies).cast("int").alias("copies")
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    ranked_df = df.select(key, F.struct("*").alias("row")).withColumn(
        "repeat", F.row_number().over(dedup_window)
    )
    selected_df = ranked_df.filter("repeat = 1").join(
        counts_df.filter("copies > 0"), "row_key"
    )
    return selected_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
