"""Missing-value cleaning and ordered deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.text import MISSING_TOKENS, clean, nullify_tokens


def clean_cells(
    df: DataFrame,
    columns: Sequence[str],
    trim: bool = True,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Replace missing-value tokens in ``columns`` with null and, if ``trim`` is set, trim the remaining values."""
    clean_fn = clean if trim else nullify_tokens
    return df.withColumns({name: clean_fn(name, tokens) for name in columns})


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or an empty string."""
    return df.filter(F.col(column) != "")


def keep_first(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_col`` and dropping null keys.

    ``order_col`` must be unique and is omitted from the result.
    """
    return _deduplicate_by_key(df, key, order_col, "min_by")


def keep_last(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_col`` and dropping null keys.

    ``order_col`` must be unique and is omitted from the result.
    """
    return _deduplicate_by_key(df, key, order_col, "max_by")


def _deduplicate_by_key(
    df: DataFrame, key: str, order_col: str, agg_name: str
) -> DataFrame:
    # Aggregate instead of using a window so each task shuffles at most one row per key, even for hot keys.
    # Aggregate each column separately so unused columns can be pruned at the scan.
    aggs = (
        F.expr(f"{agg_name}(`{col}`, `{order_col}`) AS `{col}`")
        for col in df.columns
        if col not in (key, order_col)
    )
    return drop_nulls(df, key).groupBy(key).agg(*aggs)
