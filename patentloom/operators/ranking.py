"""Top-k, row numbering and ranking operators that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.operators.totals import count_by


def top_k(rows: DataFrame, value: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows sorted by descending ``value``, then ascending ``tiebreaker``."""
    return rows.orderBy(F.desc(value), tiebreaker).limit(k)


def top_k_per_group(
    rows: DataFrame, group: str, value: str, tiebreaker: str, k: int = 1
) -> DataFrame:
    """Return the ``k`` rows with the highest ``value`` in each group, with a 1-based ``position``.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles only ``k``
    rows per task.
    """
    window = Window.partitionBy(group).orderBy(F.desc(value), tiebreaker)
    top_rows = rows.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= k
    )
    return top_rows.withColumn("position", F.col("position").cast("long"))


def with_position(sorted_df: DataFrame, name: str = "position") -> DataFrame:
    """Add a 1-based row number to a small, already sorted DataFrame, such as a top-k result or yearly series."""
    numbered = sorted_df.withColumn(name, F.monotonically_increasing_id())
    return numbered.withColumn(
        name, F.row_number().over(Window.orderBy(name)).cast("long")
    )


def rank_within_top_k(value: str, *group_cols: str) -> Column:
    """Return the competition rank by descending ``value`` within a top-k result.

    Every row with a higher value is also in the top k, so this equals the rank in the full table.
    """
    return (
        F.rank()
        .over(Window.partitionBy(*group_cols).orderBy(F.desc(value)))
        .cast("long")
    )


def rank_distinct_counts(
    rows: DataFrame, count: str, *group_cols: str, name: str
) -> DataFrame:
    """Return the competition rank of each distinct ``count``, globally or within ``group_cols``.

    Only the histogram is sorted. Counts that sum to n take at most sqrt(2n) + 1 distinct values,
    so the window stays small even when one group holds most rows.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(count))
    rank = F.sum("ties").over(window) - F.col("ties") + 1
    return count_by(rows, *group_cols, count, name="ties").select(
        *group_cols, count, rank.alias(name)
    )


def with_ranks(rows: DataFrame, count: str, **rank_specs: Sequence[str]) -> DataFrame:
    """Add one column per keyword argument that ranks the rows by ``count``. Ties share a rank.

    Each keyword names the rank column and lists the columns to partition by, which must be non-null.
    """
    ranked = rows
    for name, keys in rank_specs.items():
        ranked = skew_join(
            ranked,
            rank_distinct_counts(rows, count, *keys, name=name),
            [count, *keys],
            "left",
        )
    return ranked.select(*rows.columns, *rank_specs)


def change_from_previous(value: str, order_col: str, *group_cols: str) -> Column:
    """Return the change in ``value`` from the previous row of a short series, or null for the first row."""
    return F.col(value) - F.lag(value).over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    )
