"""Joins and unions.

These operators use no broadcast hints. Spark broadcasts a side when its size is under the session's
threshold and shuffles it otherwise.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That fails in the most common case, where ``right``
    was just aggregated by the join key. Adding a hash-derived join key leaves the result unchanged
    but forces dedicated shuffles for the join. The extra key is a boolean that is almost always
    false, so its compressed size is negligible.

    Inner joins can be split on either side. Other join types can only be split on the left, so
    ``right`` must have few rows per key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    digest = F.expr(f"hash(CAST(`{join_keys[0]}` AS STRING)) = 0")
    joined = left.withColumn("_digest", digest).join(
        right.withColumn("_digest", digest), [*join_keys, "_digest"], how
    )
    return joined.drop("_digest")


def exclude_existing_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. Keys must be unique on both sides."""
    return df.join(existing_df.select(key), key, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
