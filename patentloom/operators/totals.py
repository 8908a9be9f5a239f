"""Counts per group, and grand totals as scalar subqueries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patentloom.functions.numbers import percent


def count_by(df: DataFrame, *keys: str, name: str) -> DataFrame:
    """Return the row count per group in column ``name``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_distinct_by(df: DataFrame, *keys: str, **columns: str) -> DataFrame:
    """Return exact distinct non-null counts per group; each keyword maps an output column to an input column."""
    return df.groupBy(*keys).agg(
        *(F.count_distinct(column).alias(name) for name, column in columns.items())
    )


def count_distinct_with_subtotal(
    df: DataFrame, group_col: str, subgroup_col: str, **columns: str
) -> DataFrame:
    """Count distinct values per group and subgroup, adding the first count at group level as ``subtotal``.

    Distinct counts are not additive, so both levels are computed in one pass with grouping sets. Each
    window partition holds one row per subgroup, so use a low-cardinality column such as country or type.
    """
    counts = df.groupingSets(
        [[group_col, subgroup_col], [group_col]], group_col, subgroup_col
    ).agg(
        *(F.count_distinct(column).alias(name) for name, column in columns.items()),
        F.grouping(subgroup_col).alias("_whole"),
    )
    subtotal = F.max(next(iter(columns))).over(Window.partitionBy(group_col))
    return counts.withColumn("subtotal", subtotal).filter("_whole = 0").drop("_whole")


def summarize_distribution(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute ``count``, ``mean``, ``median``, ``p90`` and ``max`` of an integer column per group.

    Percentiles are exact and use the nearest-rank method. They are computed from a histogram,
    so each group needs only one row per distinct value regardless of its size.
    """
    group_window = Window.partitionBy(group_col)
    histogram = count_by(df, group_col, value_col, name="ties").withColumns(
        {
            "up_to": F.sum("ties").over(group_window.orderBy(value_col)),
            "in_group": F.sum("ties").over(group_window),
        }
    )

    def percentile(level: int) -> Column:
        return F.expr(
            f"min(`{value_col}`) FILTER (WHERE 100 * up_to >= {level} * in_group)"
        )

    return histogram.groupBy(group_col).agg(
        F.sum("ties").alias("count"),
        F.expr(f"sum(ties * `{value_col}`) / sum(ties)").alias("mean"),
        percentile(50).alias("median"),
        percentile(90).alias("p90"),
        F.max(value_col).alias("max"),
    )


def grand_total(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery, avoiding a join or a single-partition window."""
    return df.agg(aggregate).scalar()


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return grand_total(df, F.count("*"))


def distinct_count(df: DataFrame, column: str) -> Column:
    """Return the exact number of distinct non-null values as a scalar subquery."""
    return grand_total(df, F.count_distinct(column))


def percent_of_total(
    df: DataFrame, value_col: str, digits: int | None = None
) -> Column:
    """Return ``value_col`` as a percentage of its sum over ``df``."""
    return percent(value_col, grand_total(df, F.sum(value_col)), digits)


def select_scalars(spark: SparkSession, *scalars: Column) -> DataFrame:
    """Select scalar subqueries into a single row. Spark runs them concurrently and reuses common stages."""
    return spark.range(0, 1, numPartitions=1).select(*scalars)
