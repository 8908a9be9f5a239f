"""Yearly trends in grant counts, grant lag, team size and new entrants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.dates import REPORT_YEARS, YearRange
from patentloom.functions.numbers import percent
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.ranking import change_from_previous
from patentloom.operators.totals import count_by, summarize_distribution
from patentloom.register import Register


def yearly_trends(register: Register, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Count patents per grant year, in ascending year order. Years with no patents are omitted."""
    return _count_grants_per_year(register, years).orderBy("year")


def yearly_change(register: Register, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Return ``yearly_trends`` with the change from the previous year present in the result."""
    change = change_from_previous("total_patents", "year")
    return (
        _count_grants_per_year(register, years)
        .withColumn("yoy_change", change)
        .orderBy("year")
    )


def yearly_scaled(
    register: Register, years: YearRange = REPORT_YEARS, width: int = 30
) -> DataFrame:
    """Return ``yearly_trends`` with histogram bar lengths, scaled so that the peak year has length ``width``."""
    yearly_counts = _count_grants_per_year(register, years).withColumn(
        "peak", F.max("total_patents").over(Window.partitionBy())
    )
    return yearly_counts.selectExpr(
        "year", "total_patents", f"{width:d} * total_patents div peak AS bar_len"
    ).orderBy("year")


def grant_lag_by_year(register: Register) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum days from filing to grant, per grant year."""
    lag_stats = summarize_distribution(register.grant_lags, "year", "lag_days")
    return lag_stats.toDF(
        "year", "patents", "mean_days", "median_days", "p90_days", "max_days"
    )


def team_size_trends(register: Register) -> DataFrame:
    """Compute the mean, exact median, exact p90 and maximum of distinct inventors per linked patent, by grant year."""
    team_sizes = count_by(register.patent_inventors, "patent_id", name="size").join(
        register.grant_years(), "patent_id"
    )
    size_stats = summarize_distribution(team_sizes, "year", "size")
    return size_stats.toDF(
        "year", "patents", "mean_size", "median_size", "p90_size", "max_size"
    )


def entrants_by_year(register: Register) -> DataFrame:
    """Count the loaded inventors and companies active in each grant year, and the first-time entrants among them."""
    inventors = skew_join(
        register.inventor_credits, register.inventor_ids, "inventor_id", "left_semi"
    )
    entity_patents = union_all(
        df.selectExpr("patent_id", f"'{entity}' AS entity", f"{entity}_id AS entity_id")
        for entity, df in (
            ("inventor", inventors),
            ("company", register.company_patents),
        )
    )
    entity_years = (
        skew_join(entity_patents, register.grant_years(), "patent_id")
        .groupBy("entity", "entity_id")
        .agg(F.min("year").alias("first_year"), F.collect_set("year").alias("years"))
    )
    counts = (
        entity_years.withColumn("year", F.explode("years"))
        .groupBy("entity", "year")
        .agg(
            F.count("*").alias("active"),
            F.expr("count_if(year = first_year) AS entrants"),
        )
    )
    return counts.withColumn("entrant_pct", percent("entrants", "active"))


def _count_grants_per_year(register: Register, years: YearRange) -> DataFrame:
    """Count grants per year in the range. With at most one row per year, unpartitioned windows stay small."""
    return count_by(register.grant_years(years), "year", name="total_patents")
