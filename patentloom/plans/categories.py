"""Technology class analyses: patent counts, trends, top companies and co-occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.dates import REPORT_YEARS, YearRange
from patentloom.functions.numbers import coalesce_zero, percent
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join
from patentloom.operators.pairs import count_co_occurrences
from patentloom.operators.ranking import top_k, top_k_per_group
from patentloom.operators.totals import count_distinct_by, distinct_count
from patentloom.plans.companies import count_patents_by_company_class
from patentloom.register import Register
from patentloom.scratch import materialize

# A fitted value this close to 0 is floating-point noise.
ZERO_TOLERANCE = 1e-9


def top_categories(register: Register, n: int = 10) -> DataFrame:
    """Return the ``n`` main classes with the most distinct patents."""
    classified = drop_nulls(register.classifications, "mainclass_id")
    return top_k(
        count_distinct_by(classified, "mainclass_id", patents="patent_id"),
        "patents",
        "mainclass_id",
        n,
    )


def category_shares(register: Register, n: int = 10) -> DataFrame:
    """Return ``top_categories`` with each class's percentage of the top ``n`` total."""
    share = percent("patents", F.sum("patents").over(Window.partitionBy()), digits=1)
    return top_k(
        top_categories(register, n).withColumn("share_pct", share),
        "patents",
        "mainclass_id",
        n,
    )


def category_year_trends(
    register: Register, years: YearRange = REPORT_YEARS, window_size: int = 5
) -> DataFrame:
    """Return zero-filled yearly counts per class, with its share of the year's classified patents and a moving average."""
    class_years = _join_classes_with_grant_years(register, years)
    counts = materialize(
        class_years.groupingSets(
            [["year", "mainclass_id"], ["year"]], "year", "mainclass_id"
        ).agg(F.count_distinct("patent_id").alias("patents"))
    )
    per_class = drop_nulls(counts, "mainclass_id")
    per_year = counts.filter("mainclass_id IS NULL").selectExpr(
        "year", "patents AS classed"
    )
    year_spine = (
        per_class.select("mainclass_id")
        .distinct()
        .withColumn("year", years.each_year())
    )
    series = (
        year_spine.join(per_class, ["mainclass_id", "year"], "left")
        .join(per_year, "year", "left")
        .withColumn("patents", coalesce_zero("patents"))
    )
    trailing_window = (
        Window.partitionBy("mainclass_id")
        .orderBy("year")
        .rowsBetween(1 - window_size, 0)
    )
    return series.select(
        "mainclass_id",
        "year",
        "patents",
        percent("patents", "classed").alias("share_pct"),
        F.avg("patents").over(trailing_window).alias("moving_avg"),
    )


def category_trend_forecast(
    register: Register, years: YearRange = REPORT_YEARS, horizon: int = 3
) -> DataFrame:
    """Forecast each class's yearly grants for ``horizon`` years past the range using a linear least-squares fit.

    Centering years on the midpoint of the range reduces the fit to two sums per class.
    Years without grants contribute nothing to either sum.
    """
    if years.first >= years.last:
        raise ValueError("a trend needs at least two years")
    fit_years = range(years.first, years.last + 1)
    midpoint = (years.first + years.last) / 2
    sum_of_squares = sum((year - midpoint) ** 2 for year in fit_years)
    centered_year = F.col("year") - midpoint
    coefficients = (
        _join_classes_with_grant_years(register, years)
        .groupBy("mainclass_id")
        .agg(
            (F.sum(centered_year) / sum_of_squares).alias("slope"),
            (F.count("*") / len(fit_years)).alias("mean"),
        )
    )
    future_years = coefficients.withColumn(
        "year", YearRange(years.last + 1, years.last + horizon).each_year()
    )
    forecast = F.greatest(F.col("mean") + F.col("slope") * centered_year, F.lit(0.0))
    return future_years.select(
        "mainclass_id",
        "year",
        _zero_if_negligible(F.col("slope")).alias("slope"),
        _zero_if_negligible(forecast).alias("forecast_patents"),
    )


def category_leaders(register: Register, n: int = 3) -> DataFrame:
    """Return each class's top ``n`` companies with their shares, and the Herfindahl index over all its companies."""
    counts = materialize(count_patents_by_company_class(register))
    class_totals = counts.groupBy("mainclass_id").agg(
        F.sum("patents").alias("total"), F.sum(F.pow("patents", 2)).alias("squares")
    )
    leaders = top_k_per_group(counts, "mainclass_id", "patents", "company_id", n).join(
        class_totals, "mainclass_id"
    )
    return leaders.join(register.company_names, "company_id").selectExpr(
        "mainclass_id",
        "position",
        "company_id",
        "name AS company",
        "patents",
        "patents / total AS share",
        "squares / pow(total, 2) AS concentration",
    )


def category_cooccurrence(register: Register) -> DataFrame:
    """Return pairs of classes that share patents; lift above 1 means they co-occur more than expected by chance."""
    classes = materialize(register.patent_classes)
    expected = (
        F.col("groups_a").cast("double")
        * F.col("groups_b")
        / distinct_count(classes, "patent_id")
    )
    return count_co_occurrences(classes, "patent_id", "mainclass_id").select(
        F.col("a").alias("class_a"),
        F.col("b").alias("class_b"),
        F.col("shared").alias("shared_patents"),
        (F.col("shared") / expected).alias("lift"),
    )


def _join_classes_with_grant_years(register: Register, years: YearRange) -> DataFrame:
    return skew_join(register.patent_classes, register.grant_years(years), "patent_id")


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) > ZERO_TOLERANCE, value).otherwise(0.0)
