"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.dates import REGISTER_YEARS, YearRange
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.totals import count_by
from patentloom.register import Register

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

# The quantile rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000

# The heavy-hitter threshold is this many times the average bucket count, so false positives are rare.
BUCKETS_PER_HEAVY_SHARE = 16


def approx_country_counts(register: Register) -> DataFrame:
    """Estimate the distinct patent and inventor counts for each inventor country."""
    return register.placed_inventors.groupBy("country").agg(
        F.hll_sketch_estimate(_build_hll_sketch("patent_id")).alias("approx_patents"),
        F.hll_sketch_estimate(_build_hll_sketch("inventor_id")).alias(
            "approx_inventors"
        ),
    )


def year_summaries(register: Register) -> DataFrame:
    """Return the ``patents`` count and HLL sketches of the loaded ``inventors`` and ``companies`` per grant year."""
    inventors = skew_join(
        register.inventor_credits, register.inventor_ids, "inventor_id", "left_semi"
    )
    grant_years = register.grant_years()
    dated_links = skew_join(
        union_all([inventors, register.company_patents]), grant_years, "patent_id"
    )
    sketches = dated_links.groupBy("year").agg(
        _build_hll_sketch("inventor_id").alias("inventors"),
        _build_hll_sketch("company_id").alias("companies"),
    )
    return count_by(grant_years, "year", name="patents").join(sketches, "year", "left")


def year_range_totals(
    summaries: DataFrame, years: YearRange = REGISTER_YEARS
) -> DataFrame:
    """Compute totals for every year range within ``years``, using only the output of ``year_summaries``."""
    calendar = summaries.sparkSession.range(years.first, years.last + 1).select(
        F.col("id").cast("int").alias("year")
    )
    ranges = calendar.join(summaries, "year", "left").withColumn(
        "year_from", F.explode(F.sequence(F.lit(years.first), "year"))
    )
    cumulative_window = (
        Window.partitionBy("year_from")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return ranges.select(
        "year_from",
        F.col("year").alias("year_to"),
        F.zeroifnull(F.sum("patents").over(cumulative_window)).alias("total_patents"),
        F.hll_sketch_estimate(
            F.hll_union_agg("inventors").over(cumulative_window)
        ).alias("approx_inventors"),
        F.hll_sketch_estimate(
            F.hll_union_agg("companies").over(cumulative_window)
        ).alias("approx_companies"),
    )


def approx_grant_lag_quantiles(register: Register) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of days from filing to grant, per class."""
    lags = skew_join(
        register.patent_classes,
        register.grant_lags.select("patent_id", "lag_days"),
        "patent_id",
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "lag_days", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return lags.groupBy("mainclass_id").agg(
        F.count("*").alias("patents"),
        *(
            quantiles[index].alias(f"p{pct}_days")
            for index, pct in enumerate(percentiles)
        ),
    )


def approx_heavily_cited(register: Register, min_share: float = 0.001) -> DataFrame:
    """Return the patents that account for at least ``min_share`` of the citation rows with a non-null cited id.

    A single-row count-min sketch finds the hash buckets that could contain a heavy hitter,
    of which there are at most 1 / ``min_share``. A second scan counts only the ids in those
    buckets, so the result is exact while very few ids are shuffled.
    """
    bucket = F.pmod(
        F.hash("citation_patent_id"),
        F.lit(math.ceil(BUCKETS_PER_HEAVY_SHARE / min_share)),
    )
    citations = drop_nulls(register.citations, "citation_patent_id").withColumn(
        "bucket", bucket
    )
    total = F.sum("in_bucket").over(Window.partitionBy())
    sketch = count_by(citations, "bucket", name="in_bucket").withColumn("total", total)
    heavy_buckets = F.broadcast(
        sketch.filter(F.col("in_bucket") / F.col("total") >= min_share)
    )
    counts = count_by(
        citations.join(heavy_buckets, "bucket"),
        "citation_patent_id",
        "total",
        name="approx_rows",
    )
    return counts.filter(F.col("approx_rows") / F.col("total") >= min_share).drop(
        "total"
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first: the sketch skips empty strings, but '' is a valid id.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )
