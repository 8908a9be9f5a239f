"""Geographic analyses of inventor locations, international collaboration and cross-border ownership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.dates import REPORT_YEARS, YearRange
from patentloom.functions.numbers import percent
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.pairs import count_co_occurrences
from patentloom.operators.totals import (
    count_by,
    count_distinct_by,
    grand_total,
    count_distinct_with_subtotal,
)
from patentloom.register import Register
from patentloom.scratch import materialize

PLACE = ("country", "state", "city")


def geography_rollup(register: Register) -> DataFrame:
    """Linked inventors and their distinct patents by city, state, country and world.

    An unknown place is a group of its own; ``level`` tells its null from that of a higher level.
    """
    locations = register.inventors.select("inventor_id", *PLACE)
    links = register.patent_inventors
    # Each inventor has one location, so inventor counts are additive and only patents need a distinct count.
    linked_inventors = locations.join(
        links.select("inventor_id").distinct(), "inventor_id", "left_semi"
    )
    rollup_input = union_all(
        [
            count_by(linked_inventors, *PLACE, name="inventors"),
            skew_join(links, locations, "inventor_id"),
        ]
    )
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'world' END"
    )
    rollup = rollup_input.rollup(*PLACE).agg(
        level.alias("level"),
        F.sum("inventors").alias("inventors"),
        F.count_distinct("patent_id").alias("patents"),
    )
    return rollup.select("level", *PLACE, "inventors", "patents")


def country_year_trends(
    register: Register, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Return the patent count, inventor count, share and rank per inventor country and grant year.

    ``fractional_patents`` splits each patent equally among its inventors with a known country.
    """
    dated_links = skew_join(
        register.patent_inventors, register.grant_years(years), "patent_id"
    )
    links = materialize(
        skew_join(
            dated_links,
            register.inventors.select("inventor_id", "country"),
            "inventor_id",
            "left",
        )
    )
    links_with_country = drop_nulls(links, "country")
    weight = F.col("seats") / F.sum("seats").over(Window.partitionBy("patent_id"))
    patent_counts = (
        count_by(links_with_country, "patent_id", "year", "country", name="seats")
        .withColumn("weight", weight)
        .groupBy("country", "year")
        .agg(
            F.count("*").alias("total_patents"),
            F.sum("weight").alias("fractional_patents"),
        )
    )
    inventor_counts = count_distinct_by(
        links_with_country, "country", "year", total_inventors="inventor_id"
    )
    yearly_totals = count_distinct_by(links, "year", linked="patent_id")
    trends = patent_counts.join(inventor_counts, ["country", "year"]).join(
        yearly_totals, "year"
    )
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("total_patents")))
    return trends.select(
        "country",
        "year",
        "total_patents",
        "total_inventors",
        "fractional_patents",
        percent("total_patents", "linked").alias("share_pct"),
        rank.cast("long").alias("rank_in_year"),
    )


def country_specialization(register: Register) -> DataFrame:
    """Compute revealed technological advantage: a class's share in a country divided by its global share."""
    country_classes = skew_join(
        register.patent_countries, register.patent_classes, "patent_id"
    )
    counts = materialize(
        count_by(country_classes, "country", "mainclass_id", name="patents")
    )
    country_share = F.col("patents") / F.sum("patents").over(
        Window.partitionBy("country")
    )
    global_share = F.sum("patents").over(
        Window.partitionBy("mainclass_id")
    ) / grand_total(counts, F.sum("patents"))
    return counts.withColumn("specialization", country_share / global_share)


def country_collaboration(register: Register) -> DataFrame:
    """Count shared patents per pair of inventor countries; ``overlap`` is the Jaccard index of their patent sets."""
    return count_co_occurrences(
        materialize(register.patent_countries), "patent_id", "country"
    ).selectExpr(
        "a AS country_a",
        "b AS country_b",
        "shared AS shared_patents",
        "shared / (groups_a + groups_b - shared) AS overlap",
    )


def cross_border_ownership(register: Register) -> DataFrame:
    """Count patents and owners per inventor and owner country, with the share of the inventor country's patents."""
    company_countries = drop_nulls(register.companies, "country").selectExpr(
        "company_id", "country AS company_country"
    )
    owner_countries = skew_join(register.patent_owners, company_countries, "company_id")
    # The bridge table pairs each of a patent's inventors with each owner, so deduplicate to countries before joining.
    inventor_countries = register.patent_countries.withColumnRenamed(
        "country", "inventor_country"
    )
    flows = count_distinct_with_subtotal(
        skew_join(owner_countries, inventor_countries, "patent_id"),
        "inventor_country",
        "company_country",
        patents="patent_id",
        companies="company_id",
    )
    return flows.withColumn("share_pct", percent("patents", "subtotal")).drop(
        "subtotal"
    )
