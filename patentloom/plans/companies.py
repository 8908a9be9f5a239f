"""Company analyses: portfolios, growth, assignee types and fuzzy name matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.dates import REPORT_YEARS, YearRange
from patentloom.functions.numbers import coalesce_zero, percent
from patentloom.functions.text import ascii_lower, fill_missing
from patentloom.graph.components import connected_components
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join
from patentloom.operators.ranking import change_from_previous, with_ranks
from patentloom.operators.spelling import build_one_edit_edges
from patentloom.operators.totals import (
    count_by,
    count_distinct_by,
    count_distinct_with_subtotal,
)
from patentloom.register import Register
from patentloom.scratch import keeps_only_result, materialize


def count_patents_by_company_class(register: Register) -> DataFrame:
    """Count distinct ``patents`` per loaded company and main class."""
    classified = skew_join(
        register.company_patents, register.patent_classes, "patent_id"
    )
    return count_by(classified, "company_id", "mainclass_id", name="patents")


def company_portfolios(register: Register) -> DataFrame:
    """Summarize each linked company's patents, inventors, shared ownership, active years and technology classes."""
    owners = materialize(register.patent_owners)
    patents = count_by(owners, "patent_id", name="owners").join(
        register.grant_years(), "patent_id", "left"
    )
    patent_stats = (
        skew_join(owners, patents, "patent_id")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("patents"),
            F.count_if(F.col("owners") > 1).alias("shared_patents"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    inventor_counts = count_distinct_by(
        drop_nulls(register.patent_links, "company_id"),
        "company_id",
        inventors="inventor_id",
    )
    class_stats = (
        count_by(
            skew_join(owners, register.patent_classes, "patent_id"),
            "company_id",
            "mainclass_id",
            name="held",
        )
        .groupBy("company_id")
        .agg(
            F.count("*").alias("classes"),
            F.expr("min_by(mainclass_id, (-held, mainclass_id))").alias("top_class"),
        )
    )
    profiles = register.company_names.join(patent_stats, "company_id").join(
        inventor_counts, "company_id"
    )
    return profiles.join(class_stats, "company_id", "left").select(
        "company_id",
        F.col("name").alias("company"),
        "patents",
        "inventors",
        "shared_patents",
        "first_year",
        "last_year",
        coalesce_zero("classes"),
        "top_class",
    )


def company_year_trends(
    register: Register, years: YearRange = REPORT_YEARS
) -> DataFrame:
    """Count grants per company and active year, with the year-over-year change, running total and yearly rank."""
    owner_years = skew_join(
        register.patent_owners, register.grant_years(years), "patent_id"
    )
    names = register.company_names.selectExpr("company_id", "name AS company")
    series = count_by(owner_years, "company_id", "year", name="total_patents").join(
        names, "company_id"
    )
    trends = series.select(
        "company_id",
        "year",
        "company",
        "total_patents",
        change_from_previous("total_patents", "year", "company_id").alias("yoy_change"),
        F.sum("total_patents")
        .over(Window.partitionBy("company_id").orderBy("year"))
        .alias("running_patents"),
    )
    return with_ranks(materialize(trends), "total_patents", rank_in_year=("year",))


def assignee_type_mix(register: Register, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Break down each year's linked patents by owner type, counting a patent once for each of its types.

    A patent without an owner is ``unassigned``, and an owner without a loaded type is ``unknown``.
    """
    owners = skew_join(
        register.patent_owners, register.company_names, "company_id", "left"
    )
    owner_types = owners.select(
        "patent_id", fill_missing("type", "unknown").alias("owner_type")
    ).distinct()
    linked_patents = register.grant_years(years).join(
        register.linked_patents, "patent_id", "left_semi"
    )
    patents_with_types = skew_join(
        linked_patents, owner_types, "patent_id", "left"
    ).fillna({"owner_type": "unassigned"})
    counts = count_distinct_with_subtotal(
        patents_with_types, "year", "owner_type", patents="patent_id"
    )
    return counts.select(
        "year",
        "owner_type",
        "patents",
        percent("patents", "subtotal").alias("share_pct"),
    )


@keeps_only_result
def company_name_groups(register: Register) -> DataFrame:
    """Cluster companies within each country by similar names and count the distinct patents per cluster.

    Names match transitively within edit distance 1, ignoring spaces, periods, commas and ASCII case.
    Companies without a match are omitted.
    """
    match_name = ascii_lower("name", drop=" .,").alias("match_name")
    with_country = drop_nulls(register.companies, "country")
    companies = materialize(
        with_country.select("company_id", "name", "country", match_name)
    )
    matches = build_one_edit_edges(
        companies, "company_id", "match_name", within="country"
    )
    components = connected_components(companies.select("company_id"), matches)
    members = materialize(
        components.filter("group_size > 1").withColumnRenamed("node", "company_id")
    )
    patent_counts = count_distinct_by(
        skew_join(register.patent_owners, members, "company_id"),
        "group_id",
        group_patents="patent_id",
    )
    return skew_join(
        members.join(companies, "company_id"), patent_counts, "group_id", "left"
    ).select(
        "company_id",
        F.col("name").alias("company"),
        "group_id",
        "group_size",
        coalesce_zero("group_patents"),
    )
