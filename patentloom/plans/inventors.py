"""Inventor analyses: careers, mobility between companies, duplicate names and the co-inventor network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.graph.communities import team_communities
from patentloom.graph.components import connected_components, build_star_edges
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join
from patentloom.operators.pairs import generate_group_pairs
from patentloom.operators.running import OrderedRows
from patentloom.operators.totals import count_distinct_by
from patentloom.register import Register
from patentloom.scratch import materialize


def inventor_careers(register: Register) -> DataFrame:
    """Summarize each linked inventor's patents, owners, active grant years and longest run of consecutive years."""
    patent_stats = (
        skew_join(
            register.patent_inventors, register.grant_years(), "patent_id", "left"
        )
        .groupBy("inventor_id")
        .agg(
            F.count("*").alias("patents"),
            F.sort_array(F.collect_set("year")).alias("years"),
        )
    )
    company_counts = count_distinct_by(
        register.patent_links, "inventor_id", companies="company_id"
    )
    careers = patent_stats.join(company_counts, "inventor_id").join(
        register.inventor_ids, "inventor_id", "left_semi"
    )
    return careers.select(
        "inventor_id",
        "patents",
        "companies",
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
        F.size("years").cast("long").alias("active_years"),
        _longest_consecutive_run(F.col("years")).cast("long").alias("longest_run"),
    )


def inventor_moves(register: Register) -> DataFrame:
    """Count inventor moves from one company to another between consecutive patents.

    Only dated patents with exactly one owner identify an inventor's employer; all others are skipped.
    """
    sole_owners = (
        register.patent_owners.groupBy("patent_id")
        .agg(F.min("company_id").alias("company_id"), F.count("*").alias("owners"))
        .filter("owners = 1")
    )
    dated_patents = sole_owners.join(
        drop_nulls(register.grants, "grant_date"), "patent_id"
    )
    history = skew_join(
        register.patent_inventors,
        dated_patents.select("patent_id", "company_id", "grant_date"),
        "patent_id",
    )
    # Sort globally across inventors, so that even a single inventor's history can be split across many tasks.
    sort_keys = ("inventor_id", "grant_date", "patent_id")
    with_previous = (
        OrderedRows.of(history, *sort_keys)
        .max_before("previous", F.struct(*sort_keys, "company_id"))
        .rows
    )
    moves = with_previous.filter(
        "previous.inventor_id = inventor_id AND previous.company_id <> company_id"
    )
    return moves.groupBy(
        F.col("previous.company_id").alias("from_company_id"),
        F.col("company_id").alias("to_company_id"),
    ).agg(
        F.count("*").alias("moves"),
        F.count_distinct("inventor_id").alias("inventors"),
        F.max("grant_date").alias("last_move"),
    )


def namesake_inventors(register: Register) -> DataFrame:
    """Find possible duplicate inventors: names shared by multiple inventor ids at the same company."""
    named_links = skew_join(
        drop_nulls(register.patent_links, "company_id"),
        register.inventor_names,
        "inventor_id",
    )
    name_groups = named_links.groupBy("company_id", "name").agg(
        F.count_distinct("inventor_id").alias("inventors"),
        F.count_distinct("patent_id").alias("patents"),
        F.min("inventor_id").alias("first_inventor_id"),
    )
    return name_groups.filter("inventors > 1")


def coinventor_pairs(register: Register) -> DataFrame:
    """Return each co-inventor pair with its shared patent count and first and last grant year."""
    teams = materialize(
        skew_join(
            register.patent_inventors, register.grant_years(), "patent_id", "left"
        )
    )
    pairs = generate_group_pairs(teams, "patent_id", "inventor_id")
    return pairs.groupBy(
        F.col("a").alias("inventor_a"), F.col("b").alias("inventor_b")
    ).agg(
        F.count("*").alias("shared_patents"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def coinventor_components(register: Register) -> DataFrame:
    """Assign each linked inventor to a connected component of the co-inventor network."""
    teams = materialize(register.patent_inventors)
    components = connected_components(
        teams.select("inventor_id").distinct(),
        build_star_edges(teams, "patent_id", "inventor_id"),
    )
    return components.toDF("inventor_id", "component_id", "component_size")


def inventor_communities(register: Register) -> DataFrame:
    """Assign each linked inventor to a densely connected community in the co-inventor network."""
    communities = team_communities(
        register.patent_inventors, "patent_id", "inventor_id"
    )
    return communities.toDF("inventor_id", "community_id", "community_size")


def _longest_consecutive_run(years: Column) -> Column:
    """Return the length of the longest consecutive run in a sorted array of distinct years, or 0 if it is empty."""
    starts = F.array_except(years, F.transform(years, lambda year: year + 1))
    ends = F.array_except(years, F.transform(years, lambda year: year - 1))
    return F.coalesce(
        F.array_max(F.zip_with(starts, ends, lambda start, end: end - start + 1)),
        F.lit(0),
    )
