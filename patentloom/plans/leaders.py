"""Summary totals and top-N rankings of inventors, companies and countries.

Patents are counted by id on the bridge table, and names are joined after aggregation. Entities
with the same name are therefore counted separately, and ids without a name are not ranked.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from patentloom.functions.numbers import percent
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.ranking import (
    rank_within_top_k,
    top_k,
    top_k_per_group,
    with_ranks,
)
from patentloom.operators.totals import (
    count_by,
    count_distinct_by,
    select_scalars,
    row_count,
    percent_of_total,
)
from patentloom.register import Register
from patentloom.scratch import materialize

# Maps each summary metric to a function that builds its scalar column from a register.
HEADLINE_TOTALS: dict[str, Callable[[Register], Column]] = {
    "total_patents": lambda register: row_count(register.grants),
    "total_inventors": lambda register: row_count(register.inventor_ids),
    "total_companies": lambda register: row_count(register.company_ids),
    "total_links": lambda register: register.link_count,
}


def get_table_count_columns(register: Register, *metric_names: str) -> list[Column]:
    """Return an aliased scalar column for each requested metric in ``HEADLINE_TOTALS``."""
    return [HEADLINE_TOTALS[name](register).alias(name) for name in metric_names]


def table_summary(register: Register) -> DataFrame:
    """Return one row with the row counts of the patents, inventors, companies and bridge tables."""
    return select_scalars(
        register.spark, *get_table_count_columns(register, *HEADLINE_TOTALS)
    )


def inventor_totals(register: Register) -> DataFrame:
    """Return the name, country and distinct patent count of each linked inventor."""
    counts = count_by(register.patent_inventors, "inventor_id", name="total_patents")
    return register.inventors.selectExpr(
        "inventor_id", "name AS inventor", "country"
    ).join(counts, "inventor_id")


def company_totals(register: Register) -> DataFrame:
    """Return the name, country, type and distinct patent count of each linked company."""
    counts = count_by(register.patent_owners, "company_id", name="total_patents")
    return register.companies.selectExpr(
        "company_id", "name AS company", "country", "type"
    ).join(counts, "company_id")


def top_inventors(register: Register, n: int = 15) -> DataFrame:
    """Return the top ``n`` inventors by patent count."""
    return top_k(inventor_totals(register), "total_patents", "inventor_id", n)


def top_companies(register: Register, n: int = 15) -> DataFrame:
    """Return the top ``n`` companies by patent count. A co-owned patent counts fully for each owner."""
    return top_k(company_totals(register), "total_patents", "company_id", n)


def top_countries(register: Register, n: int = 20, digits: int = 4) -> DataFrame:
    """Return the top ``n`` inventor countries by patent count, with their share of all linked patents.

    A patent counts once in each of its countries, so the shares need not sum to 100.
    """
    country_counts = count_distinct_by(
        register.placed_inventors,
        "country",
        total_patents="patent_id",
        total_inventors="inventor_id",
    )
    share = percent("total_patents", row_count(register.linked_patents), digits)
    return top_k(country_counts, "total_patents", "country", n).withColumn(
        "share_pct", share
    )


def top_company_per_country(register: Register, n: int = 20) -> DataFrame:
    """Find each country's top company by patent count and return the top ``n`` of those companies."""
    leaders = top_k_per_group(
        drop_nulls(company_totals(register), "country"),
        "country",
        "total_patents",
        "company_id",
    )
    return top_k(leaders, "total_patents", "country", n).select(
        "country", "company_id", "company", "total_patents"
    )


def inventor_ranking(register: Register, n: int = 30) -> DataFrame:
    """Return the top ``n`` inventors with a known country, ranked globally and within their country.

    The percentage is relative to the summed counts of all such inventors, not only those returned.
    """
    return rank_leading_inventors(inventor_totals(register), n)


def rank_leading_inventors(totals: DataFrame, n: int) -> DataFrame:
    """Compute ``inventor_ranking`` from precomputed ``inventor_totals``."""
    eligible = drop_nulls(totals, "country")
    ranked = top_k(eligible, "total_patents", "inventor_id", n).withColumns(
        {
            "global_rank": rank_within_top_k("total_patents"),
            "rank_in_country": rank_within_top_k("total_patents", "country"),
            "pct_of_all_patents": percent_of_total(eligible, "total_patents", digits=4),
        }
    )
    return top_k(ranked, "total_patents", "inventor_id", n)


def inventor_ranking_full(register: Register) -> DataFrame:
    """Compute ``inventor_ranking`` for all inventors with a known country, without rounding the percentage."""
    eligible = materialize(drop_nulls(inventor_totals(register), "country"))
    ranked = with_ranks(
        eligible, "total_patents", global_rank=(), rank_in_country=("country",)
    )
    return ranked.withColumn(
        "pct_of_all_patents", percent_of_total(eligible, "total_patents")
    )
