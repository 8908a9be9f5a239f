"""Patents joined with their inventors and owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join
from patentloom.register import Register

DETAIL_COLUMNS = (
    "patent_id",
    "title",
    "year",
    "filing_date",
    "inventor_id",
    "inventor",
    "inventor_country",
    "company_id",
    "company",
    "company_country",
)


def join_patent_details(register: Register) -> DataFrame:
    """Inner join links to inventors, companies and patents that have a grant year, keeping duplicate links."""
    with_inventors = skew_join(
        register.patent_links, _select_inventor_details(register), "inventor_id"
    )
    with_companies = skew_join(
        with_inventors, _select_company_details(register), "company_id"
    )
    # Titles are the widest column, so join them last to shuffle them only once.
    return skew_join(
        with_companies, drop_nulls(register.patents, "year"), "patent_id"
    ).select(*DETAIL_COLUMNS)


def patent_details(register: Register, n: int = 50) -> DataFrame:
    """Return the first ``n`` detail rows, ordered by grant year descending, then patent, inventor and company id.

    The limit is applied to the keys first, so titles and names are joined to only ``n`` rows.
    """
    sort_keys = F.desc("year"), "patent_id", "inventor_id", "company_id"
    company_links = skew_join(
        register.patent_links, register.company_ids, "company_id", "left_semi"
    )
    valid_links = skew_join(
        company_links, register.inventor_ids, "inventor_id", "left_semi"
    )
    details = (
        skew_join(valid_links, register.grant_years(), "patent_id")
        .orderBy(*sort_keys)
        .limit(n)
    )
    for table in (
        register.patents.drop("year"),
        _select_inventor_details(register),
        _select_company_details(register),
    ):
        details = table.join(F.broadcast(details), table.columns[0])
    return (
        details.orderBy(*sort_keys)
        .limit(n)
        .select(*DETAIL_COLUMNS)
        .drop("inventor_id", "company_id")
    )


def _select_inventor_details(register: Register) -> DataFrame:
    return register.inventors.selectExpr(
        "inventor_id", "name AS inventor", "country AS inventor_country"
    )


def _select_company_details(register: Register) -> DataFrame:
    return register.companies.selectExpr(
        "company_id", "name AS company", "country AS company_country"
    )
