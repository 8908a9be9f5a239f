"""Datasets for the six dashboard pages, independent of the front end that renders them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from patentloom.functions.dates import REGISTER_YEARS, REPORT_YEARS, YearRange
from patentloom.operators.joins import union_all
from patentloom.operators.ranking import with_position
from patentloom.plans import categories, leaders, trends
from patentloom.register import Register

PAGES = ("overview", "inventors", "companies", "countries", "trends", "categories")
TOP_N_CHOICES = range(5, 31)


@dataclass(frozen=True)
class PageSettings:
    """Top-N limit for the rankings and year range for the trends page."""

    top_n: int = 10
    years: YearRange = REPORT_YEARS

    def __post_init__(self) -> None:
        if self.top_n not in TOP_N_CHOICES:
            raise ValueError(
                f"top_n must be from {TOP_N_CHOICES[0]} to {TOP_N_CHOICES[-1]}"
            )
        if (
            not REGISTER_YEARS.first
            <= self.years.first
            <= self.years.last
            <= REGISTER_YEARS.last
        ):
            raise ValueError(
                f"years must be a range within {REGISTER_YEARS.first} to {REGISTER_YEARS.last}"
            )


def build_page_rows(
    register: Register, page: str, settings: PageSettings = PageSettings()
) -> DataFrame:
    """Return a page's ordered rows with ``position``, ``label``, ``amount`` and any page-specific columns."""
    match page:
        case "overview":
            page_df = leaders.table_summary(register).unpivot(
                [], list(leaders.HEADLINE_TOTALS), "label", "amount"
            )
        case "inventors":
            page_df = _lines(
                leaders.top_inventors(register, settings.top_n),
                "inventor",
                "total_patents",
                "country",
            )
        case "companies":
            companies = leaders.top_companies(register, settings.top_n)
            page_df = _lines(companies, "company", "total_patents", "country", "type")
        case "countries":
            countries = leaders.top_countries(register, settings.top_n, digits=2)
            page_df = _lines(
                countries, "country", "total_patents", "total_inventors", "share_pct"
            )
        case "trends":
            page_df = _lines(
                trends.yearly_trends(register, settings.years), "year", "total_patents"
            )
        case "categories":
            page_df = _lines(
                categories.top_categories(register, settings.top_n),
                "mainclass_id",
                "patents",
            )
        case _:
            raise ValueError(f"page must be one of {', '.join(PAGES)}")
    return with_position(page_df).select("position", *page_df.columns)


def build_all_pages(
    register: Register, settings: PageSettings = PageSettings()
) -> DataFrame:
    """Union all pages into one DataFrame, filling columns missing from a page with null."""
    return union_all(
        build_page_rows(register, page, settings).selectExpr(f"'{page}' AS page", "*")
        for page in PAGES
    )


def _lines(
    df: DataFrame, label_col: str, amount_col: str, *extra_cols: str
) -> DataFrame:
    return df.selectExpr(
        f"string({label_col}) AS label", f"{amount_col} AS amount", *extra_cols
    )
