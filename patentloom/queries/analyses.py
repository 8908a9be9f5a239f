"""Analytical queries over the register in ``folder``, which contains stored tables or raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.models import (
    grant_lag,
    identity,
    portfolios,
    suggestions,
    title_classes,
    topics,
)
from patentloom.plans import (
    categories,
    citation_network,
    citations,
    companies,
    details,
    disruption,
    estimates,
    geography,
    inventors,
    leaders,
    trends,
)
from patentloom.register import open_register
from patentloom.sources.extracts import Extracts


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count patents, inventors, companies and links."""
    return leaders.table_summary(open_register(spark, folder))


def top_inventors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 inventors by patent count."""
    return leaders.top_inventors(open_register(spark, folder))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 companies by patent count."""
    return leaders.top_companies(open_register(spark, folder))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inventor countries by patent count, with their share of all linked patents."""
    return leaders.top_countries(open_register(spark, folder))


def top_company_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leading company in each country, limited to the top 20 overall."""
    return leaders.top_company_per_country(open_register(spark, folder))


def inventor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the global rank, country rank and share of the top 30 inventors."""
    return leaders.inventor_ranking(open_register(spark, folder))


def inventor_ranking_full(spark: SparkSession, folder: str) -> DataFrame:
    """Return the global rank, country rank and share of every inventor with a known country."""
    return leaders.inventor_ranking_full(open_register(spark, folder))


def patent_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 50 rows of patents joined to their inventors and owners, by year descending."""
    return details.patent_details(open_register(spark, folder))


def yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count grants per year from 1990 to 2024."""
    return trends.yearly_trends(open_register(spark, folder))


def yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Count grants per year from 1990 to 2024, with the change from the previous year that has grants."""
    return trends.yearly_change(open_register(spark, folder))


def yearly_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Scale yearly grant counts from 1990 to 2024 to histogram bars of up to 30 units."""
    return trends.yearly_scaled(open_register(spark, folder))


def grant_lag_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact filing-to-grant lag statistics per grant year."""
    return trends.grant_lag_by_year(open_register(spark, folder))


def team_size_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact statistics on the number of inventors per patent, by grant year."""
    return trends.team_size_trends(open_register(spark, folder))


def entrants_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count active and first-time inventors and companies per grant year."""
    return trends.entrants_by_year(open_register(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 largest main classes."""
    return categories.top_categories(open_register(spark, folder))


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 largest main classes as shares of their combined total."""
    return categories.category_shares(open_register(spark, folder))


def category_year_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the grant count, share and five-year moving average per class and year from 1990 to 2024."""
    return categories.category_year_trends(open_register(spark, folder))


def category_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend for each class and forecast its grants from 2025 to 2027."""
    return categories.category_trend_forecast(open_register(spark, folder))


def category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three owners and the ownership concentration of each class."""
    return categories.category_leaders(open_register(spark, folder))


def category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return classes that co-occur on patents, with their lift."""
    return categories.category_cooccurrence(open_register(spark, folder))


def company_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each company's portfolio size, inventors, co-owned patents, active years and main class."""
    return companies.company_portfolios(open_register(spark, folder))


def company_year_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's grant count, growth, running total and rank per year."""
    return companies.company_year_trends(open_register(spark, folder))


def assignee_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each year's patents by assignee type."""
    return companies.assignee_type_mix(open_register(spark, folder))


def company_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group company ids whose names are likely spelling variants of the same company."""
    return companies.company_name_groups(open_register(spark, folder))


def geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Inventors and patents at the levels of city, state, country and world."""
    return geography.geography_rollup(open_register(spark, folder))


def country_year_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute whole and fractional patent counts, share and rank per inventor country and year."""
    return geography.country_year_trends(open_register(spark, folder))


def country_specialization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's specialization per class relative to the global baseline."""
    return geography.country_specialization(open_register(spark, folder))


def country_collaboration(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of countries whose inventors share patents."""
    return geography.country_collaboration(open_register(spark, folder))


def cross_border_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Count patents by inventor country and owner country."""
    return geography.cross_border_ownership(open_register(spark, folder))


def inventor_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each inventor's patents, owners, active years and longest streak of consecutive years."""
    return inventors.inventor_careers(open_register(spark, folder))


def inventor_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate inventor moves between companies."""
    return inventors.inventor_moves(open_register(spark, folder))


def namesake_inventors(spark: SparkSession, folder: str) -> DataFrame:
    """Find names shared by multiple inventor ids at the same company."""
    return inventors.namesake_inventors(open_register(spark, folder))


def coinventor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of the co-inventor network, with weights and dates."""
    return inventors.coinventor_pairs(open_register(spark, folder))


def coinventor_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the co-inventor network."""
    return inventors.coinventor_components(open_register(spark, folder))


def inventor_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the co-inventor network."""
    return inventors.inventor_communities(open_register(spark, folder))


def patent_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the citations made and received by each patent."""
    return citations.patent_citation_counts(open_register(spark, folder))


def most_cited_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most cited patents per grant year."""
    return citations.most_cited_patents(open_register(spark, folder))


def cohort_citation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each patent's citation count relative to its cohort (same year and lead class)."""
    return citations.cohort_citation_impact(open_register(spark, folder))


def inventor_h_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each inventor's total citations and h-index."""
    return citations.inventor_h_index(open_register(spark, folder))


def originality_generality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class diversity of each patent's backward (originality) and forward (generality) citations."""
    return citations.originality_generality(open_register(spark, folder))


def technology_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact statistics on the age of cited patents, by the citing patent's lead class."""
    return citations.technology_cycle_times(open_register(spark, folder))


def company_citation_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count citations by citing and cited company, including self-citations."""
    return citations.company_citation_flows(open_register(spark, folder))


def citation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each patent's PageRank in the citation network."""
    return citation_network.citation_pagerank(open_register(spark, folder))


def citation_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Find all patents that directly or transitively cite the top company's patents."""
    return citation_network.citation_generations(open_register(spark, folder))


def citation_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length of the longest citation path from each patent through earlier grants."""
    return citation_network.citation_chain_depth(open_register(spark, folder))


def disruption_index(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether each patent is cited instead of, or along with, its references over the next five years."""
    return disruption.disruption_index(open_register(spark, folder))


def cocited_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Find patent pairs co-cited by at least three other patents."""
    return citation_network.cocited_patents(open_register(spark, folder))


def shared_reference_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find patent pairs whose references overlap by at least 50%."""
    return citation_network.shared_reference_pairs(open_register(spark, folder))


def approx_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate patent and inventor counts per country using sketches."""
    return estimates.approx_country_counts(open_register(spark, folder))


def approx_grant_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate filing-to-grant lag quantiles per class using sketches."""
    return estimates.approx_grant_lag_quantiles(open_register(spark, folder))


def approx_heavily_cited(spark: SparkSession, folder: str) -> DataFrame:
    """Find patents cited in at least 0.1% of all citation rows."""
    return estimates.approx_heavily_cited(open_register(spark, folder))


def similar_company_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    """Find each company's five nearest neighbors by class distribution."""
    return portfolios.similar_company_portfolios(open_register(spark, folder))


def company_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster companies into 12 segments by class distribution."""
    return portfolios.company_segments(open_register(spark, folder))


def company_class_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new classes per company as of 2015, and flag those it later entered."""
    return suggestions.company_class_suggestions(open_register(spark, folder))


def title_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict classes from titles for held-out and unclassified patents."""
    return title_classes.title_class_model(open_register(spark, folder))


def grant_lag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and actual filing-to-grant lags for held-out patents."""
    return grant_lag.grant_lag_model(open_register(spark, folder))


def title_topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 title topics, with each topic's share per grant year."""
    return topics.title_topic_trends(open_register(spark, folder))


def inventor_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Merge inventor ids that refer to the same person and rank the resolved inventors. Requires raw extracts."""
    return identity.inventor_identity_resolution(Extracts.open(spark, folder))
