"""Citation counts and derived metrics.

Citations can be heavily skewed toward a single patent, so edges are aggregated per cited patent
before joining wherever possible.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.numbers import coalesce_zero, percent
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join
from patentloom.operators.ranking import top_k_per_group, with_ranks
from patentloom.operators.totals import count_by, summarize_distribution
from patentloom.register import Register
from patentloom.scratch import materialize, materialize_with_surrogate_ids

EXAMINER_CATEGORY = "cited by examiner"


def count_citations_received(register: Register) -> DataFrame:
    """Count distinct citing patents per ``patent_id``, omitting uncited patents."""
    return count_by(register.edges, "cited", name="cites_received").withColumnRenamed(
        "cited", "patent_id"
    )


def patent_citation_counts(register: Register, early_years: int = 5) -> DataFrame:
    """Count citations made and received per patent, plus those received from examiners or within ``early_years``."""
    years = register.grants.select("patent_id", "year")
    by_examiner = F.max(F.col("category") == EXAMINER_CATEGORY).alias("by_examiner")
    edges = register.edge_rows.groupBy("citing", "cited").agg(by_examiner)
    dated_edges = skew_join(
        edges, years.toDF("citing", "citing_year"), "citing", "left"
    )
    # Emit one row per edge endpoint so that citations are scanned and aggregated only once.
    endpoints = dated_edges.selectExpr(
        "*", "stack(2, citing, false, cited, true) AS (patent_id, received)"
    )
    per_year = endpoints.groupBy("patent_id", "citing_year").agg(
        F.expr("count_if(NOT received) AS made"),
        F.expr("count_if(received) AS received"),
        F.expr("count_if(received AND by_examiner) AS by_examiner"),
    )
    is_early = (F.col("citing_year") - F.col("year")).between(0, early_years)
    counts = (
        years.join(per_year, "patent_id", "left")
        .groupBy("patent_id")
        .agg(
            F.sum("made").alias("cites_made"),
            F.sum("received").alias("cites_received"),
            F.sum("by_examiner").alias("examiner_cites"),
            F.sum(F.when(is_early, F.col("received"))).alias("early_cites"),
        )
    )
    return counts.fillna(0)


def most_cited_patents(register: Register, n: int = 10) -> DataFrame:
    """Return the ``n`` most cited patents of each grant year."""
    cited = drop_nulls(register.grants, "year").join(
        count_citations_received(register), "patent_id"
    )
    top_patents = top_k_per_group(cited, "year", "cites_received", "patent_id", n)
    return top_patents.select(
        "year", "position", "patent_id", "title", "cites_received"
    )


def cohort_citation_impact(register: Register) -> DataFrame:
    """Compare each patent's citation count with its cohort: patents with the same grant year and lead class."""
    cohort_keys = ["year", "lead_class"]
    patents = materialize(
        register.grant_years()
        .join(register.lead_classes, "patent_id")
        .join(count_citations_received(register), "patent_id", "left")
        .withColumn("cites_received", coalesce_zero("cites_received"))
    )
    cohorts = patents.groupBy(*cohort_keys).agg(
        F.count("*").alias("cohort_size"), F.avg("cites_received").alias("mean")
    )
    return skew_join(
        with_ranks(patents, "cites_received", rank_in_cohort=cohort_keys),
        cohorts,
        cohort_keys,
    ).select(
        "patent_id",
        *cohort_keys,
        "cites_received",
        "cohort_size",
        F.try_divide("cites_received", "mean").alias("relative_impact"),
        "rank_in_cohort",
    )


def inventor_h_index(register: Register) -> DataFrame:
    """Compute each linked inventor's patent count, total citations and h-index."""
    inventor_patents = skew_join(
        register.patent_inventors,
        count_citations_received(register),
        "patent_id",
        "left",
    ).fillna(0)
    # The window runs over an inventor's distinct citation counts, not over the patents themselves.
    cumulative_count = F.sum("ties").over(
        Window.partitionBy("inventor_id").orderBy(F.desc("cites_received"))
    )
    histogram = count_by(
        inventor_patents, "inventor_id", "cites_received", name="ties"
    ).withColumn("at_least", cumulative_count)
    metrics = histogram.groupBy("inventor_id").agg(
        F.sum("ties").alias("patents"),
        F.expr("sum(ties * cites_received)").alias("total_citations"),
        F.max(F.least("at_least", "cites_received")).alias("h_index"),
    )
    return metrics.join(register.inventor_ids, "inventor_id", "left_semi")


def originality_generality(register: Register) -> DataFrame:
    """Measure the lead class diversity of each patent's references (originality) and citing patents (generality).

    Both are one minus a Herfindahl index, following Trajtenberg, Henderson and Jaffe (1997).
    """
    neighbours = register.edges.selectExpr(
        "stack(2, citing, cited, true, cited, citing, false) AS (patent_id, other, is_cited)"
    )
    classified = skew_join(
        neighbours,
        register.lead_classes.withColumnRenamed("patent_id", "other"),
        "other",
    )
    per_class = classified.groupBy("patent_id", "lead_class").agg(
        F.expr("count_if(is_cited) AS cited"),
        F.expr("count_if(NOT is_cited) AS citing"),
    )
    diversity = per_class.groupBy("patent_id").agg(
        F.sum("cited").alias("classed_references"),
        F.expr("1 - try_divide(sum(pow(cited, 2)), pow(sum(cited), 2))").alias(
            "originality"
        ),
        F.sum("citing").alias("classed_citers"),
        F.expr("1 - try_divide(sum(pow(citing, 2)), pow(sum(citing), 2))").alias(
            "generality"
        ),
    )
    metrics = register.grants.select("patent_id").join(diversity, "patent_id", "left")
    return metrics.fillna(0, ["classed_references", "classed_citers"])


def technology_cycle_times(register: Register) -> DataFrame:
    """Summarize backward citation lag in days per lead class. A short lag indicates a fast-moving field."""
    dates = materialize(
        drop_nulls(register.grants, "grant_date").select("patent_id", "grant_date")
    )
    citing_patents = dates.join(register.lead_classes, "patent_id").toDF(
        "citing", "citing_date", "lead_class"
    )
    dated_edges = skew_join(
        skew_join(register.edges, dates.toDF("cited", "cited_date"), "cited"),
        citing_patents,
        "citing",
    )
    citation_lags = dated_edges.withColumn(
        "age", F.datediff("citing_date", "cited_date")
    ).filter("age >= 0")
    return summarize_distribution(citation_lags, "lead_class", "age").toDF(
        "lead_class", "citations", "mean_days", "median_days", "p90_days", "max_days"
    )


def company_citation_flows(register: Register) -> DataFrame:
    """Count citations between loaded companies, including self-citations, with shares per citing company."""
    company_patents = materialize(
        register.company_patents.select("patent_id", "company_id")
    )
    # Company ids are long and pass through three shuffles per edge, so use numeric surrogate keys instead.
    companies = materialize_with_surrogate_ids(
        company_patents.select("company_id").distinct()
    )
    owners = materialize(
        skew_join(company_patents, companies, "company_id").select(
            "patent_id", "number"
        )
    )
    outgoing = skew_join(
        register.edges, owners.toDF("citing", "citing_company"), "citing"
    )
    per_patent = count_by(outgoing, "citing_company", "cited", name="edges")
    flows = materialize(
        skew_join(per_patent, owners.toDF("cited", "cited_company"), "cited")
        .groupBy("citing_company", "cited_company")
        .agg(F.sum("edges").alias("citations"), F.count("*").alias("cited_patents"))
    )
    totals = flows.groupBy("citing_company").agg(F.sum("citations").alias("total"))
    citing_totals = totals.join(
        companies.toDF("citing_company_id", "citing_company"), "citing_company"
    )
    flows_with_ids = skew_join(
        flows, companies.toDF("cited_company_id", "cited_company"), "cited_company"
    )
    share = percent("citations", "total").alias("share_pct")
    return skew_join(flows_with_ids, citing_totals, "citing_company").select(
        "citing_company_id", "cited_company_id", "citations", "cited_patents", share
    )
