"""Citation graph analyses: PageRank, citation paths and patent similarity."""

from pyspark.sql import DataFrame

from patentloom.graph.pagerank import pagerank
from patentloom.graph.paths import longest_dated_chains, nearest_sources
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join
from patentloom.operators.pairs import count_co_occurrences
from patentloom.operators.ranking import top_k
from patentloom.operators.set_similarity import find_similar_sets
from patentloom.operators.totals import count_by
from patentloom.register import Register
from patentloom.scratch import keeps_only_result, materialize


def citation_pagerank(
    register: Register, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every citing or cited patent; the scores sum to 1."""
    return pagerank(register.edges, "citing", "cited", iterations, damping).toDF(
        "patent_id", "score"
    )


def citation_generations(
    register: Register, company_id: str | None = None
) -> DataFrame:
    """Find patents that transitively cite a company's patents, defaulting to the company with the most patents.

    ``generation`` is the shortest path length to one of its patents, and ``nearest_source`` is that patent's id.
    """
    owners = materialize(register.company_patents)
    if company_id is None:
        top_company = top_k(
            count_by(owners, "company_id", name="patents"), "patents", "company_id", 1
        )
        sources = owners.join(top_company, "company_id", "left_semi")
    else:
        sources = owners.filter(owners.company_id == company_id)
    reachable = nearest_sources(
        sources.select("patent_id"), register.edges, "cited", "citing"
    )
    return reachable.toDF("patent_id", "generation", "nearest_source")


def citation_chain_depth(register: Register) -> DataFrame:
    """Compute each dated patent's longest citation path length, following strictly decreasing grant dates."""
    dates = materialize(
        drop_nulls(register.grants, "grant_date").select("patent_id", "grant_date")
    )
    dated_edges = register.edges
    for endpoint in ("citing", "cited"):
        dated_edges = skew_join(
            dated_edges, dates.toDF(endpoint, f"{endpoint}_date"), endpoint
        )
    valid_edges = dated_edges.filter("cited_date < citing_date")
    depths = longest_dated_chains(
        valid_edges, "cited", "citing", "cited_date", "citing_date"
    ).toDF("patent_id", "depth")
    return dates.select("patent_id").join(depths, "patent_id", "left").fillna(0)


@keeps_only_result
def cocited_patents(register: Register, at_least: int = 3) -> DataFrame:
    """Find pairs co-cited by ``at_least`` or more patents; ``strength`` is the cosine similarity of their citer sets."""
    return count_co_occurrences(
        materialize(register.edges), "citing", "cited", at_least
    ).selectExpr(
        "a AS patent_a",
        "b AS patent_b",
        "shared AS cocitations",
        "shared / sqrt(CAST(groups_a AS DOUBLE) * groups_b) AS strength",
    )


@keeps_only_result
def shared_reference_pairs(
    register: Register, min_similarity: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find patent pairs with similar reference sets, which are likely continuations or close competitors."""
    pairs = find_similar_sets(
        register.edges, "citing", "cited", min_similarity, min_shared
    )
    return pairs.toDF("patent_a", "patent_b", "shared_references", "similarity")
