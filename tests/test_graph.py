"""Tests for the graph algorithms and the queries built on them, checked against brute force."""

import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from patentloom import open_register
from patentloom.graph.adjacency import Adjacency
from patentloom.graph.communities import team_communities
from patentloom.graph.components import connected_components
from patentloom.graph.pagerank import pagerank
from patentloom.graph.paths import longest_chains, nearest_sources
from patentloom.plans import citation_network
from patentloom.queries import analyses
from patentloom.session import create_literal_table
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_same_rows,
    brute_force_components,
    query_reference_tables,
    collect_rows,
    within_one_edit,
)

COINVENTORS_SQL = """
    SELECT a.inventor_id, b.inventor_id
    FROM patent_inventors AS a JOIN patent_inventors AS b USING (patent_id) WHERE a.inventor_id < b.inventor_id
"""


def modularity(edges, labels):
    volumes = Counter(labels[node] for edge in edges for node in edge)
    internal_edge_count = sum(labels[a] == labels[b] for a, b in edges)
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def breadth_first_search(sources, edges):
    cited_by = defaultdict(list)
    for citing, cited in edges:
        cited_by[cited].append(citing)
    visited, frontier = {}, {source: source for source in sources}
    for hops in itertools.count():
        if not frontier:
            return [
                (node, *hops_and_source) for node, hops_and_source in visited.items()
            ]
        visited.update({node: (hops, source) for node, source in frontier.items()})
        candidates = sorted(
            (
                (source, neighbour)
                for node, source in frontier.items()
                for neighbour in cited_by[node]
            ),
            reverse=True,
        )
        frontier = {
            neighbour: source
            for source, neighbour in candidates
            if neighbour not in visited
        }


def test_salted_hub_reaches_each_target_once(spark, configure):
    configure(CLUSTER_LIKE_CONFIG)
    edges = [("hub", f"n{i}") for i in range(300)] + [
        (f"n{i}", "hub") for i in range(100)
    ]
    with Adjacency(
        create_literal_table(spark, edges, "s string, t string"),
        "s",
        "t",
        min_partition_edges=10,
    ) as graph:
        messages_df = graph.follow(
            create_literal_table(
                spark, [("hub", 1), ("n1", 2), ("absent", 3)], "node string, gift int"
            )
        )
        hub_messages = [(f"n{i}", False, 1) for i in range(300)]
        assert_same_rows(
            collect_rows(messages_df),
            [*hub_messages, ("hub", True, 1), ("hub", False, 2), ("n1", True, 2)],
        )
        assert (
            messages_df.filter("gift = 1")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )


def test_connected_components_converges_quickly_on_long_path(spark):
    nodes_df = spark.range(3000)
    edges_df = (
        spark.range(2998).filter("id <> 999").selectExpr("id + 1 AS a", "id AS b")
    )
    sizes_df = (
        connected_components(nodes_df, edges_df)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert_same_rows(
        collect_rows(sizes_df), [(0, 1000, 1000), (1000, 1999, 1999), (2999, 1, 1)]
    )


def test_coinventor_components(spark, folder):
    inventors = [
        row[0]
        for row in query_reference_tables(
            folder, "SELECT DISTINCT inventor_id FROM patent_links"
        )
    ]
    components = brute_force_components(
        inventors, query_reference_tables(folder, COINVENTORS_SQL)
    )
    expected = [
        (inventor, min(component), len(component))
        for inventor, component in components.items()
    ]
    assert_same_rows(
        collect_rows(analyses.coinventor_components(spark, folder)), expected
    )


def test_company_name_groups(spark, folder):
    companies = query_reference_tables(
        folder,
        "SELECT company_id, name, country FROM companies WHERE country IS NOT NULL",
    )
    owners = query_reference_tables(folder, "FROM patent_owners")
    normalised_names = {
        company_id: name.encode().lower().translate(None, b" .,").decode()
        for company_id, name, _ in companies
    }
    matches = [
        (a, b)
        for (a, _, country_a), (b, _, country_b) in itertools.combinations(companies, 2)
        if country_a == country_b
        and within_one_edit(normalised_names[a], normalised_names[b])
    ]
    groups = brute_force_components(normalised_names, matches)
    expected = [
        (
            company_id,
            name,
            min(groups[company_id]),
            len(groups[company_id]),
            len({patent for patent, owner in owners if owner in groups[company_id]}),
        )
        for company_id, name, _ in companies
        if len(groups[company_id]) > 1
    ]
    assert expected
    assert_same_rows(
        collect_rows(analyses.company_name_groups(spark, folder)), expected
    )


def test_communities_have_high_modularity_and_are_connected_and_deterministic(
    spark, given_folder, configure
):
    rows = collect_rows(analyses.inventor_communities(spark, given_folder))
    labels = {inventor: community for inventor, community, _ in rows}
    first_patents = dict(
        query_reference_tables(
            given_folder,
            "SELECT inventor_id, min(patent_id) FROM patent_links GROUP BY 1",
        )
    )
    edges = query_reference_tables(given_folder, COINVENTORS_SQL)
    components = brute_force_components(first_patents, edges)
    sizes = Counter(labels.values())

    assert len(rows) == len(first_patents)
    for inventor, community, size in rows:
        assert labels[community] == community <= inventor
        assert size == sizes[community]
        assert community in components[inventor]
    assert (
        modularity(edges, labels) > 0.9 > 0.25 + 0.75 * modularity(edges, first_patents)
    )
    configure({**CLUSTER_LIKE_CONFIG, "spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        collect_rows(analyses.inventor_communities(spark, given_folder)), rows
    )


def test_chain_of_equal_sized_teams_splits_into_communities(spark):
    members_df = spark.range(500).selectExpr(
        "id AS team", "explode(array(id, id + 1)) AS member"
    )
    labels = {
        row.node: row.group_id
        for row in team_communities(members_df, "team", "member").collect()
    }
    assert modularity([(member, member + 1) for member in range(500)], labels) > 0.8


def test_two_large_teams_sharing_one_member_form_separate_communities(spark):
    """The shared member is assigned to the larger team. Enumerating all pairwise edges would take hours."""
    members_df = (
        spark.range(200_001)
        .selectExpr("id div 100000 AS team", "id")
        .union(spark.sql("SELECT 0L, 100000L"))
    )
    sizes_df = (
        team_communities(members_df, "team", "id")
        .select("group_id", "group_size")
        .distinct()
    )
    assert_same_rows(
        collect_rows(sizes_df), [(0, 100_001), (100_001, 99_999), (200_000, 1)]
    )


def test_pagerank_matches_power_iteration(spark, folder):
    edges = query_reference_tables(folder, "FROM edges")
    nodes = {node for edge in edges for node in edge}
    out_degrees, scores = Counter(citing for citing, _ in edges), dict.fromkeys(
        nodes, 1 / len(nodes)
    )
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degrees[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for citing, cited in edges:
            next_scores[cited] += 0.85 * scores[citing] / out_degrees[citing]
        scores = next_scores
    assert_same_rows(
        collect_rows(analyses.citation_pagerank(spark, folder)), scores.items()
    )


def test_pagerank_on_star_graph_with_salted_hub(spark):
    num_leaves = 60_000
    scores_df = pagerank(
        spark.range(num_leaves).selectExpr("-1L AS s", "id AS t"),
        "s",
        "t",
        iterations=7,
    )
    hub_score = 1 / (num_leaves + 1)
    for _ in range(7):
        hub_score = (0.15 + 0.85 * (1 - hub_score)) / (num_leaves + 1)
    leaf_score = (1 - hub_score) / num_leaves
    summary_df = scores_df.groupBy(F.col("node") < 0).agg(
        F.count("*"), F.min("score"), F.max("score")
    )
    assert_same_rows(
        collect_rows(summary_df),
        [(True, 1, hub_score, hub_score), (False, num_leaves, leaf_score, leaf_score)],
    )


def test_citation_generations_start_from_top_company(spark, folder):
    top_company_patents_sql = "SELECT patent_id FROM patent_owners JOIN ranked_companies USING (company_id) WHERE position = 1"
    expected = breadth_first_search(
        [row[0] for row in query_reference_tables(folder, top_company_patents_sql)],
        query_reference_tables(folder, "FROM edges"),
    )
    assert max(hops for _, hops, _ in expected) > 1
    assert_same_rows(
        collect_rows(analyses.citation_generations(spark, folder)), expected
    )


def test_nearest_sources_traverses_full_cycle_and_keeps_isolated_source(spark):
    cycle_df = spark.range(12).selectExpr("id AS s", "(id + 1) % 12 AS t")
    reachable_df = nearest_sources(spark.range(0, 100, 99), cycle_df, "s", "t")
    assert_same_rows(
        collect_rows(reachable_df),
        [(node, node, 0) for node in range(12)] + [(99, 0, 99)],
    )


def test_citation_generations_for_specified_company(spark, small_folder):
    descendants_df = citation_network.citation_generations(
        open_register(spark, small_folder), "C2"
    )
    assert_same_rows(
        collect_rows(descendants_df),
        [("P1", 0, "P1"), ("P2", 1, "P1"), ("P9", 1, "P1")],
    )


@pytest.mark.parametrize("length", [25, 3000])
def test_longest_chains_ignores_shortcut_edges(spark, length):
    edges_df = spark.range(length).selectExpr(
        "id AS s", "explode(array(id + 1, -1)) AS t"
    )
    expected = [(node, node) for node in range(length + 1)] + [(-1, length)]
    assert_same_rows(collect_rows(longest_chains(edges_df, "s", "t")), expected)


def test_longest_chains_when_every_node_branches_or_merges(spark):
    edges_df = (
        spark.range(30)
        .selectExpr("id AS s", "explode(array(id + 1, id + 2)) AS t")
        .filter("t <= 30")
    )
    assert_same_rows(
        collect_rows(longest_chains(edges_df, "s", "t")),
        [(node, node) for node in range(31)],
    )


@pytest.mark.parametrize("strides", ["1", "1, 2"])
def test_longest_chains_raises_on_cycle(spark, strides):
    edges_df = spark.range(3).selectExpr(
        "id AS s", f"explode(array({strides})) AS stride"
    )
    with pytest.raises(ValueError, match="cycle"):
        longest_chains(edges_df.selectExpr("s", "(s + stride) % 3 AS t"), "s", "t")
