"""Community detection in a collaboration network using parallel greedy modularity optimization.

The input is team membership, and the edge weight between two nodes is the number of teams they share.
Node-level edges are never materialized: all weights are derived from member counts per community and team.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.graph.components import assign_group_ids, relabel
from patentloom.operators.joins import skew_join
from patentloom.operators.pairs import generate_group_pairs
from patentloom.operators.totals import count_by
from patentloom.scratch import Snapshot, keeps_only_result, materialize


@keeps_only_result
def team_communities(
    members: DataFrame, team: str, node: str, min_gain: float = 0.02
) -> DataFrame:
    """Return communities as (``node``, ``group_id``, ``group_size``), given distinct (team, node) rows.

    Nodes with the same largest team start in the same community, which collapses very large teams
    before any pairs are generated. Communities are then merged until an iteration improves modularity
    by less than ``min_gain``. The result is deterministic, and no community spans two components.
    """
    members = materialize(
        members.select(F.col(team).alias("team"), F.col(node).alias("node"))
    )
    with_team_size = skew_join(members, count_by(members, "team", name="size"), "team")
    # Break ties by hash, here and below. Breaking them by id would make all nodes in a chain point the same way.
    largest_team = F.expr("max_by(team, (size, xxhash64(team), team)) AS label")
    node_stats = with_team_size.groupBy("node").agg(
        largest_team, F.expr("sum(size - 1D) AS volume")
    )
    initial_state = Snapshot(node_stats, volume=F.sum("volume"))
    labels = initial_state.rows.drop("volume")
    total_volume = initial_state.aggregates["volume"]
    if not total_volume:
        return assign_group_ids(labels)

    edges = Snapshot(_build_community_edges(skew_join(members, labels, "node")))
    gain = min_gain
    while gain >= min_gain:
        merges = Snapshot(
            _find_best_merges(edges.rows, total_volume), gain=F.sum("gain")
        )
        if not merges.count:
            break
        labels = relabel(labels, "label", merges.rows)
        gain = merges.aggregates["gain"]
        if gain >= min_gain:
            edges = edges.replaced_by(
                _sum_edge_weights(
                    relabel(relabel(edges.rows, "a", merges.rows), "b", merges.rows)
                )
            )
    return assign_group_ids(materialize(labels))


def _build_community_edges(labelled_members: DataFrame) -> DataFrame:
    """Build symmetric edges (``a``, ``b``, ``weight``), with internal weight at a = b so a's rows sum to its volume."""
    member_counts = materialize(
        labelled_members.groupBy("team", "label").agg(
            F.count("*").cast("double").alias("seats")
        )
    )
    internal_edges = member_counts.selectExpr(
        "label AS a", "label AS b", "seats * (seats - 1) AS weight"
    )
    community_counts = member_counts.select(
        "team", F.struct("label", "seats").alias("delegation")
    )
    cross_edges = generate_group_pairs(
        community_counts, "team", "delegation"
    ).selectExpr(
        "stack(2, a.label, b.label, b.label, a.label) AS (a, b)",
        "a.seats * b.seats AS weight",
    )
    return _sum_edge_weights(internal_edges.unionByName(cross_edges))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _find_best_merges(edges: DataFrame, total_volume: float) -> DataFrame:
    """Return (``old``, ``new``, ``gain``) for merges into the neighbour with the highest modularity gain.

    Only the smaller community moves, and only if its target is not also moving, so merges never chain.
    """
    volumes = edges.groupBy("a").agg(F.sum("weight").alias("volume"))
    cross_edges = edges.filter("a <> b")
    for side in "ab":
        cross_edges = skew_join(cross_edges, volumes.toDF(side, f"volume_{side}"), side)
    gain = (F.col("weight") - F.col("volume_a") * F.col("volume_b") / total_volume) * (
        2 / total_volume
    )
    is_smaller = F.expr(
        "volume_a < volume_b OR (volume_a = volume_b AND xxhash64(a) < xxhash64(b))"
    )
    candidate = F.struct(
        gain.alias("gain"),
        F.xxhash64("b"),
        F.col("b").alias("new"),
        is_smaller.alias("is_smaller"),
    )
    best_candidates = (
        cross_edges.filter(gain > 0)
        .groupBy(F.col("a").alias("old"))
        .agg(F.max(candidate).alias("best"))
    )
    proposed_merges = best_candidates.filter("best.is_smaller").select(
        "old", "best.new", "best.gain"
    )
    return skew_join(
        proposed_merges,
        proposed_merges.select(F.col("old").alias("new")),
        "new",
        "left_anti",
    )
