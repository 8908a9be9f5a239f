"""Shortest and longest paths, with no depth limit.

Both algorithms advance a frontier several steps per job. Only the frontier is joined with the edges,
visited nodes are written out and not reprocessed, and the edges are pruned at every write.
"""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.graph.adjacency import STEPS_PER_WRITE
from patentloom.operators.joins import skew_join, union_all
from patentloom.scratch import Snapshot, keeps_only_result, materialize

# Split a dated graph into periods with equal edge counts, unless they would be too small to justify the job overhead.
PERIODS = 8
MIN_PERIOD_EDGES = 500_000


@keeps_only_result
def nearest_sources(
    sources: DataFrame, edges: DataFrame, start: str, end: str
) -> DataFrame:
    """Run a multi-source breadth-first search from ``sources``, a single column of distinct ids.

    Return (``node``, ``hops``, ``source``) for the sources and all nodes reachable along edges from ``start``
    to ``end``. Ties between equidistant sources are broken by smallest id.
    """
    initial_frontier = sources.toDF("node").selectExpr(
        "node", "(0 AS hops, node AS source) AS value", "true AS is_frontier"
    )
    visited = [Snapshot(initial_frontier, frontier=F.count("*"))]
    remaining_edges = edges.select(start, end).toDF("node", "target")
    next_hop_value = F.expr("(value.hops + 1 AS hops, value.source AS source)")
    graph = None
    while visited[-1].aggregates["frontier"]:
        remaining_edges = skew_join(
            remaining_edges,
            visited[-1].rows.selectExpr("node AS target"),
            "target",
            "left_anti",
        )
        graph = (
            graph.replaced_by(remaining_edges) if graph else Snapshot(remaining_edges)
        )
        remaining_edges = graph.rows
        visited.append(
            _advance_frontier(visited[-1].rows, remaining_edges, next_hop_value, F.min)
        )
    return _union_snapshots(visited).select("node", "value.*")


@keeps_only_result
def longest_dated_chains(
    edges: DataFrame, start: str, end: str, start_date: str, end_date: str
) -> DataFrame:
    """Compute ``longest_chains`` for nodes with in-edges, assuming all nodes are dated and no edge goes back in time.

    Periods are processed chronologically. An edge from an earlier period is traversed only once, using its
    source's final depth, so only the few edges within a period are processed iteratively.
    """
    graph = Snapshot(
        edges.select(start, end, F.unix_date(start_date), F.unix_date(end_date)).toDF(
            "node", "target", "since", "day"
        )
    )
    num_periods = min(PERIODS, graph.count // MIN_PERIOD_EDGES)
    probabilities = [period / num_periods for period in range(1, num_periods)]
    boundaries = (
        sorted(set(graph.rows.approxQuantile("day", probabilities, 0.01)))
        if probabilities
        else []
    )
    period_depths = []
    for lower, upper in pairwise([-math.inf, *boundaries, math.inf]):
        in_edges = graph.rows.filter((F.col("day") > lower) & (F.col("day") <= upper))
        heads = None
        if period_depths:
            candidates = skew_join(
                in_edges.filter(F.col("since") <= lower),
                union_all(period_depths),
                "node",
                "left",
            )
            heads = candidates.groupBy(F.col("target").alias("node")).agg(
                F.expr("zeroifnull(max(depth)) + 1 AS head")
            )
        period_depths.append(
            longest_chains(
                in_edges.filter(F.col("since") > lower), "node", "target", heads
            )
        )
    return union_all(period_depths).filter("depth > 0")


@keeps_only_result
def longest_chains(
    edges: DataFrame, start: str, end: str, heads: DataFrame | None = None
) -> DataFrame:
    """Return (``node``, ``depth``), where depth is the number of edges on the longest path ending at the node.

    Paths without a junction are first compressed into single weighted edges. The nodes reachable in
    k + 1 hops are then the successors of those reachable in k, so the frontier shrinks with every
    step. A cycle stops it from shrinking and raises ``ValueError``.

    ``heads`` (``node``, ``head``) gives the initial depth of nodes reached by paths from outside the graph.
    """
    edges = materialize(edges.select(start, end).toDF("node", "target"))
    endpoints = edges.selectExpr(
        "stack(2, target, node, node, NULL) AS (node, before)", "0 AS head"
    )
    nodes = materialize(
        union_all([endpoints] if heads is None else [endpoints, heads])
        .groupBy("node")
        .agg(
            F.min("before").alias("before"),
            F.count("before").alias("entering"),
            F.max("head").alias("head"),
        )
    )
    root_distances = _compress_chains(nodes)
    junctions = nodes.filter("entering <> 1 OR head > 0")
    junction_in_edges = skew_join(
        edges, junctions.selectExpr("node AS target"), "target", "left_semi"
    )
    compressed_edges = skew_join(junction_in_edges, root_distances, "node")
    graph = Snapshot(
        compressed_edges.selectExpr("root AS node", "target", "length + 1 AS length")
    )

    visited = [
        Snapshot(
            junctions.selectExpr("node", "head AS value", "true AS is_frontier"),
            frontier=F.count("*"),
        )
    ]
    while graph.count:
        visited.append(
            _advance_frontier(
                visited[-1].rows, graph.rows, F.col("value") + F.col("length"), F.max
            )
        )
        if visited[-1].aggregates["frontier"] == visited[-2].aggregates["frontier"]:
            raise _cycle_error()
        graph = graph.replaced_by(
            skew_join(
                graph.rows, visited[-1].rows.filter("is_frontier"), "node", "left_semi"
            )
        )
    depths = (
        _union_snapshots(visited)
        .groupBy(F.col("node").alias("root"))
        .agg(F.max("value").alias("value"))
    )
    return skew_join(root_distances, depths, "root").selectExpr(
        "node", "value + length AS depth"
    )


def _advance_frontier(
    visited: DataFrame, edges: DataFrame, message: Column, agg_fn: Callable[..., Column]
) -> Snapshot:
    """Advance the frontier by ``STEPS_PER_WRITE`` steps, aggregating each reached node's messages with ``agg_fn``.

    A node is in the new frontier if ``agg_fn`` (min or max) of the steps that reached it is the final step.
    """
    frontier = visited.filter("is_frontier")
    step_results = []
    for step in range(1, STEPS_PER_WRITE + 1):
        frontier_edges = skew_join(edges, frontier, "node")
        frontier = frontier_edges.groupBy(F.col("target").alias("node")).agg(
            agg_fn(message).alias("value")
        )
        step_results.append(
            frontier.withColumn("is_frontier", F.lit(step == STEPS_PER_WRITE))
        )
    nodes = (
        union_all(step_results)
        .groupBy("node")
        .agg(*(agg_fn(name).alias(name) for name in ("value", "is_frontier")))
    )
    return Snapshot(nodes, frontier=F.count_if("is_frontier"))


def _compress_chains(nodes: DataFrame) -> DataFrame:
    """Return each node's nearest upstream junction and its distance as (``node``, ``root``, ``length``).

    A junction has a positive ``head`` or an in-degree other than 1. Pointer jumping doubles the distance
    covered in each iteration, so a chain of n edges takes log n iterations.
    """
    pointers = nodes.withColumn(
        "is_open", F.expr("entering = 1 AND head = 0")
    ).selectExpr(
        "node", "IF(is_open, before, node) AS root", "int(is_open) AS length", "is_open"
    )
    state = Snapshot(pointers, open=F.count_if("is_open"))
    while unresolved_count := state.aggregates["open"]:
        ancestors = state.rows.toDF("root", "further_root", "further_length", "is_open")
        next_pointers = skew_join(
            state.rows.drop("is_open"), ancestors, "root"
        ).selectExpr(
            "node",
            "further_root AS root",
            "length + further_length AS length",
            "is_open",
        )
        state = state.replaced_by(next_pointers, open=F.count_if("is_open"))
        if state.aggregates["open"] == unresolved_count:
            raise _cycle_error()
    return state.rows


def _union_snapshots(tables: list[Snapshot]) -> DataFrame:
    return union_all(table.rows for table in tables)


def _cycle_error() -> ValueError:
    return ValueError("the edges hold a cycle, so there is no longest chain")
