"""PageRank as a weighted sum of walks.

Power iteration needs a global aggregate at every step, the total score of dangling nodes, and thus
one job per step. However, each step is linear: it propagates scores along edges and adds a constant
to all nodes. If ``walk_j`` is the all-ones vector propagated j times, the scores after any number of
steps are a weighted sum of the walks. The walks need no global aggregate, so several are computed
per job; their weights are derived afterwards from each walk's dangling mass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.graph.adjacency import STEPS_PER_WRITE, Adjacency
from patentloom.operators.joins import skew_join, union_all
from patentloom.scratch import (
    Snapshot,
    keeps_only_result,
    materialize,
    materialize_with_surrogate_ids,
)


@keeps_only_result
def pagerank(
    edges: DataFrame, start: str, end: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (``node``, ``score``) for all endpoints of the distinct ``edges`` after exactly ``iterations`` steps.

    Scores start uniform and always sum to 1: the mass of dangling nodes is redistributed over all nodes.
    """
    edges = materialize(edges.select(start, end).toDF("start", "end"))
    node_ids = materialize_with_surrogate_ids(
        edges.selectExpr("explode(array(start, end)) AS id").distinct(), "node"
    )
    for side in ("end", "start"):
        edges = skew_join(edges, node_ids.toDF(side, f"{side}_node"), side).drop(side)
    with Adjacency(edges, "start_node", "end_node") as graph:
        walks = graph.nodes.rows.withColumn("walk_0", F.lit(1.0))
        walk_batches, dangling_masses = {range(1): walks}, [
            graph.nodes.aggregates["dead_ends"]
        ]
        for batch_start in range(1, iterations + 1, STEPS_PER_WRITE):
            lengths = range(batch_start, iterations + 1)[:STEPS_PER_WRITE]
            snapshot = _extend_walks(graph, walks, lengths)
            walks = walk_batches[lengths] = snapshot.rows
            dangling_masses += [
                snapshot.aggregates[f"walk_{length}"] for length in lengths
            ]

    weights = _compute_walk_weights(dangling_masses, max(graph.nodes.count, 1), damping)
    partial_scores = union_all(
        batch.select(
            "node",
            sum(F.col(f"walk_{length}") * weights[length] for length in lengths).alias(
                "score"
            ),
        )
        for lengths, batch in walk_batches.items()
    )
    scores = partial_scores.groupBy("node").agg(F.sum("score").alias("score"))
    return scores.join(node_ids, "node").selectExpr("id AS node", "score")


def _extend_walks(graph: Adjacency, walks: DataFrame, lengths: range) -> Snapshot:
    """Extend the previous walk to each of the given ``lengths`` and compute each walk's dangling mass.

    If no walk of some length ends at a node, no longer one does, so it sends nothing and is pruned at the next write.
    """
    state_cols = ["degree"]
    walks = walks.filter(f"walk_{lengths[0] - 1} > 0")
    for length in lengths:
        next_walk_expr = (
            f"sum(IF(stays, 0, walk_{length - 1} / degree)) AS walk_{length}"
        )
        state_exprs = (f"max(IF(stays, {name}, NULL)) AS {name}" for name in state_cols)
        messages = graph.follow(walks).filter(f"stays OR walk_{length - 1} > 0")
        walks = messages.groupBy("node").agg(
            *map(F.expr, state_exprs), F.expr(next_walk_expr)
        )
        state_cols.append(f"walk_{length}")
    return Snapshot(
        walks,
        **{
            name: F.expr(f"zeroifnull(sum(IF(degree = 0, {name}, 0)))")
            for name in state_cols[1:]
        },
    )


def _compute_walk_weights(
    dangling_masses: list[float], num_nodes: int, damping: float
) -> list[float]:
    """Run power iteration on the weights: each step extends every walk by one hop and starts a new walk."""
    weights = [1 / num_nodes]
    for _ in dangling_masses[1:]:
        dangling_score = sum(
            weight * mass for weight, mass in zip(weights, dangling_masses)
        )
        weights = [
            (1 - damping + damping * dangling_score) / num_nodes,
            *(damping * weight for weight in weights),
        ]
    return weights
