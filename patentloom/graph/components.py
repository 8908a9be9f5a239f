"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each iteration
shrinks the graph by a constant factor in expectation, so the number of iterations is logarithmic in the
number of nodes, regardless of graph diameter.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.scratch import Snapshot, keeps_only_result, materialize


def build_star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) from each member to its group's smallest, connecting n members with n - 1 edges."""
    hubs = (
        members.groupBy(group_col)
        .agg(F.min(node_col).alias("b"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        skew_join(members, hubs, group_col)
        .select(F.col(node_col).alias("a"), "b")
        .filter("a <> b")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (``node``, ``group_id``, ``group_size``) for ``nodes``, a single column of distinct ids.

    ``edges`` has columns ``a`` and ``b``, both referencing ``nodes``. Each component is identified by
    its smallest node id, and an isolated node forms its own component.
    """
    initial_labels = nodes.toDF("node").selectExpr("node", "node AS label")
    return assign_group_ids(
        materialize(relabel(initial_labels, "label", component_labels(edges)))
    )


@keeps_only_result
def component_labels(edges: DataFrame) -> DataFrame:
    """Map each endpoint (``old``) of the edges (``a``, ``b``) to its component's representative (``new``)."""
    graph = Snapshot(edges.select("a", "b"))
    contractions = []
    while graph.count:
        contraction_map = _build_contraction_map(graph.rows, seed=len(contractions))
        contractions.append(contraction_map)
        contracted_edges = relabel(
            relabel(graph.rows, "a", contraction_map), "b", contraction_map
        ).filter("a <> b")
        graph = graph.replaced_by(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    if not contractions:
        return graph.rows.toDF("old", "new")
    # Compose the mappings in reverse, smallest first, so the join sizes also form a geometric series.
    return reduce(
        lambda acc, mapping: relabel(mapping, "new", acc), reversed(contractions)
    )


def relabel(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``col_name`` using the (``old``, ``new``) mapping, leaving unmatched values unchanged."""
    lookup = mapping.select(F.col("old").alias(col_name), F.col("new").alias("_new"))
    return (
        skew_join(df, lookup, col_name, "left")
        .withColumn(col_name, F.coalesce("_new", col_name))
        .drop("_new")
    )


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Convert (``node``, ``label``) to (``node``, ``group_id``, ``group_size``), using each group's smallest id."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(labels, groups, "label").drop("label")


def _build_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of its minimum neighbour's closed neighbourhood, ordered by seeded hash.

    The second hop contracts a star of any size in one iteration, whereas a single hop would only halve it.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (old, new)")
    min_neighbours = symmetric_edges.groupBy("old").agg(
        F.expr(f"min_by(new, xxhash64(new, {seed})) AS new")
    )
    min_including_self = min_neighbours.withColumn(
        "new", F.expr(f"IF(xxhash64(old, {seed}) < xxhash64(new, {seed}), old, new)")
    )
    return materialize(relabel(min_neighbours, "new", min_including_self))
