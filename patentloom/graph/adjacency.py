"""Cached adjacency lists that are shuffled once and reused across iterations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.scratch import Snapshot
from patentloom.session import get_shuffle_partitions

# Number of iterations to run in one job before a write truncates the lineage.
STEPS_PER_WRITE = 5

# Minimum edges per partition to justify the task overhead.
MIN_PARTITION_EDGES = 25_000

# Salted keys are hash-partitioned, so use several salts per partition's worth of edges to balance the load.
SALTS_PER_SHARE = 8


class Adjacency:
    """Context manager that caches a directed graph as adjacency lists, partitioned and sorted by source node.

    Each step, ``follow(state).groupBy("node")``, leaves the state co-partitioned with the edges, so
    successive steps shuffle only the messages. Hubs, nodes with more edges than the average
    partition, are salted across partitions to reduce skew. The cache is backed by materialized
    tables, so losing an executor only requires a re-read.

    ``edges`` has columns (``node``, ``target``). ``nodes`` has (``node``, ``degree``) for all source and
    target nodes, and remains readable after the context exits.
    """

    def __init__(
        self,
        edges: DataFrame,
        start: str,
        end: str,
        min_partition_edges: int = MIN_PARTITION_EDGES,
    ):
        self.edges = Snapshot(edges.select(start, end).toDF("node", "target"))
        endpoints = self.edges.rows.selectExpr(
            "stack(2, node, 1L, target, 0L) AS (node, degree)"
        )
        self.nodes = Snapshot(
            endpoints.groupBy("node").agg(F.sum("degree").alias("degree")),
            highest_degree=F.zeroifnull(F.max("degree")),
            dead_ends=F.expr("count_if(degree = 0)"),
        )
        num_partitions = min(
            get_shuffle_partitions(edges.sparkSession),
            self.edges.count // min_partition_edges + 1,
        )
        self._salts = self._hub_salts(fair_share=self.edges.count / num_partitions)
        self._keys = ["node", "salt"] if self._salts else ["node"]

        self_loops = self.nodes.rows.selectExpr(
            "node", "NULL AS target", "true AS stays"
        )
        all_edges = self.edges.rows.selectExpr("*", "false AS stays").union(self_loops)
        if self._salts:
            all_edges = all_edges.withColumn(
                "salt", F.pmod(F.hash("target"), self._salt_count())
            )
        adjacency_lists = (
            all_edges.repartition(num_partitions, *self._keys)
            .groupBy(*self._keys)
            .agg(
                F.collect_list("target").alias("targets"),
                F.max("stays").alias("has_loop"),
            )
        )
        targets_with_self = F.expr(
            "IF(has_loop, concat(array(node), targets), targets)"
        )
        self._routes = (
            adjacency_lists.withColumn("targets", targets_with_self)
            .sortWithinPartitions(*self._keys)
            .persist()
        )
        self._routes.count()

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *error: object) -> None:
        self._routes.unpersist()
        self.edges.discard()

    def follow(self, state: DataFrame) -> DataFrame:
        """Send each row of ``state`` (one per ``node``) as a message to the node's out-neighbours and to itself.

        In the result, ``node`` is the receiver and ``stays`` flags the node's message to itself.
        """
        if self._salts:
            state = state.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), self._salt_count() - 1))
            )
        joined = self._routes.join(state.hint("merge"), self._keys)
        payload_cols = [name for name in state.columns if name not in self._keys]
        messages = joined.select(
            *payload_cols, "has_loop", F.posexplode("targets").alias("_index", "node")
        )
        return messages.select(
            "node", F.expr("has_loop AND _index = 0 AS stays"), *payload_cols
        )

    def _hub_salts(self, fair_share: float) -> dict[object, int]:
        if self.nodes.aggregates["highest_degree"] <= fair_share:
            return {}
        # Safe to collect: each hub exceeds the average partition size, so there are fewer hubs than partitions.
        hubs = self.nodes.rows.filter(F.col("degree") > fair_share).collect()
        return {
            hub.node: math.ceil(SALTS_PER_SHARE * hub.degree / fair_share)
            for hub in hubs
        }

    def _salt_count(self) -> Column:
        salt_counts = F.create_map(
            *(F.lit(value) for entry in self._salts.items() for value in entry)
        )
        return F.coalesce(F.try_element_at(salt_counts, F.col("node")), F.lit(1))
