"""Approximate nearest neighbour search over balanced posting lists (Chen et al., "SPANN", 2021).

Centroids of balanced clusters are fitted on a sample and linked into a graph that is sent to every task.
Each vector is assigned to the list of its nearest centroid, and boundary vectors are replicated to a few more.
A query probes only the lists whose centroids are within a given distance ratio of its nearest. That ratio and
the beam width of the graph search are calibrated on the sample, against brute force, to reach a target recall.

The sample size limits the number of centroids, so an oversized list is split the same way, using its own
centroids and graph fitted in a task. A list that is still too large for one task is sharded, and every shard
is searched. A list's queries are also sharded when there are too many.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from patentloom.llm.batches import iter_grouped_batches, sizes_to_offsets
from patentloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from patentloom.llm.rows import hash_uniform
from patentloom.operators.joins import skew_join
from patentloom.scratch import Snapshot, keeps_only_result, materialize
from patentloom.session import get_shuffle_partitions

INDEXING_BEAM_WIDTH = 16
MIN_BEAM_WIDTH = 4
MIN_SAMPLES_PER_LIST = 16
CALIBRATION_QUERIES = 256
QUERIES_PER_MATMUL = 64
MATCHES_PER_MERGE = 1 << 20

# Maps a matrix to each row's nearest posting lists and a mask of the selected ones.
_ListSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class IndexSettings:
    """Vector index configuration.

    Centroids are fitted on the driver, on at most ``sample_size`` vectors. There is one list per ``list_size``
    vectors, limited by the sample size. A vector is assigned to at most ``replicas`` centroids, those within
    ``boundary_ratio`` times the distance to its nearest. A task compares about ``shard_size`` vectors and queries.

    Lists with over ``split_size`` vectors are split recursively, up to a depth of ``levels``. Each level targets
    ``recall``, so recall losses accumulate. Only the first level replicates, so no vector is stored more than
    ``replicas`` times.
    """

    sample_size: int = 32_768
    list_size: int = 64
    replicas: int = 4
    boundary_ratio: float = 1.1
    recall: float = 0.98
    shard_size: int = 8192
    split_size: int = 1 << 18
    levels: int = 3


@dataclass(frozen=True)
class _Router:
    """Routes vectors and queries to posting lists."""

    graph: CentroidGraph
    settings: IndexSettings
    beam: int = 8
    ratio: float = 1.2

    def filing(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest lists and a mask of those it is assigned to."""
        replicas = self.settings.replicas
        lists, distances = (
            array[:, :replicas]
            for array in self.graph.nearest(vectors, max(INDEXING_BEAM_WIDTH, replicas))
        )
        return lists, distances <= self.settings.boundary_ratio * distances[:, :1]

    def probing(
        self, queries: np.ndarray, list_sizes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest lists and a mask of those to probe, enough to cover ``k`` other vectors."""
        lists, distances = self.graph.nearest(queries, self.beam)
        preceding_counts = np.cumsum(list_sizes[lists], axis=1) - list_sizes[lists]
        return lists, (distances <= self.ratio * distances[:, :1]) | (
            preceding_counts <= k
        )


@keeps_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (``query_id``, ``rank``, ``vec_id``, ``score``) for up to ``k`` approximate nearest neighbours per query.

    ``score`` is the exact Euclidean distance in double precision. Ties go to the smaller id, and a query never
    matches its own id. Rows are dropped if their id is null, or if their vector is null, is zero, has a null or
    non-finite component, or differs from the most common dimension. Rows are deduplicated, and an id with several
    vectors is scored by the nearest one. The result is empty if there are no vectors or no queries.
    """
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    modal_dim = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if modal_dim is None:
        return vectors.selectExpr(
            "id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score"
        )
    vectors, queries = (
        df.filter(F.size("vector") == modal_dim.length).distinct()
        for df in (vectors, queries)
    )

    # Among identical vectors, only the k + 1 with the smallest ids can appear in any result.
    row_num = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed = Snapshot(
        vectors.withColumn("place", row_num)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )
    router = _fit_router(
        _sample_vectors(indexed, settings.sample_size), indexed.count, k, settings
    )
    postings = indexed.replaced_by(_assign_lists(indexed.rows, router.filing)).rows

    list_sizes = np.zeros(len(router.graph.centroids), np.int64)
    for list_id, size in postings.groupBy(F.get("lists", 0)).count().collect():
        list_sizes[list_id] = size
    probes = materialize(
        _assign_lists(queries, lambda block: router.probing(block, list_sizes, k))
    )

    combined = postings.withColumn("is_query", F.lit(False)).union(
        probes.withColumn("is_query", F.lit(True))
    )
    entries = combined.select(
        F.explode(F.col("lists").cast("array<long>")).alias("list"),
        "is_query",
        "id",
        "vector",
    )
    candidates = _scan_lists(
        _build_tiles(split_long_lists(entries, k, settings), settings.shard_size), k
    )
    nearest = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return nearest.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def split_long_lists(entries: DataFrame, k: int, settings: IndexSettings) -> DataFrame:
    """Reassign the entries (``list``, ``is_query``, ``id``, ``vector``) of each oversized, probed list to sublists.

    Each vector goes to one sublist, and each query to the sublists likely to contain its ``k`` nearest neighbours.
    """
    entries = entries.select("list", "is_query", "id", "vector")
    for _ in range(settings.levels - 1):
        long_lists = Snapshot(
            _get_probed_list_sizes(entries).filter(
                F.col("vectors") > settings.split_size
            )
        )
        if not long_lists.count:
            break
        reassigned = _assign_sublists(
            skew_join(entries, long_lists.rows, "list"),
            k,
            replace(settings, replicas=1),
        )
        entries = materialize(
            reassigned.unionByName(
                skew_join(entries, long_lists.rows, "list", "left_anti")
            )
        )
    return entries


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return vectors.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _sample_vectors(vectors: Snapshot, size: int) -> np.ndarray:
    sample_key = hash_uniform("id", "vector")
    sampled = vectors.rows.filter(sample_key * vectors.count < 1.25 * size).orderBy(
        sample_key, "id"
    )
    return _to_matrix(sampled.limit(size).toArrow()["vector"].combine_chunks())


def _fit_router(
    sample: np.ndarray, num_vectors: int, k: int, settings: IndexSettings
) -> _Router:
    """Build the graph on a sample drawn from ``num_vectors`` vectors, and tune the search to the target recall."""
    num_lists = max(
        1, min(num_vectors // settings.list_size, len(sample) // MIN_SAMPLES_PER_LIST)
    )
    router = _Router(
        CentroidGraph.over(fit_balanced_centroids(sample, num_lists)), settings
    )
    if num_lists == 1:
        return router

    # Scale k to the sample: this many sampled neighbours span about the same radius as k in the full dataset.
    sample_k = math.ceil(k * len(sample) / num_vectors)
    queries = sample[:CALIBRATION_QUERIES]
    blocks = np.array_split(queries, -(-len(queries) // QUERIES_PER_MATMUL))
    ground_truth = np.concatenate(
        [
            squared_distances(block, sample).argsort(axis=1)[:, 1 : sample_k + 1].copy()
            for block in blocks
        ]
    )
    true_lists, is_assigned = (
        array.reshape(*ground_truth.shape, -1)
        for array in router.filing(sample[ground_truth.ravel()])
    )

    def meets_recall(candidate: _Router) -> bool:
        is_probed = np.zeros((len(queries), num_lists), bool)
        np.put_along_axis(
            is_probed,
            *candidate.probing(
                queries, np.full(num_lists, len(sample) // num_lists), sample_k
            ),
            axis=1,
        )
        return (
            is_probed[np.arange(len(queries))[:, None, None], true_lists] & is_assigned
        ).any(axis=2).mean() >= settings.recall

    while router.beam < 16 * num_lists and not meets_recall(router):
        router = replace(
            router, beam=router.beam * 5 // 4, ratio=1 + (router.ratio - 1) * 1.15
        )
    # A query close to a centroid needs a large ratio but not a wide beam, so shrink the beam while recall holds.
    router = replace(router, beam=min(router.beam, num_lists))
    while router.beam > MIN_BEAM_WIDTH and meets_recall(
        narrower := replace(router, beam=router.beam * 4 // 5)
    ):
        router = narrower
    return router


def _route_batches(
    batches: Iterable[pa.RecordBatch], select_lists: _ListSelector
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        lists, is_selected = select_lists(_to_matrix(batch["vector"]))
        offsets = sizes_to_offsets(is_selected.sum(axis=1)).astype(np.int32)
        yield batch.append_column(
            "lists", pa.ListArray.from_arrays(offsets, lists[is_selected])
        )


def _routed_schema(df: DataFrame) -> StructType:
    return StructType([*df.schema]).add("lists", ArrayType(IntegerType()))


def _assign_lists(df: DataFrame, select_lists: _ListSelector) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _route_batches(batches, select_lists), _routed_schema(df)
    )


def _get_probed_list_sizes(entries: DataFrame) -> DataFrame:
    """Return (``list``, ``vectors``, ``queries``): vector and query counts for the lists that have both."""
    sizes = entries.groupBy("list").agg(
        F.count_if(~F.col("is_query")).alias("vectors"),
        F.count_if("is_query").alias("queries"),
    )
    return sizes.filter("vectors > 0 AND queries > 0")


def _assign_sublists(entries: DataFrame, k: int, settings: IndexSettings) -> DataFrame:
    """Assign entries to sublists with a per-list router, fitted on a sample in one task and replicated to each shard."""

    def fit(sample_table: pa.Table) -> pa.Table:
        sample = _to_matrix(
            sample_table.sort_by("draw")["vector"][
                : settings.sample_size
            ].combine_chunks()
        )
        router = _fit_router(sample, sample_table["vectors"][0].as_py(), k, settings)
        min_sizes = np.bincount(
            router.filing(sample)[0][:, 0], minlength=len(router.graph.centroids)
        )
        pickled_router = pa.array([cloudpickle.dumps((router, min_sizes))])
        return sample_table.select(["list", "parts"])[:1].append_column(
            "router", pickled_router
        )

    def route_shard(shard: pa.Table, router_table: pa.Table) -> pa.Table:
        router, min_sizes = cloudpickle.loads(router_table["router"][0].as_py())
        vectors, queries = (
            shard.filter(pc.equal(shard["is_query"], is_query)).to_batches()
            for is_query in (False, True)
        )
        postings = _route_batches(vectors, router.filing)
        probes = _route_batches(
            queries, lambda block: router.probing(block, min_sizes, k)
        )
        return pa.Table.from_batches(
            [*postings, *probes],
            shard.schema.append(pa.field("lists", pa.list_(pa.int32()))),
        )

    entries = entries.withColumn(
        "parts", F.ceil((F.col("vectors") + F.col("queries")) / settings.shard_size)
    )
    hashed = entries.filter("NOT is_query").withColumn(
        "draw", hash_uniform("list", "id", "vector")
    )
    sampled = hashed.filter(
        F.col("draw") * F.col("vectors") < 1.25 * settings.sample_size + 50
    )
    routers = materialize(
        sampled.groupBy("list").applyInArrow(
            fit, "list long, parts long, router binary"
        )
    )

    shard_routers = routers.select(
        "list",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        "router",
    )
    shard_id = F.pmod(F.xxhash64("id", "vector"), F.col("parts")).alias("part")
    sharded = entries.select("list", shard_id, "is_query", "id", "vector")
    cogrouped = sharded.groupBy("list", "part").cogroup(
        shard_routers.groupBy("list", "part")
    )
    reassigned = cogrouped.applyInArrow(
        route_shard, _routed_schema(sharded)
    ).withColumn("sublist", F.explode("lists"))
    return reassigned.select(
        F.xxhash64("list", "sublist").alias("list"), "is_query", "id", "vector"
    )


def _build_tiles(entries: DataFrame, shard_size: int) -> DataFrame:
    """Return (``tile``, ``is_query``, ``id``, ``vector``), with one tile per list, vector shard and query shard."""
    is_query = F.col("is_query")

    def by_side(for_query: Column, for_vector: Column) -> Column:
        return F.when(is_query, for_query).otherwise(for_vector)

    shard_counts = materialize(_get_probed_list_sizes(entries)).select(
        "list",
        F.ceil(F.col("queries") / shard_size).alias("query_shards"),
        F.ceil(F.col("vectors") / shard_size).alias("vector_shards"),
    )
    shard_id = F.pmod(
        F.xxhash64("id", "vector"),
        by_side(F.col("query_shards"), F.col("vector_shards")),
    )
    other_shard_ids = F.sequence(
        F.lit(0), by_side(F.col("vector_shards"), F.col("query_shards")) - 1
    )
    joined = skew_join(entries, shard_counts, "list")
    tile = F.xxhash64(
        "list", by_side(shard_id, F.col("other")), by_side(F.col("other"), shard_id)
    )
    return joined.withColumn("other", F.explode(other_shard_ids)).select(
        tile.alias("tile"), "is_query", "id", "vector"
    )


def _scan_lists(tiles: DataFrame, k: int) -> DataFrame:
    """Return (``query_id``, ``vec_id``, ``score``): each query's exact top ``k`` within each partition's tiles."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in iter_grouped_batches(batches, "tile"):
            tile = pa.concat_batches(list(tile_batches))
            num_vectors = len(tile) - pc.sum(tile["is_query"]).as_py()
            ids = tile["id"].to_numpy(zero_copy_only=False)
            vectors = _to_matrix(tile["vector"])
            for start in range(num_vectors, len(tile), QUERIES_PER_MATMUL):
                block = slice(start, start + QUERIES_PER_MATMUL)
                query_idx, vector_idx, scores = _find_exact_nearest(
                    vectors[block],
                    vectors[:num_vectors],
                    ids[block, None] != ids[:num_vectors],
                    k,
                )
                yield pa.record_batch(
                    {
                        "query_id": tile["id"].take(start + query_idx),
                        "vec_id": tile["id"].take(vector_idx),
                        "score": scores,
                    }
                )

    def scan_and_merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for matches in scan(batches):
            buffer.append(matches)
            if (count := count + len(matches)) >= MATCHES_PER_MERGE:
                yield from _top_k_per_query(buffer, k)
                buffer, count = [], 0
        if count:
            yield from _top_k_per_query(buffer, k)

    id_type = dict(tiles.dtypes)["id"]
    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "is_query", "id")
    return partitioned.mapInArrow(
        scan_and_merge, f"query_id {id_type}, vec_id {id_type}, score double"
    )


def _top_k_per_query(matches: list[pa.RecordBatch], k: int) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(matches)
    distinct = table.group_by(table.column_names, use_threads=False).aggregate([])
    ordered = distinct.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    query_idx = (
        ordered["query_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return ordered.filter(_index_within_run(query_idx) < k).to_batches()


def _index_within_run(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _find_exact_nearest(
    queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select candidates by matrix multiplication, with a rounding tolerance, then rerank them by exact distance."""
    approx_dists = np.where(mask, squared_distances(queries, vectors), np.inf)
    kth = min(k, len(vectors)) - 1
    tolerance = 1e-12 * ((queries**2).sum(axis=1) + (vectors**2).sum(axis=1).max())
    query_idx, vector_idx = np.nonzero(
        mask
        & (
            approx_dists
            <= (np.partition(approx_dists, kth, axis=1)[:, kth] + tolerance)[:, None]
        )
    )
    scores = np.sqrt(((queries[query_idx] - vectors[vector_idx]) ** 2).sum(axis=1))
    order = np.lexsort((vector_idx, scores, query_idx))
    top_k = order[_index_within_run(query_idx) < k]
    return query_idx[top_k], vector_idx[top_k], scores[top_k]
