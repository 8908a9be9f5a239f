"""Tests for approximate nearest-neighbour search, checked against brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from patentloom.llm import queries
from patentloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from patentloom.llm.vector_search import (
    IndexSettings,
    nearest_neighbours,
    split_long_lists,
)
from tests.llm.support import read_input_rows, table
from tests.support import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(rows, vectors, query_ids):
    """Assert that ranks, ordering and scores are correct, then return recall@10."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            [distances[row.vec_id] for row in neighbours], rel=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(neighbours_by_query))


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = sorted(read_input_rows(folder, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, folder).collect(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


@pytest.mark.parametrize("spread", [0, 5], ids=["uniform", "clustered"])
def test_recall_with_small_sample_sharded_lists_and_heavily_duplicated_vector(
    spark, spread
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(6000, 24))
        + spread * rng.normal(size=(30, 24))[rng.integers(30, size=6000)]
    )
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    settings = IndexSettings(sample_size=1000, shard_size=64)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), settings=settings
    )
    assert (
        validate_and_compute_recall(
            neighbours_df.collect(), vectors, range(0, 6000, 20)
        )
        >= 0.95
    )


@pytest.mark.parametrize("spread", [0, 5], ids=["uniform", "clustered"])
def test_recall_with_three_levels_of_inverted_lists(spark, spread):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(6000, 16))
        + spread * rng.normal(size=(30, 16))[rng.integers(30, size=6000)]
    )
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    settings = IndexSettings(
        sample_size=128, list_size=16, split_size=100, shard_size=256
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), settings=settings
    )
    assert (
        validate_and_compute_recall(
            neighbours_df.collect(), vectors, range(0, 6000, 20)
        )
        >= 0.9
    )


def test_splitting_assigns_each_vector_once_skips_short_lists_and_reduces_comparisons(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vectors = np.random.default_rng(3).normal(size=(4000, 4)).tolist()
    long_list = [(0, False, vec_id, vector) for vec_id, vector in enumerate(vectors)]
    long_list_queries = [(0, True, vec_id, vectors[vec_id]) for vec_id in range(100)]
    short_list = [(1, False, 4000, vectors[0]), (1, True, 4001, vectors[1])]
    entries_df = table(
        spark,
        long_list + long_list_queries + short_list,
        "list long, is_query boolean, id long, vector array<double>",
    )
    settings = IndexSettings(
        sample_size=256, list_size=16, split_size=100, shard_size=512
    )
    rows = split_long_lists(entries_df, 10, settings).collect()

    assert sorted(row.id for row in rows if not row.is_query) == list(range(4001))
    assert {row.id for row in rows if row.is_query} == {*range(100), 4001}
    assert sorted(tuple(row) for row in rows if row.list == 1) == short_list
    list_sizes = Counter(row.list for row in rows if not row.is_query)
    assert max(list_sizes.values()) <= settings.split_size
    assert (
        sum(list_sizes[row.list] for row in rows if row.is_query)
        < len(long_list) * len(long_list_queries) / 5
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (2, [1.0, 0.0]),
        (4, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, (None, [1.0, 0.1]), *enumerate(invalid_vectors, 5)],
        VECTORS_SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4")
    )
    assert_same_rows(
        collect_rows(neighbours_df), [(1, 1, 2, 0.0), (1, 2, 3, 2.0), (1, 3, 4, 2.0)]
    )


@pytest.mark.parametrize(("count", "queried"), [(0, 0), (1, 1), (3, 0)])
def test_returns_no_rows_without_candidates_or_queries(spark, count, queried):
    rows = [(vec_id, [vec_id + 1.0]) for vec_id in range(count)]
    neighbours_df = nearest_neighbours(
        table(spark, rows, VECTORS_SCHEMA), table(spark, rows[:queried], VECTORS_SCHEMA)
    )
    assert neighbours_df.collect() == []
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    rng = np.random.default_rng(1)
    sample = np.concatenate(
        [rng.normal(0, 0.01, (4000, 8)), rng.normal(9, 1, (4000, 8))]
    )
    graph = CentroidGraph.over(fit_balanced_centroids(sample, 400))
    nearest_centroids = squared_distances(sample, graph.centroids).argmin(axis=1)
    assert np.bincount(nearest_centroids).max() < 3 * 20
    assert (graph.nearest(sample, 8)[0][:, 0] == nearest_centroids).mean() > 0.99
