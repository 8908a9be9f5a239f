"""Approximate nearest neighbours by cosine similarity, for sparse vectors over a moderately sized vocabulary.

This is a multi-pass sorted-neighbourhood search (Hernández and Stolfo, 1995). A vector is indexed
by each of its features, the entries are sorted so that vectors with the same top
features are adjacent, and each entry is compared with those in a fixed-size sliding window. The
cost is linear in the number of vectors and stays balanced across tasks even when a feature is skewed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patentloom.functions.text import digest
from patentloom.operators.joins import skew_join
from patentloom.operators.ranking import top_k_per_group
from patentloom.operators.running import OrderedRows
from patentloom.scratch import Snapshot, materialize
from patentloom.session import get_shuffle_partitions

# The sorted entries are searched in ranges of this many windows.
WINDOWS_PER_RANGE = 8


def build_unit_vectors(
    counts: DataFrame, key: str, feature: str, count: str
) -> DataFrame:
    """L2-normalize positive counts into one ``vector`` per ``key``: (weight, feature) entries by descending weight."""
    entry = F.struct(F.col(count).alias("count"), F.col(feature).alias("feature"))
    vectors = counts.groupBy(key).agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("entries"),
        F.sqrt(F.sum(F.pow(count, 2))).alias("norm"),
    )
    normalize_expr = "transform(entries, entry -> (entry.count / norm AS weight, entry.feature AS feature))"
    return vectors.select(key, F.expr(normalize_expr).alias("vector"))


def find_nearest_neighbours(
    vectors: DataFrame, key: str, k: int, window: int = 1024
) -> DataFrame:
    """Return up to ``k`` rows (``position``, ``neighbour``, ``similarity``) per key from ``build_unit_vectors``.

    Similarities are exact and positive; only the choice of neighbours is approximate. Recall grows
    with ``window``: entries less than ``window`` positions apart are always compared. Identical vectors
    are deduplicated by hash (``shape``) and searched once, so duplicates add no search cost.
    """
    hashed = materialize(vectors.withColumn("shape", digest(F.to_json("vector"))))
    # Keeping k + 1 keys per distinct vector is enough for any top-k list, even after excluding the self-match.
    representatives = Snapshot(
        top_k_per_group(
            hashed.withColumn("tied", F.lit(0)), "shape", "tied", key, k + 1
        )
    )
    distinct_vectors = representatives.rows.filter("position = 1").select(
        "shape", "vector"
    )

    entries = OrderedRows.of(
        _index_by_feature(distinct_vectors).drop("vector"),
        "feature",
        "companions",
        "weight",
        "shape",
    )
    positions = entries.sum_before("place", F.lit(1)).rows.select("shape", "place")
    # Consecutive ranges overlap by one window, so no pair is missed at a range boundary.
    range_size = WINDOWS_PER_RANGE * window
    range_ids = F.expr(
        f"sequence(greatest(place - {window}, 0) DIV {range_size}, place DIV {range_size})"
    )
    matches = (
        skew_join(positions, distinct_vectors, "shape")
        .withColumn("range", F.explode(range_ids))
        .repartition(get_shuffle_partitions(vectors.sparkSession), "range")
        .groupBy("range")
        .applyInArrow(
            _make_window_search(k, window),
            "shape binary, other binary, similarity double",
        )
    )
    self_matches = distinct_vectors.selectExpr(
        "shape", "shape AS other", "1D AS similarity"
    )
    pairs = (
        matches.unionByName(self_matches)
        .groupBy("shape", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    neighbour_keys = representatives.rows.select(
        F.col("shape").alias("other"), F.col(key).alias("neighbour")
    )
    candidates = skew_join(pairs, neighbour_keys, "other")
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("similarity", "neighbour")), asc=False
    )
    top_candidates = candidates.groupBy("shape").agg(
        F.slice(sorted_candidates, 1, k + 1).alias("shortlist")
    )

    neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate["neighbour"] != F.col(key)),
        1,
        k,
    )
    exploded = skew_join(hashed, top_candidates, "shape").select(
        key, F.posexplode(neighbours).alias("index", "offer")
    )
    return exploded.select(
        key, F.expr("index + 1L AS position"), "offer.neighbour", "offer.similarity"
    )


def _index_by_feature(vectors: DataFrame) -> DataFrame:
    """Build inverted index entries with the sort key (``feature``, ``companions``, ``weight``).

    Each entry is emitted twice. Sorting by ``companions`` (the other features by descending weight) groups
    vectors with the same features. Sorting by weight alone (null ``companions``) groups vectors dominated
    by the feature, which are the nearest neighbours of a vector whose other features are unique to it.
    """
    entries = vectors.select("*", F.inline("vector"))
    other_features = F.array_remove("vector.feature", F.col("feature"))
    return entries.withColumn(
        "companions", F.explode(F.array(other_features, F.lit(None)))
    )


def _make_window_search(k: int, window: int) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` search function as a closure, so executors don't need this package installed."""

    def find_top_matches(block: pa.Table) -> pa.RecordBatch:
        _, unique_idx = np.unique(
            block["shape"].combine_chunks().dictionary_encode().indices,
            return_index=True,
        )
        hashes, vectors = (
            column.combine_chunks() for column in block.take(unique_idx).columns
        )
        weights, features = vectors.flatten().flatten()
        encoded_features = features.dictionary_encode()
        dense = np.zeros((len(hashes), len(encoded_features.dictionary)))
        dense[
            vectors.value_parent_indices().to_numpy(),
            encoded_features.indices.to_numpy(),
        ] = weights.to_numpy()
        similarity_matrix = dense @ dense.T
        np.fill_diagonal(similarity_matrix, 0)
        num_matches = min(k, len(hashes))
        row_idx = np.repeat(np.arange(len(hashes)), num_matches)
        match_idx = np.argpartition(similarity_matrix, -num_matches, axis=1)[
            :, -num_matches:
        ].ravel()
        similarity = np.minimum(similarity_matrix[row_idx, match_idx], 1.0)
        matches = {
            "shape": hashes.take(row_idx),
            "other": hashes.take(match_idx),
            "similarity": similarity,
        }
        return pa.record_batch(matches).filter(similarity > 0)

    def search_range(entries: pa.Table) -> pa.Table:
        # Blocks span two windows and overlap by one, so entries less than a window apart are always compared.
        ordered = entries.sort_by("place").select(["shape", "vector"])
        offsets = range(0, max(len(ordered) - window, 1), window)
        return pa.Table.from_batches(
            [find_top_matches(ordered.slice(offset, 2 * window)) for offset in offsets]
        )

    return search_range
