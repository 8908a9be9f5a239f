"""Near-duplicate clustering: an exact Jaccard self-join on word shingles, with multiple prefix filters.

Under any global ordering of shingles, two similar sets share a shingle in their short prefixes. Different
orderings produce different false positives, so a candidate pair must pass under all of them (Rong et al.,
"Efficient and scalable processing of string similarity join", 2013).

1. Deduplicate identical sets.
2. Filter in hash order first, as it needs no statistics: a set whose prefix is nearly all unique has no match.
3. Bucket the remaining sets by their prefix shingles in rarest-first order, based on exact counts.
   Buckets with the same smallest member form a candidate group, to which each set is sent only once.
4. Split candidate groups into tiles. Within a tile, verify pairs whose prefixes overlap under the rarest-first
   ordering and additional random ones, and emit only edges that merge separate components.
5. Pair up the tiles of each group to compare the sets that are still outside its largest component.

A cluster of near duplicates therefore takes linear time, and no edge needed for connectivity is lost. Only
unconnected sets whose similarity is just below the threshold need an all-pairs comparison, tile by tile.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentloom.graph.components import component_labels, relabel
from patentloom.llm.batches import (
    iter_bounded_batches,
    iter_grouped_batches,
    list_array,
    releasing_memory,
)
from patentloom.llm.rows import row_key, select_rows_by_key, sanitize_text
from patentloom.llm.shingles import (
    merge_similar_sets,
    ceil_fraction,
    compute_shingle_sets,
)
from patentloom.operators.joins import skew_join
from patentloom.scratch import (
    Snapshot,
    keeps_only_result,
    materialize,
    releasing_shuffles,
)
from patentloom.session import get_shuffle_partitions

BATCH_BYTES = 2 << 20

# Target number of shingles per tile. Each set counts as at least 1 / SETS_PER_TILE of a tile.
TILE_SHINGLES = 1 << 19
SETS_PER_TILE = 512

# Extend the hash-order prefix by this fraction of the minimum overlap; the required prefix overlap grows to match.
PREFIX_EXTENSION = Fraction(1, 12)


@keeps_only_result
def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return (``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``row_key``) for every row.

    Two rows match when the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``;
    shingles are compared by 64-bit hashes. ``component_id`` is the smallest id in the connected component, and
    ``kept`` flags its row. Null, empty or blank text has no shingles and matches nothing. ``component_id`` is
    null only if the component has no non-null id. Rows that share an id are each evaluated on their own text,
    and identical rows are all returned. Empty input gives empty output. ``tile_shingles`` bounds memory per
    task and does not affect the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(row_key(id_column, text_column), sanitize_text(text_column))
    priority = F.struct(F.col("row_key.id").isNull().alias("unnamed"), "row_key")

    with releasing_shuffles(docs.sparkSession):
        signatures = materialize(
            _compute_signatures(texts, width, min_jaccard).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        distinct_sets = materialize(
            signatures.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("node").alias("node"), F.min(priority).alias("claim"))
        )
        # Both sides of each join grow with the corpus, so the hints pin the same plan at every scale.
        # Building the hash table on the ids avoids sorting the wide side (prefixes or texts).
        candidates = _filter_by_hash_prefix(
            signatures.join(distinct_sets.hint("shuffle_hash"), "node", "left_semi"),
            min_jaccard,
        )
        sets = _get_shared_shingles(texts, candidates, width, min_jaccard)
        labelled = distinct_sets.withColumn("label", F.col("node"))
        for label_mapping in _iter_label_mappings(sets, min_jaccard, tile_shingles):
            labelled = relabel(labelled, "label", label_mapping)

    winners = labelled.groupBy("label").agg(F.min("claim").alias("winner"))
    winner = F.coalesce("winner", priority)["row_key"]
    return skew_join(
        signatures,
        skew_join(labelled, winners, "label").select("digest", "winner"),
        "digest",
        "left",
    ).select(
        F.col("row_key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        winner["id"].alias("component_id"),
        (winner == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per component found by ``find_near_duplicates``, with all columns unchanged."""
    decisions = find_near_duplicates(docs, width, threshold, id_column, text_column)
    return select_rows_by_key(
        docs,
        row_key(id_column, text_column),
        decisions.filter("kept").select("row_key").distinct(),
    )


def _compute_signatures(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return (``row_key``, ``size``, ``digest``, ``prefix``) per text, using the extended hash-order prefix."""

    @releasing_memory
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, BATCH_BYTES):
            sets = compute_shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in sets])
            min_overlaps = ceil_fraction(sizes, threshold)
            prefix_lengths = (
                sizes - min_overlaps + ceil_fraction(min_overlaps, PREFIX_EXTENSION)
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "size": sizes,
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "prefix": list_array(
                        [
                            shingles[:length]
                            for shingles, length in zip(sets, prefix_lengths)
                        ]
                    ),
                }
            )

    signature_fields = StructType.fromDDL(
        "size long, digest binary, prefix array<long>"
    )
    return texts.mapInArrow(
        compute_batch_signatures,
        StructType([texts.schema["row_key"], *signature_fields]),
    )


def _filter_by_hash_prefix(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``row_key``, ``node``) for sets that share enough of their extended prefix to be match candidates."""
    postings = signatures.select("node", F.explode("prefix").alias("shingle"))
    unshared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("node").alias("node"))
        .filter("sets = 1")
    )
    # The smallest possible match has the shortest extension, and a pair overlaps by at least its shorter extension.
    min_overlap = ceil_fraction(
        ceil_fraction(ceil_fraction(F.col("size"), threshold), threshold),
        PREFIX_EXTENSION,
    )
    unshared_limits = signatures.select(
        "row_key", "node", (F.size("prefix") - min_overlap).alias("allowed")
    )
    with_counts = unshared_limits.join(unshared.groupBy("node").count(), "node", "left")
    return materialize(
        with_counts.filter(F.zeroifnull("count") <= F.col("allowed")).select(
            "row_key", "node"
        )
    )


@keeps_only_result
def _get_shared_shingles(
    texts: DataFrame, suspects: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return (``node``, ``size``, ``shared``) for candidates that share enough shingles with others to match."""

    @releasing_memory
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, BATCH_BYTES):
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": list_array(compute_shingle_sets(batch["text"], width)),
                }
            )

    candidate_texts = (
        texts.join(suspects.hint("shuffle_hash"), "row_key")
        .dropDuplicates(["row_key"])
        .select("node", "text")
    )
    full_sets = materialize(
        candidate_texts.mapInArrow(shingle_batches, "node long, shingles array<long>")
    )
    postings = full_sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    ranked = (
        skew_join(postings, frequencies.hint("merge"), "shingle")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
    )
    with_sizes = full_sets.select(
        "node", F.size("shingles").cast("long").alias("size")
    ).join(ranked, "node")
    return with_sizes.filter(
        F.size("shared") >= ceil_fraction(F.col("size"), threshold)
    )


def _iter_label_mappings(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> Iterator[DataFrame]:
    """Yield (``old``, ``new``) mappings that, applied in order, give all nodes in a component the same label."""

    def count_tiles(load: Column) -> Column:
        return F.ceil(load / tile_shingles)

    load = F.greatest(F.size("shared"), F.lit(tile_shingles // SETS_PER_TILE))
    members = _build_candidate_groups(
        sets.withColumn("load", F.least(load, F.lit(tile_shingles))), threshold
    )
    tile_counts = members.groupBy("pivot").agg(
        count_tiles(F.sum("load")).alias("tiles")
    )
    tiled = Snapshot(
        skew_join(members, tile_counts, "pivot"), cut_up=F.count_if(F.col("tiles") > 1)
    )

    # Two independent tile assignments overlap, which connects the duplicates in a large group across its tiles.
    replicated = tiled.rows.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("tiles", F.lit(2))))
    )
    tile = F.pmod(F.xxhash64("node", "pivot", "deal"), F.col("tiles"))
    tasks = replicated.select(
        F.xxhash64("pivot", "deal", tile).alias("task"),
        "node",
        F.col("node").alias("label"),
    )
    label_mapping = component_labels(_find_verified_edges(tasks, sets, threshold))
    yield label_mapping
    if not tiled.aggregates["cut_up"]:
        return

    multi_tile_members = materialize(
        relabel(
            tiled.rows.filter("tiles > 1").withColumn("label", F.col("node")),
            "label",
            label_mapping,
        )
    )
    component_loads = multi_tile_members.groupBy("pivot", "label").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy("pivot").agg(
        F.max(F.struct("load", "label"))["label"].alias("core"),
        count_tiles(F.max("load")).alias("core_tiles"),
        count_tiles(F.sum("load") - F.max("load")).alias("rest_tiles"),
    )
    tasks = _build_tile_pairs(
        skew_join(multi_tile_members, layouts.filter("rest_tiles > 0"), "pivot")
    )
    yield component_labels(_find_verified_edges(tasks, sets, threshold))


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (``pivot``, ``node``, ``load``) rows such that every similar pair shares a pivot."""
    prefix = F.slice(
        "shared",
        1,
        (F.size("shared") - ceil_fraction(F.col("size"), threshold) + 1).cast("int"),
    )
    # The smaller set of a pair needs a larger overlap, so it has the common shingle in an even shorter prefix.
    short_prefix_length = (
        F.size("shared")
        - ceil_fraction(F.col("size"), 2 * threshold / (1 + threshold))
        + 1
    )
    prefixes = sets.select(
        "node",
        "load",
        short_prefix_length.alias("short_prefix"),
        prefix.alias("prefix"),
    )
    postings = prefixes.select(
        "node", "load", "short_prefix", F.posexplode("prefix").alias("place", "shingle")
    )
    buckets = postings.groupBy("shingle").agg(
        F.min("node").alias("pivot"),
        F.expr("count(*) > 1 AND any(place < short_prefix) AS may_link"),
    )
    bucketed = skew_join(postings, buckets.filter("may_link").hint("merge"), "shingle")
    return bucketed.select("pivot", "node", "load").distinct()


def _build_tile_pairs(members: DataFrame) -> DataFrame:
    """Build a task for each pair of tiles in a group, skipping pairs within its largest component (``core``)."""
    in_core = F.col("label") == F.col("core")
    node_hash = F.xxhash64("node")
    rest_tiles = F.col("rest_tiles")
    core_tiles = F.col("core_tiles")
    tile = F.when(in_core, rest_tiles + F.pmod(node_hash, core_tiles)).otherwise(
        F.pmod(node_hash, rest_tiles)
    )
    last_partner = rest_tiles + F.when(in_core, 0).otherwise(core_tiles) - 1
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), last_partner))
    )
    task_id = F.xxhash64("pivot", F.least(tile, "partner"), F.greatest(tile, "partner"))
    return paired.select(task_id.alias("task"), "node", "label")


def _find_verified_edges(
    tasks: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return verified edges (``a``, ``b``) between labels. Each task emits fewer edges than it has sets."""

    @releasing_memory
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, task_batches in iter_grouped_batches(batches, "task"):
            tile = pa.concat_batches(list(task_batches))
            tokens = tile["shared"].flatten().to_numpy()
            lengths = pc.list_value_length(tile["shared"]).to_numpy()
            old_labels = tile["label"].to_numpy()
            new_labels = merge_similar_sets(
                tokens, lengths, tile["size"].to_numpy(), old_labels, threshold
            )
            labels, first_indices = np.unique(old_labels, return_index=True)
            if (changed := labels != new_labels[first_indices]).any():
                yield pa.record_batch(
                    {"a": labels[changed], "b": new_labels[first_indices][changed]}
                )

    partitioned = skew_join(tasks, sets.hint("merge"), "node").repartition(
        get_shuffle_partitions(sets.sparkSession), "task"
    )
    return partitioned.sortWithinPartitions("task", "node").mapInArrow(
        verify_candidates, "a long, b long"
    )
