"""Pair generation and co-occurrence counts for items that share a group.

Use these operators when the output itself consists of pairs, such as a co-inventor network. To find
a few similar pairs among many, use ``set_similarity``, ``spelling`` or ``neighbours``,
which never enumerate all pairs in a group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.ranking import top_k_per_group
from patentloom.operators.totals import count_by
from patentloom.scratch import Snapshot, materialize, materialize_with_surrogate_ids
from patentloom.session import get_shuffle_partitions

# Larger groups are split into tiles of about this size, and each pair of tiles is cross-joined
# in its own task.
TILE_SIZE = 1024


def generate_group_pairs(
    members: DataFrame, group: str, item: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return one row for each pair of items ``a`` < ``b`` within each group.

    ``members`` must be unique on (group, item) and is scanned several times. Its other columns must be
    constant within a group and are passed through.
    """
    keep_cols = [name for name in members.columns if name != item]
    large_groups = _find_large_groups(members, group, tile_size)
    if not large_groups.count:
        return _pairs_within_tiles(
            _collect_sorted_items(members, [group], keep_cols, item), keep_cols
        )

    num_tiles = F.coalesce(F.ceil(F.col("_size") / tile_size), F.lit(1))
    tiled = skew_join(members, large_groups.rows, group, "left").withColumns(
        {"_tiles": num_tiles, "_tile": F.pmod(F.xxhash64(item), num_tiles)}
    )
    tiles = _collect_sorted_items(
        tiled, [group, "_tile"], [*keep_cols, "_tiles", "_tile"], item
    )
    return _pairs_within_tiles(tiles, keep_cols).unionByName(
        _pairs_across_tiles(tiles.filter("_tiles > 1"), group, keep_cols)
    )


def count_co_occurrences(
    members: DataFrame,
    group: str,
    item: str,
    at_least: int = 1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that co-occur in ``at_least`` groups or more, with the count in ``shared``.

    ``groups_a`` and ``groups_b`` are each item's total group count. ``members`` must be unique on
    (group, item) and is scanned several times.
    """
    item_counts = count_by(members, item, name="groups").filter(
        F.col("groups") >= at_least
    )
    if at_least <= 1:
        pair_counts = count_by(
            generate_group_pairs(members, group, item, tile_size),
            "a",
            "b",
            name="shared",
        )
        for side in "ab":
            pair_counts = skew_join(
                pair_counts, item_counts.toDF(side, f"groups_{side}"), side, "left"
            )
        return pair_counts.select("a", "b", "shared", "groups_a", "groups_b")

    items = materialize_with_surrogate_ids(
        item_counts.toDF("item", "groups").orderBy("groups", "item")
    )
    frequent = skew_join(
        members.select(group, item).toDF("group", "item"), items, "item"
    )
    pair_counts = _count_frequent_pairs(
        materialize(frequent.selectExpr("group", "number AS item")), at_least, tile_size
    )
    for side in "ab":
        pair_counts = skew_join(
            pair_counts,
            items.selectExpr(f"number AS {side}", f"(item, groups) AS _{side}"),
            side,
        )
    return pair_counts.selectExpr(
        "least(_a, _b) AS a", "greatest(_a, _b) AS b", "shared"
    ).selectExpr(
        "a.item AS a",
        "b.item AS b",
        "shared",
        "a.groups AS groups_a",
        "b.groups AS groups_b",
    )


def _count_frequent_pairs(
    members: DataFrame, at_least: int, tile_size: int
) -> DataFrame:
    """Return exact counts for pairs with minimum support ``at_least``, without expanding the largest groups.

    Items must be integer IDs assigned in ascending order of frequency.

    Each item is pruned from its ``at_least - 1`` largest oversized groups. A frequent pair still
    becomes a candidate through the smallest group it shares, and the pruned memberships are then checked
    for candidate pairs only. As a result, a single group holding a third of all rows generates no pairs.
    """
    large_groups = _find_large_groups(members, "group", tile_size)
    if not large_groups.count:
        return _count_partners(_collect_partners(members), lambda b: F.lit(at_least))

    large_members = materialize(skew_join(members, large_groups.rows, "group"))
    pruned = materialize(
        top_k_per_group(large_members, "item", "_size", "group", at_least - 1).select(
            "group", "item"
        )
    )
    pruned_counts = materialize(count_by(pruned, "item", name="absences"))

    def encode_pruned_count(df: DataFrame) -> DataFrame:
        """Pack each item's number of pruned groups into its ID as a trailing base-``at_least`` digit."""
        encode_expr = f"item * {at_least} + zeroifnull(absences) AS item"
        return skew_join(df, pruned_counts, "item", "left").selectExpr(
            "group", encode_expr
        )

    small_members = encode_pruned_count(
        skew_join(members, large_groups.rows, "group", "left_anti")
    )
    unpruned = materialize(
        encode_pruned_count(large_members.join(pruned, ["group", "item"], "left_anti"))
    )
    tiled_pairs = generate_group_pairs(unpruned, "group", "item", tile_size).select(
        "a", F.array("b").alias("partners")
    )

    def max_undercount(b: Column) -> Column:
        return F.least(F.col("a") % at_least, b % at_least).cast("int")

    pairs = _count_partners(
        _collect_partners(small_members).union(tiled_pairs),
        lambda b: at_least - max_undercount(b),
    )
    decoded_ids = (F.expr(f"{side} DIV {at_least} AS {side}") for side in "ab")
    candidates = materialize(
        pairs.select(
            *decoded_ids, "shared", (max_undercount(F.col("b")) > 0).alias("is_open")
        )
    )
    unverified = (
        skew_join(candidates.filter("is_open"), pruned.toDF("group", side), side)
        for side in "ab"
    )
    missed_pairs = union_all(
        skew_join(
            df,
            large_members.withColumnRenamed("item", other_side),
            [other_side, "group"],
            "left_semi",
        )
        for df, other_side in zip(unverified, "ba")
    )
    corrections = (
        missed_pairs.select("a", "b", "group")
        .distinct()
        .select("a", "b", F.lit(1).alias("shared"))
    )
    counts = candidates.drop("is_open").unionByName(corrections)
    return (
        counts.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= at_least)
    )


def _collect_partners(members: DataFrame) -> DataFrame:
    """For each group and item ``a``, collect the items greater than ``a`` into a ``partners`` array."""
    item_lists = _collect_sorted_items(members, ["group"], ["group"], "item")
    items = item_lists.select(
        "_items", F.posexplode("_items").alias("_index", "a")
    ).filter("_index + 1 < size(_items)")
    return items.select(
        "a", F.slice("_items", F.col("_index") + 2, F.size("_items")).alias("partners")
    )


def _count_partners(
    partner_lists: DataFrame, min_count: Callable[[Column], Column]
) -> DataFrame:
    """Return (``a``, ``b``, ``shared``) for each ``b`` found in at least ``min_count(b)`` partner lists of ``a``.

    Pairs are keyed by their less frequent item, so the most frequent items collect very few partners. The many
    pairs below the threshold are filtered out before the explode.
    """
    partitioned = partner_lists.repartition(
        get_shuffle_partitions(partner_lists.sparkSession), "a"
    )
    merged = partitioned.groupBy("a").agg(
        F.sort_array(F.flatten(F.collect_list("partners"))).alias("partners")
    )
    frequent_partners = F.filter(
        "partners", lambda b, index: F.get("partners", index + min_count(b) - 1) == b
    )
    excess_counts = count_by(
        merged.select("a", F.explode(frequent_partners).alias("b")),
        "a",
        "b",
        name="shared",
    )
    return excess_counts.withColumn(
        "shared", F.col("shared") + min_count(F.col("b")) - 1
    )


def _find_large_groups(members: DataFrame, group: str, tile_size: int) -> Snapshot:
    return Snapshot(
        count_by(members, group, name="_size").filter(F.col("_size") > tile_size)
    )


def _collect_sorted_items(
    members: DataFrame, partition_cols: list[str], group_cols: list[str], item: str
) -> DataFrame:
    partitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), *partition_cols
    )
    return partitioned.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(item)).alias("_items")
    )


def _pairs_within_tiles(tiles: DataFrame, keep_cols: list[str]) -> DataFrame:
    items = tiles.select(
        *keep_cols, "_items", F.posexplode("_items").alias("_index", "a")
    )
    later_items = F.slice("_items", F.col("_index") + 2, F.size("_items"))
    return items.select(*keep_cols, "a", F.explode(later_items).alias("b"))


def _pairs_across_tiles(
    tiles: DataFrame, group: str, keep_cols: list[str]
) -> DataFrame:
    def replicate_tiles(
        other_tile_col: str, tile_col: str, *columns: Column | str
    ) -> DataFrame:
        other_tile_ids = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias(
            other_tile_col
        )
        replicated = tiles.select(
            *columns, F.col("_tile").alias(tile_col), other_tile_ids
        ).filter("_low < _high")
        return replicated.repartition(
            get_shuffle_partitions(tiles.sparkSession), group, "_low", "_high"
        )

    low_tiles = replicate_tiles("_high", "_low", *keep_cols, "_items")
    high_tiles = replicate_tiles(
        "_low", "_high", group, F.col("_items").alias("_others")
    )
    # Size estimates ignore the fan-out from explode, so hint a sort-merge join to prevent a broadcast.
    pairs = (
        low_tiles.join(high_tiles.hint("merge"), [group, "_low", "_high"])
        .withColumn("_one", F.explode("_items"))
        .withColumn("_other", F.explode("_others"))
    )
    return pairs.select(
        *keep_cols,
        F.least("_one", "_other").alias("a"),
        F.greatest("_one", "_other").alias("b"),
    )
