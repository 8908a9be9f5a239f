"""The disruption index of Funk and Owen-Smith (2017), with exact counts.

The expensive step is counting the subsequent patents that cite any of a focal patent's references, because a
reference cited n times produces n^2 bibliographically coupled pairs. The most cited references (hubs) are
therefore never expanded into pairs: each patent gets a bitmask of the hubs it cites, and subsequent patents are
counted per bitmask and day with cumulative sums. For the other references, focal patents are partitioned into
blocks by date, and each subsequent patent's reference list is replicated once to each block in its lookback
window. Coupled pairs are generated and counted in chunks within each block, and are never shuffled.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.functions.numbers import coalesce_zero
from patentloom.functions.ranges import entries, find, portions, positions
from patentloom.operators.cleaning import drop_nulls
from patentloom.operators.joins import skew_join, union_all
from patentloom.operators.ranking import top_k, with_position
from patentloom.operators.totals import count_by
from patentloom.register import Register
from patentloom.scratch import (
    Snapshot,
    keeps_only_result,
    materialize,
    materialize_with_surrogate_ids,
)

NUM_HUBS = 8

# Approximate upper bound on the combined number of patents and references in a block.
ENTRIES_PER_BLOCK = 4_000_000

# Minimum number of tasks, so that small registers are still processed in parallel.
MIN_BLOCKS = 16


@keeps_only_result
def disruption_index(
    register: Register, years: int = 5, hubs: int = NUM_HUBS
) -> DataFrame:
    """For each dated patent, count the subsequent patents citing only the patent, only its references, or both.

    Subsequent patents are granted on a later day, at most ``years`` calendar years after. ``disruption`` ranges
    from -1 (always cited with its references) to 1 (cited instead of them). ``hubs`` does not affect the result.
    """
    patents = _build_reference_lists(register, hubs)
    hub_counts = _count_hub_coupled_patents(patents.filter("pattern <> 0"), years, hubs)
    counts = (
        _count_in_blocks(patents, years).join(hub_counts, "patent_id", "left").fillna(0)
    )
    return counts.selectExpr(
        "patent_id",
        "citing - citing_both AS patent_only",
        "citing_both AS patent_and_references",
        "by_hubs + otherwise - citing_both AS references_only",
        "try_divide(citing - 2 * citing_both, citing + by_hubs + otherwise - citing_both) AS disruption",
    )


def _build_reference_lists(register: Register, hubs: int) -> DataFrame:
    """Return each dated patent with its hub bitmask (``pattern``) and its references' surrogate ids (``cited``).

    ``number`` is the patent's own surrogate id, or null if it is never cited. Hubs have negative ids.
    """
    edges = materialize(register.edges)
    citation_counts = materialize_with_surrogate_ids(
        count_by(edges, "cited", name="citers")
    )
    most_cited = materialize(
        with_position(top_k(citation_counts, "citers", "cited", hubs)).select(
            "cited", "position"
        )
    )
    surrogate_ids = citation_counts.join(
        F.broadcast(most_cited), "cited", "left"
    ).selectExpr("cited", "coalesce(-position, number) AS number")
    reference_lists = (
        skew_join(edges, surrogate_ids, "cited")
        .groupBy(F.col("citing").alias("patent_id"))
        .agg(
            F.collect_list("number").alias("cited"),
            F.expr(
                "bit_or(IF(number < 0, shiftleft(1, int(-number) - 1), 0)) AS pattern"
            ),
        )
    )
    dates = drop_nulls(register.grants, "grant_date").select("patent_id", "grant_date")
    patents = dates.join(reference_lists, "patent_id", "left").join(
        surrogate_ids.toDF("patent_id", "number"), "patent_id", "left"
    )
    return materialize(
        patents.withColumns(
            {
                "cited": F.coalesce("cited", F.array()),
                "pattern": coalesce_zero("pattern"),
            }
        )
    )


def _count_hub_coupled_patents(
    citing_patents: DataFrame, years: int, hubs: int
) -> DataFrame:
    """Count the subsequent patents that share a hub with each patent. Each window partition has one row per day."""
    daily_counts = count_by(
        citing_patents, "pattern", "grant_date", name="patents"
    ).withColumnRenamed("pattern", "own")
    all_masks = F.explode(F.sequence(F.lit(0), F.lit(2**hubs - 1)))
    overlapping = daily_counts.withColumn("pattern", all_masks).filter(
        "own & pattern > 0"
    )
    daily_overlaps = overlapping.groupBy("pattern", "grant_date").agg(
        F.sum("patents").alias("patents")
    )
    mask_window = Window.partitionBy("pattern")
    horizon_window = mask_window.orderBy(F.year("grant_date")).rangeBetween(
        Window.unboundedPreceding, years
    )
    subsequent_count = F.sum("patents").over(horizon_window) - F.sum("patents").over(
        mask_window.orderBy("grant_date")
    )
    hub_counts = skew_join(
        citing_patents,
        daily_overlaps.withColumn("by_hubs", subsequent_count),
        ["grant_date", "pattern"],
    )
    return hub_counts.select("patent_id", "by_hubs")


def _count_in_blocks(patents: DataFrame, years: int) -> DataFrame:
    """Count the subsequent patents that cite each patent (``citing``) or both it and a reference (``citing_both``).

    ``otherwise`` counts those that share a reference with it but no hub. The windows process one row per day,
    and a high-volume day is split across several blocks.
    """
    daily_weights = patents.groupBy("grant_date").agg(
        F.sum(F.size("cited") + 1).alias("weight")
    )
    expired_window = Window.orderBy(F.year("grant_date")).rangeBetween(
        Window.unboundedPreceding, -years - 1
    )
    cumulative_weights = {
        "before": F.sum("weight").over(Window.orderBy("grant_date")) - F.col("weight"),
        "too_old": F.zeroifnull(F.sum("weight").over(expired_window)),
    }
    daily_offsets = Snapshot(
        daily_weights.withColumns(cumulative_weights),
        total=F.zeroifnull(F.sum("weight")),
    )
    total_weight = daily_offsets.aggregates["total"]
    num_blocks = max(total_weight // ENTRIES_PER_BLOCK + 1, MIN_BLOCKS)
    block_size = total_weight // num_blocks + 1

    with_offsets = skew_join(patents, daily_offsets.rows, "grant_date")
    common_exprs = [
        "unix_date(grant_date) AS day",
        "year(grant_date) AS year",
        "pattern",
        "cited",
    ]
    focal_block_expr = (
        f"(before + pmod(xxhash64(patent_id), weight)) DIV {block_size} AS block"
    )
    lookback_blocks_expr = f"explode(sequence(too_old DIV {block_size}, (before - 1) DIV {block_size})) AS block"
    block_inputs = [
        with_offsets.selectExpr(
            *common_exprs, focal_block_expr, "false AS follows", "patent_id", "number"
        ),
        with_offsets.filter("too_old < before AND size(cited) > 0").selectExpr(
            *common_exprs, lookback_blocks_expr, "true AS follows"
        ),
    ]
    partitioned = (
        union_all(block_inputs)
        .repartitionById(num_blocks, F.col("block").cast("int"))
        .sortWithinPartitions("follows")
    )
    return partitioned.mapInArrow(
        _make_block_counter(years),
        "patent_id string, citing long, citing_both long, otherwise long",
    )


def _make_block_counter(
    years: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that indexes the focal patents (sorted first), then streams subsequent ones."""

    def count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        focal_batches = []
        for batch in batches:
            focal_batches.append(batch.filter(pc.invert(batch["follows"])))
            if len(focal_batches[-1]) < len(batch):
                batches = chain([batch.filter(batch["follows"])], batches)
                break
        if not (num_focal := sum(map(len, focal_batches))):
            return
        block = pa.Table.from_batches(focal_batches).sort_by("day")
        focal_days, focal_years, focal_masks = (
            block[name].to_numpy() for name in ("day", "year", "pattern")
        )
        id_order = (
            pc.sort_indices(block["number"])
            .to_numpy()
            .astype(int)[: num_focal - block["number"].null_count]
        )
        sorted_ids = block["number"].take(id_order).to_numpy()
        id_order = np.append(id_order, -1)
        focal_rows, cited_ids = entries(block["cited"])
        is_non_hub = cited_ids.to_numpy() >= 0
        references, reference_codes = np.unique(
            cited_ids.to_numpy()[is_non_hub], return_inverse=True
        )
        inverted_index = np.sort(reference_codes * num_focal + focal_rows[is_non_hub])
        focal_rows = inverted_index % num_focal

        citing, citing_both, non_hub_coupled = np.zeros((3, num_focal), int)
        for batch in batches:
            batch_rows, cited_ids = entries(batch["cited"])
            cited_ids = cited_ids.to_numpy()
            batch_masks = batch["pattern"].to_numpy()
            low = np.searchsorted(focal_years, batch["year"].to_numpy() - years)[
                batch_rows
            ]
            high = np.searchsorted(focal_days, batch["day"].to_numpy())[batch_rows]
            key_offsets = find(references, cited_ids) * num_focal
            starts = np.searchsorted(inverted_index, key_offsets + low)
            lengths = np.searchsorted(inverted_index, key_offsets + high) - starts
            cited_rows = id_order[find(sorted_ids, cited_ids)]
            in_window = (low <= cited_rows) & (cited_rows < high)
            for chunk in portions(batch_rows, lengths):
                pair_keys = (
                    np.repeat(batch_rows[chunk] << 32, lengths[chunk])
                    | focal_rows[positions(starts[chunk], lengths[chunk])]
                )
                pair_keys.sort()
                unique_pairs = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
                batch_idx = unique_pairs >> 32
                focal_idx = unique_pairs & 0xFFFFFFFF
                np.add.at(
                    non_hub_coupled,
                    focal_idx[(focal_masks[focal_idx] & batch_masks[batch_idx]) == 0],
                    1,
                )

                batch_idx = batch_rows[chunk][in_window[chunk]]
                focal_idx = cited_rows[chunk][in_window[chunk]]
                shares_hub = (focal_masks[focal_idx] & batch_masks[batch_idx]) != 0
                np.add.at(citing, focal_idx, 1)
                np.add.at(
                    citing_both,
                    focal_idx[
                        shares_hub
                        | (find(unique_pairs, batch_idx << 32 | focal_idx) >= 0)
                    ],
                    1,
                )
        counts = {
            "patent_id": block["patent_id"],
            "citing": citing,
            "citing_both": citing_both,
            "otherwise": non_hub_coupled,
        }
        yield from pa.table(counts).to_batches()

    return count_block
