"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a share of a word budget and first contributes as many full epochs as fit that share.
The remainder is sampled following Efraimidis and Spirakis (2006): every document gets an exponential key
divided by its quality, and documents are selected in key order while their cumulative size fits.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.llm.rows import (
    row_key,
    select_rows_by_key,
    sanitize_text,
    hash_uniform,
    word_count,
)
from patentloom.operators.joins import skew_join
from patentloom.operators.running import OrderedRows
from patentloom.scratch import materialize


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for sampling a data mixture from a corpus.

    ``weights`` maps source names to weights, and unlisted sources are excluded. A sequence of weights is
    assigned cyclically to the sources in code point order, with the null source last.
    ``budget`` is the mixture size as a multiple of the corpus size. No source is used more than
    ``max_epochs`` times; any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.budget, self.max_epochs)
        ):
            raise ValueError(
                "a mixture needs weights, a budget and epochs that are finite and not negative"
            )

    def weight_of(self, source: Column, rank: Column) -> Column:
        """Return the weight of a source, given its name and zero-based rank."""
        if not isinstance(self.weights, Mapping):
            return F.get(
                F.lit([float(weight) for weight in self.weights]),
                (rank % len(self.weights)).cast("int"),
            )
        named_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        lookup = F.create_map(
            *(F.lit(part) for entry in named_weights.items() for part in entry)
        ).cast("map<string, double>")
        source_weight = F.coalesce(F.try_element_at(lookup, source), F.lit(0.0))
        return F.when(source.isNull(), float(self.weights.get(None, 0))).otherwise(
            source_weight
        )


def prose_quality(text: Column) -> Column:
    """Return a quality weight in (0, 1]; one run of digits or symbols per 20 characters gives 0.5."""
    noise_count = F.regexp_count(text, F.lit(r"[^\p{L}\s.,;:!?'-]+"))
    return 1 / (
        1 + 20 * noise_count.cast("double") / F.greatest(F.length(text), F.lit(1))
    )


def plan_mixture(
    docs: DataFrame,
    mixture: MixtureSettings,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return (``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``, ``source``, ``row_key``).

    There is one output row per input row. Sizes are word counts, and null text has size 0. Documents are
    never split, so a source misses its ``target`` by at most half a document. A null source is treated like
    any other source, and duplicate rows count as separate documents. Documents with higher ``quality`` are
    more likely to be in the final, partial epoch; those with null, NaN or non-positive quality come last.
    The result does not depend on row order or partitioning. Empty input gives empty output.
    """
    source = F.col(source_column).cast("string")
    weight = F.nanvl(
        (F.lit(1) if quality is None else quality).cast("double"), F.lit(0.0)
    )
    key = row_key(id_column, text_column, source_column)
    doc_stats = materialize(
        docs.select(
            key,
            F.struct(source.isNull().alias("unnamed"), source.alias("name")).alias(
                "source"
            ),
            word_count(sanitize_text(text_column)).alias("size"),
            F.when(weight > 0, -F.log(hash_uniform(key, seed=mixture.seed)) / weight)
            .otherwise(math.inf)
            .alias("draw"),
        )
    )
    # Use one global running sum ordered by source, so that even a very large source is spread over many tasks.
    with_offsets = (
        OrderedRows.of(doc_stats, "source", "draw", "row_key")
        .sum_before("words_before", F.col("size"))
        .rows
    )

    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    midpoint = F.col("words_before") - F.col("source_start") + F.col("size") / 2
    copies = full_epochs + (
        midpoint < F.col("target") - full_epochs * F.col("source_size")
    ).cast("long")
    return skew_join(
        with_offsets, _compute_source_targets(doc_stats, mixture), "source"
    ).select(
        F.col("row_key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        F.col("source.name").alias("source"),
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureSettings,
    quality: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mixture`` specifies."""
    plan = plan_mixture(docs, mixture, quality, id_column, text_column, source_column)
    copy_counts = plan.groupBy("row_key").agg(F.sum("copies").alias("copies"))
    return select_rows_by_key(
        docs,
        row_key(id_column, text_column, source_column),
        copy_counts,
        F.col("copies"),
    )


def _compute_source_targets(
    doc_stats: DataFrame, mixture: MixtureSettings
) -> DataFrame:
    """Allocate the budget by water-filling and return (``source``, ``source_size``, ``source_start``, ``target``).

    Sources reach their caps in order of cap divided by weight. Treating any prefix of that order as saturated
    gives a number of words per unit of weight for the rest, and the water level is the maximum of these values.
    """
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = OrderedRows.of(sizes, "source").sum_before("rank", F.lit(1))
    sources = by_name.sum_before("source_start", F.col("source_size")).rows.withColumn(
        "weight", mixture.weight_of(F.col("source.name"), F.col("rank"))
    )
    word_cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(mixture.max_epochs)
    ).otherwise(0.0)
    sources = sources.withColumn("ceiling", word_cap).withColumn(
        "full_at", F.try_divide("ceiling", "weight")
    )

    by_saturation = OrderedRows.of(sources, "full_at", "source")
    total_words, total_weight = by_saturation.rows.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    prefix_sums = (
        by_saturation.sum_before("words_full", F.col("ceiling"))
        .sum_before("weight_full", F.col("weight"))
        .rows
    )
    words_per_weight = F.try_divide(
        mixture.budget * total_words - F.col("words_full"),
        total_weight - F.col("weight_full"),
    )
    (water_level,) = (
        prefix_sums.filter("weight > 0")
        .agg(F.zeroifnull(F.max(words_per_weight)))
        .first()
    )
    target = F.least("ceiling", water_level * F.col("weight"))
    return by_saturation.rows.select(
        "source", "source_size", "source_start", target.alias("target")
    )
