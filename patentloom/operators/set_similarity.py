"""Exact Jaccard similarity self-join over sets stored as one row per element.

Candidates come from prefix, length and position filters (Xiao et al., "Efficient similarity joins
for near duplicate detection", 2008) and a bitmap filter (Sandes et al., "Bitmap filter: speeding
up exact set similarity joins with bitwise operations", 2020). None of them produces false negatives.
No set is ever collected into a single row or task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.operators.joins import skew_join
from patentloom.operators.totals import count_by
from patentloom.scratch import materialize

# Larger sets are sorted in chunks of about this many elements.
CHUNK_SIZE = 100_000

# Prevents floating-point error from rounding an integer threshold up to the next integer.
_EPSILON = 1e-9


def find_similar_sets(
    members: DataFrame,
    set_id: str,
    element: str,
    min_jaccard: float,
    min_shared: int = 1,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return all set pairs ``a`` < ``b`` that meet both thresholds, with their overlap (``shared``) and ``jaccard``.

    ``members`` must be unique on (set_id, element).
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    members = materialize(
        members.select(F.col(set_id).alias("set"), F.col(element).alias("element"))
    )
    prefixes = materialize(
        _build_prefixes(members, min_jaccard, min_shared, chunk_size)
    )
    candidates = _find_candidate_pairs(prefixes, min_jaccard, min_shared)

    small_elements = skew_join(
        candidates, members.withColumnRenamed("set", "small"), "small"
    )
    intersection = skew_join(
        small_elements,
        members.withColumnRenamed("set", "big"),
        ["big", "element"],
        "left_semi",
    )
    pairs = count_by(intersection, "small", "big", "sizes", name="shared").select(
        F.least("small", "big").alias("a"),
        F.greatest("small", "big").alias("b"),
        "shared",
        F.expr("shared / (sizes - shared)").alias("jaccard"),
    )
    return pairs.filter(
        (F.col("shared") >= min_shared) & (F.col("jaccard") >= min_jaccard)
    )


def _required_overlap(overlap: Column, min_shared: int) -> Column:
    return F.greatest(F.ceil(overlap - _EPSILON), F.lit(min_shared))


def _build_prefixes(
    members: DataFrame, min_jaccard: float, min_shared: int, chunk_size: int
) -> DataFrame:
    """Return each set's prefix: enough of its least frequent elements that any similar set must share one.

    ``remaining`` is an upper bound on the number of elements from the current one onwards. The most frequent
    elements sort last, so they rarely appear in a prefix and their long posting lists are never joined.
    """
    frequencies = count_by(members, "element", name="frequency")
    stats = members.groupBy("set").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.expr("shiftleft(1L, hash(element))")).alias("bitmap"),
    )
    enriched = skew_join(
        skew_join(members, stats.filter(F.col("size") >= min_shared), "set"),
        frequencies,
        "element",
    )
    # A position within a chunk never exceeds the position within the set, so chunking can only lengthen the prefix.
    chunk_id = F.pmod(F.xxhash64("element"), F.ceil(F.col("size") / chunk_size))
    position = F.row_number().over(
        Window.partitionBy("set", chunk_id).orderBy("frequency", "element")
    )
    ranked = enriched.withColumn("remaining", F.col("size") - position + 1)
    in_prefix = F.col("remaining") >= _required_overlap(
        F.col("size") * min_jaccard, min_shared
    )
    return ranked.filter(in_prefix & (F.col("frequency") > 1)).drop("frequency")


def _find_candidate_pairs(
    prefixes: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    entry = F.struct("size", "set", "remaining", "bitmap")
    # The smaller set in a pair must share a larger fraction of its elements, so a shorter prefix is sufficient.
    trimmed = prefixes.filter(
        F.col("remaining")
        >= _required_overlap(F.col("size") * (2 * overlap_ratio), min_shared)
    )
    smaller = trimmed.select("element", entry.alias("x"))
    larger = prefixes.select("element", entry.alias("y"))
    matches = skew_join(smaller, larger, "element")

    size_sum = F.expr("x.size + y.size")
    max_overlap = F.expr(
        "least(x.remaining, y.remaining, (x.size + y.size - bit_count(x.bitmap ^ y.bitmap)) div 2)"
    )
    pairs = matches.filter("x < y").filter(
        max_overlap >= _required_overlap(size_sum * overlap_ratio, min_shared)
    )
    return pairs.select(
        F.col("x.set").alias("small"),
        F.col("y.set").alias("big"),
        size_sum.alias("sizes"),
    ).distinct()
