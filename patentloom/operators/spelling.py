"""Fuzzy matching of strings within edit distance 1, without pairwise comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentloom.graph.components import build_star_edges
from patentloom.scratch import materialize
from patentloom.session import get_shuffle_partitions


def build_one_edit_edges(
    df: DataFrame, key: str, text_col: str, within: str
) -> DataFrame:
    """Build edges (``a``, ``b``) whose connected components are clusters of transitively matching strings.

    Two rows match if they agree on ``within`` and their strings are equal or differ by inserting,
    deleting or replacing one code point. Each string is split into a prefix and a suffix around every
    gap of zero or one code points. Two strings match if and only if they share a split, and star edges
    over the rows that share a split give the same connectivity as all pairwise edges.

    A prefix is hashed as the XOR of 64-bit hashes of its code points and their positions. Suffixes use
    positions counted from the end. Cumulative XORs give all splits in time linear in the string length.
    """
    chars = F.array_append(F.regexp_extract_all(text_col, F.lit("(?s)."), 0), "")
    tokenized = df.repartition(get_shuffle_partitions(df.sparkSession), key).select(
        key,
        F.xxhash64(within).alias("_scope"),
        F.length(text_col).alias("_length"),
        chars.alias("_letters"),
    )
    exploded = tokenized.select(
        "*", F.posexplode("_letters").alias("_at", "_letter")
    ).drop("_letters")
    prefix_char_hash = F.xxhash64("_scope", "_letter", "_at")
    suffix_char_hash = F.xxhash64(
        "_scope", "_letter", F.col("_at") - F.col("_length") - 1
    )
    key_window = Window.partitionBy(key)
    running_window = key_window.orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    hashes = exploded.select(
        key,
        F.bit_xor(prefix_char_hash)
        .over(running_window)
        .bitwiseXOR(prefix_char_hash)
        .alias("head"),
        F.bit_xor(suffix_char_hash)
        .over(key_window)
        .bitwiseXOR(F.bit_xor(suffix_char_hash).over(running_window))
        .alias("after"),
        suffix_char_hash.alias("own"),
        (F.col("_letter") != "").alias("is_letter"),
    )
    splits = hashes.selectExpr(
        key, "head", "explode(array(after ^ own, IF(is_letter, after, NULL))) AS tail"
    )
    return build_star_edges(
        materialize(
            splits.filter("tail IS NOT NULL").selectExpr(key, "(head, tail) AS cut")
        ),
        "cut",
        key,
    )
