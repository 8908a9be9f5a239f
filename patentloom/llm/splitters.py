"""Range partitioning with boundary keys (splitters) that are sampled once and then fixed.

Unlike with ``repartitionByRange``, a row's block id is an ordinary column expression. It is deterministic across
tasks and retries, it is known before the shuffle, and a window partitioned by block needs no second shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from patentloom.session import get_shuffle_partitions

SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class Splitters:
    """Ascending boundary keys that split a table into ``blocks`` ranges with roughly equal row counts."""

    keys: Column
    blocks: int

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> "Splitters":
        """Sample range boundaries for the struct column ``key``, with at most one range per shuffle partition."""
        sample_size = SAMPLES_PER_BLOCK * get_shuffle_partitions(df.sparkSession)
        sample_df = df.sample(
            min(1.0, sample_size / max(df.count(), 1)), seed=0
        ).select(key.alias("key"))
        sorted_df = sample_df.agg(F.sort_array(F.collect_list("key")).alias("keys"))
        stride = F.ceil(F.size("keys") * SAMPLES_PER_BLOCK / sample_size)
        splitters_df = sorted_df.select(
            F.filter("keys", lambda _, i: (i > 0) & (i % stride == 0)).alias("keys")
        )
        splitters_json, num_splitters = splitters_df.select(
            F.to_json("keys"), F.size("keys")
        ).first()
        return cls(
            F.from_json(F.lit(splitters_json), ArrayType(sample_df.schema[0].dataType)),
            num_splitters + 1,
        )

    def block_of(self, key: Column) -> Column:
        """Return the block id of ``key``: the number of splitters <= ``key``, found by binary search."""
        steps = F.array(
            *(F.lit(1 << bit) for bit in reversed(range(self.blocks.bit_length())))
        )

        def advance(block: Column, step: Column) -> Column:
            return F.when(
                F.get(self.keys, block + step - 1) <= key, block + step
            ).otherwise(block)

        return F.aggregate(steps, F.lit(0), advance)

    def around(self, block: Column) -> tuple[Column, Column]:
        """Return the block's inclusive lower and exclusive upper bound, with null at either end of the table."""
        return F.get(self.keys, block - 1), F.get(self.keys, block)

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per value of the ``block`` column."""
        return df.repartitionById(self.blocks, "block")
