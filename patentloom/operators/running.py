"""Distributed running aggregates over a globally ordered DataFrame of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.scratch import materialize


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame range-partitioned into consecutive, evenly sized blocks.

    A running aggregate combines a window within each block with a carry value from the preceding
    blocks. There is one carry row per shuffle partition, so no task processes more than a block.
    """

    blocks: DataFrame
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "OrderedRows":
        """Range-partition ``df`` by the sort ``keys``, which together must be unique."""
        # Range bounds are sampled, so materialize to give every downstream read the same block IDs.
        return cls(
            materialize(
                df.repartitionByRange(*keys).withColumn(
                    "_block", F.spark_partition_id()
                )
            ),
            keys,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.blocks.drop("_block")

    def max_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the maximum of ``value`` over all preceding rows, or null if there are none."""
        return self._scan(name, value, F.max, F.greatest)

    def sum_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the sum of ``value`` over all preceding rows, or 0 if there are none."""
        return self._scan(
            name,
            value,
            F.sum,
            lambda carry, local_sum: F.zeroifnull(carry) + F.zeroifnull(local_sum),
        )

    def _scan(
        self,
        name: str,
        value: Column,
        aggregate: Callable[..., Column],
        combine: Callable[..., Column],
    ) -> "OrderedRows":
        preceding_blocks = Window.orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_rows = (
            Window.partitionBy("_block")
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = (
            self.blocks.groupBy("_block")
            .agg(aggregate(value).alias("_total"))
            .select(
                "_block", aggregate("_total").over(preceding_blocks).alias("_carry")
            )
        )
        scanned = self.blocks.withColumn(
            name, aggregate(value).over(preceding_rows)
        ).join(F.broadcast(carries), "_block")
        return OrderedRows(
            scanned.withColumn(name, combine("_carry", name)).drop("_carry"), self.order
        )
