"""Pack document pieces into training sequences using vector best-fit decreasing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the squared
lengths when attention is masked at document boundaries. Pieces are processed longest first, and each is
assigned to the sequence that fits it in all three dimensions with the smallest weighted residual norm
(Panigrahy et al., "Heuristics for vector bin packing", 2011).

Pieces are hash-partitioned into pools of a few thousand, which are packed independently. Each pool is a
sample of the length distribution, so packing is nearly as efficient as a single global pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentloom.llm.batches import iter_grouped_batches, releasing_memory
from patentloom.session import get_shuffle_partitions

DOCUMENTS_PER_POOL = 8192


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weights applied to the three residuals when choosing the best fit.

    If unset, the document and attention cost limits are derived from ``tokens``.
    """

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self):
        if min(self.limits()) < 1 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive and weights must not be negative"
            )

    def limits(self) -> tuple[int, int, int]:
        """Return the token, document and attention cost limits."""
        max_documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits()[2]))


class OpenSequences:
    """Tracks a pool's non-full sequences, with one matrix column of residual capacities per sequence."""

    def __init__(self, capacity: SequenceCapacity):
        self._limits = np.array(capacity.limits(), np.int64)[:, None]
        self._weights = (
            np.array(capacity.weights) / self._limits[:, 0].astype(float) ** 2
        )
        self._residuals = np.empty((3, 0), np.int64)
        self._numbers: list[int] = []
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one, and return (sequence number, offset)."""
        demand = np.array([[length], [1], [length * length]])
        candidate_slots = np.flatnonzero(self._residuals[0] >= length)
        remaining = self._residuals[:, candidate_slots] - demand
        fits = (remaining >= 0).all(axis=0)
        if fits.any():
            slot = candidate_slots[fits][
                np.argmin(self._weights @ remaining[:, fits].astype(float) ** 2)
            ]
        else:
            slot = self._open(demand)
        placement = self._numbers[slot], int(
            self._limits[0, 0] - self._residuals[0, slot]
        )
        self._residuals[:, slot] -= demand[:, 0]
        if not self._residuals[:, slot].all():
            self._residuals = np.delete(self._residuals, slot, axis=1)
            del self._numbers[slot]
        return placement

    def _open(self, demand: np.ndarray) -> int:
        if (demand > self._limits).any():
            raise ValueError(
                f"a piece of {demand[0, 0]} tokens fits no sequence; cut at Capacity.longest_piece"
            )
        self._residuals = np.concatenate([self._residuals, self._limits], axis=1)
        self._numbers.append(self._opened)
        self._opened += 1
        return len(self._numbers) - 1


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity,
    num_documents: int,
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length``, ...).

    ``num_documents`` is the number of source documents. It determines the pool count because each document
    has at most one partial piece, and only partial pieces keep a sequence open. Offsets within a sequence are
    contiguous from 0. Every row is placed, including duplicates and rows with a null id; a null length counts
    as 0. Ties go to the older sequence, so the result does not depend on row order. Existing ``sequence_id``
    and ``offset`` columns are replaced and all others are preserved. Empty input gives empty output.
    """
    num_pools = max(1, math.ceil(num_documents / documents_per_pool))

    @releasing_memory
    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in iter_grouped_batches(batches, "pool"):
            sequences = OpenSequences(capacity)
            for batch in pool_batches:
                local_ids, offsets = np.array(
                    [sequences.place(length) for length in batch["length"].to_pylist()]
                ).T
                yield pa.record_batch(
                    {
                        "row": batch["row"],
                        "sequence_id": local_ids * num_pools + pool_id,
                        "offset": offsets,
                    }
                )

    pooled = pieces.drop("sequence_id", "offset").select(
        F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_pools))
        .cast("int")
        .alias("pool"),
        F.zeroifnull("length").alias("length"),
        F.struct("*").alias("row"),
    )
    partitioned = pooled.repartitionById(
        min(num_pools, get_shuffle_partitions(pieces.sparkSession)), "pool"
    )
    longest_first = partitioned.sortWithinPartitions(
        "pool", F.desc("length"), "row.doc_id", "row.piece"
    )
    schema = (
        StructType([pooled.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return longest_first.mapInArrow(pack_pools, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into a training row (``sequence_id``, ``ids``, ``doc_ids``, ``offsets``)."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
