"""Build word shingle sets and compare a few hundred of them by Jaccard similarity within a single task."""

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from patentloom.llm.batches import (
    GOLDEN_RATIO_64,
    segment_indices,
    mix_uint64,
    split_words,
)

# Number of pseudo-random token orderings used for prefix filtering, in addition to the rarest-first ordering.
RANDOM_ORDERS = 2

Sizes = TypeVar("Sizes", np.ndarray, Column)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[word_ids]
    padded = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    shingles = np.full(len(padded) - width + 1, GOLDEN_RATIO_64)
    for position in range(width):
        shingles = mix_uint64(shingles + padded[position : position + len(shingles)])

    starts = offsets[:-1] + np.arange(len(texts)) * (width - 1)
    word_counts = np.diff(offsets)
    ends = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [
        _deduplicate_sorted(shingles[start:end].view(np.int64))
        for start, end in zip(starts, ends)
    ]


def ceil_fraction(sizes: Sizes, fraction: Fraction) -> Sizes:
    """Compute ``ceil(sizes * fraction)`` in exact integer arithmetic."""
    scaled = sizes * fraction.numerator + (fraction.denominator - 1)
    if isinstance(scaled, Column):
        return F.call_function("div", scaled, F.lit(fraction.denominator))
    return scaled // fraction.denominator


def merge_similar_sets(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return connected component labels, merging sets linked by an existing label or a chain of similar pairs.

    ``tokens`` holds the concatenated sets, each sorted rarest first. Of the ``sizes[i]`` tokens in set ``i``, only
    the ``lengths[i]`` that occur in other sets are passed; its unique tokens come first in every ordering. A pair
    is verified only if its prefixes overlap under every ordering and it is not already connected.
    """
    vocabulary, codes = np.unique(tokens, return_inverse=True)
    set_ids = np.repeat(np.arange(len(sizes)), lengths)
    min_overlaps = ceil_fraction(sizes, threshold)
    in_prefix = (
        segment_indices(np.zeros_like(lengths), lengths)
        <= (lengths - min_overlaps)[set_ids]
    )

    orderings = [codes]
    for seed in range(RANDOM_ORDERS):
        ranks = np.argsort(
            np.argsort(mix_uint64(vocabulary.view(np.uint64) + np.uint64(seed)))
        )
        orderings.append(np.sort(set_ids * len(ranks) + ranks[codes]) % len(ranks))
    prefixes = [
        _BitSets(set_ids[in_prefix], ordering[in_prefix], len(sizes))
        for ordering in orderings
    ]
    full_sets = _BitSets(set_ids, codes, len(sizes))

    labels = labels.copy()
    for set_id in range(len(sizes) - 1):
        is_candidate = (
            (labels != labels[set_id])
            & (sizes >= min_overlaps[set_id])
            & (min_overlaps <= sizes[set_id])
        )
        candidates = np.flatnonzero(is_candidate[set_id:]) + set_id
        if not len(candidates):
            continue
        for prefix in prefixes:
            candidates = candidates[prefix.overlaps(set_id, candidates) > 0]
        overlaps = full_sets.overlaps(set_id, candidates)
        matches = candidates[
            overlaps
            >= ceil_fraction(sizes[set_id] + sizes[candidates] - overlaps, threshold)
        ]
        labels[np.isin(labels, labels[matches])] = labels[set_id]
    return labels


class _BitSets:
    """A bit matrix with one row per set and one column per token that occurs in at least two sets."""

    def __init__(self, set_ids: np.ndarray, codes: np.ndarray, num_sets: int):
        is_shared = np.bincount(codes) > 1
        mask = is_shared[codes]
        columns = (np.cumsum(is_shared) - 1)[codes[mask]]
        self._words = np.zeros((num_sets, is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._words,
            (set_ids[mask], columns // 64),
            np.uint64(1) << (columns % 64).astype(np.uint64),
        )

    def overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        nonzero_words = np.flatnonzero(self._words[set_id])
        intersections = (
            self._words[other_ids[:, None], nonzero_words]
            & self._words[set_id, nonzero_words]
        )
        return np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
