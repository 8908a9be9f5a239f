"""Helpers for processing Arrow batches as flat NumPy arrays inside tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The SplitMix64 finalizer multipliers and increment.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch function to release unused memory to the OS when it finishes.

    Python workers outlive their tasks, and their allocators would retain it while later stages fill the JVM heap.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice's ``text`` column, excluding its last row, is under ``max_bytes``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in iter_run_bounds(sizes_to_offsets(sizes)[:-1] // max_bytes):
            yield batch.slice(start, end - start)


def iter_bounded_texts(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    """Apply ``iter_bounded_batches`` to plain string arrays."""
    return (
        batch["text"]
        for batch in iter_bounded_batches(
            (pa.record_batch({"text": b}) for b in batches), max_bytes
        )
    )


def iter_grouped_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the integer column ``key`` with its batch slices. The input must be sorted by ``key``."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in iter_run_bounds(batch[key].to_numpy())
    )
    return groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, ..., start + size - 1`` of every segment."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 byte buffer and offsets of a string array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of ``data`` in an Arrow binary array without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(segments: list[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one list per segment. Requires at least one segment."""
    offsets = sizes_to_offsets([len(segment) for segment in segments]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(segments))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return the vocabulary, each word's index into it, and each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = sizes_to_offsets(is_nonempty)[
        sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    ]
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a deterministic pseudo-random permutation of the unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))
