"""Represent texts as bags of hashed character n-grams, with one bag per passage of a few dozen words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patentloom.llm.batches import (
    GOLDEN_RATIO_64,
    segment_indices,
    mix_uint64,
    split_words,
    sizes_to_offsets,
    utf8_bytes,
)

BUCKET_BITS = 20
NUM_BUCKETS = 1 << BUCKET_BITS
NGRAM_LENGTHS = range(3, 7)
PASSAGE_WORDS = 24

# Smaller bags are padded with zero vectors, so that n-grams in very short texts are not overweighted.
MIN_BAG_SIZE = 8 * PASSAGE_WORDS

# Bucket for n-grams that would extend past the end of their word. It is excluded from every bag.
PADDING_BUCKET = 0

_PUNCTUATION = string.punctuation + "«»“”„‘’…¡¿"


class Passages:
    """Passage-level n-gram features for a batch of texts. Mean pooling is linear, so it runs per distinct word.

    Each text is split into passages of near-equal length, and a text with no words has one empty passage. ``grams``
    has one row per n-gram length and one column per byte of the distinct words, each formatted as ``<word>``.
    """

    def __init__(self, texts: pa.Array):
        vocabulary, word_ids, self._text_words = split_words(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(vocabulary.cast(pa.string())), _PUNCTUATION
        ).dictionary_encode()
        self._words = normalized.indices.to_numpy()[word_ids]
        data, self._word_bytes = utf8_bytes(
            pc.binary_join_element_wise("<", normalized.dictionary, ">", "")
        )
        self.grams = _compute_ngram_buckets(data, self._word_bytes)

        word_counts = np.diff(self._text_words)
        passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
        self.text_passages = sizes_to_offsets(passage_counts)
        positions = segment_indices(np.zeros_like(passage_counts), passage_counts)
        lengths = (np.repeat(word_counts, passage_counts) + positions) // np.repeat(
            passage_counts, passage_counts
        )
        self._passage_of_word = np.repeat(
            np.arange(len(positions), dtype=np.int32), lengths
        )
        self._bag_sizes = np.maximum(
            self._totals((self.grams != PADDING_BUCKET).sum(axis=0)), MIN_BAG_SIZE
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket ``values`` over each passage's bag. The value for ``PADDING_BUCKET`` must be 0."""
        return self._totals(sum(values[row] for row in self.grams)) / self._bag_sizes

    def spread(self, gradients: np.ndarray, num_buckets: int) -> np.ndarray:
        """Backpropagate per-passage gradients to the buckets. This is the transpose of ``average``."""
        per_passage = gradients / self._bag_sizes
        per_word = np.bincount(
            self._words, per_passage[self._passage_of_word], len(self._word_bytes) - 1
        )
        active_words = np.flatnonzero(per_word)
        sizes = np.diff(self._word_bytes)[active_words]
        ngrams = self.grams[:, segment_indices(self._word_bytes[active_words], sizes)]
        totals = np.bincount(
            ngrams.ravel(),
            np.tile(np.repeat(per_word[active_words], sizes), len(ngrams)),
            num_buckets,
        )
        totals[PADDING_BUCKET] = 0
        return totals

    def buckets_of(self, text_index: int) -> np.ndarray:
        """Return the buckets that occur in one text, including duplicates."""
        word_ids = self._words[
            self._text_words[text_index] : self._text_words[text_index + 1]
        ]
        starts = self._word_bytes[word_ids]
        return self.grams[
            :, segment_indices(starts, self._word_bytes[word_ids + 1] - starts)
        ]

    def compact(self) -> np.ndarray:
        """Remap the used buckets to contiguous ids in place, and return their original ids."""
        is_used = np.zeros(NUM_BUCKETS, bool)
        is_used[self.grams] = is_used[PADDING_BUCKET] = True
        self.grams = (np.cumsum(is_used, dtype=np.int32) - 1)[self.grams]
        return np.flatnonzero(is_used)

    def _totals(self, per_byte: np.ndarray) -> np.ndarray:
        per_word = np.add.reduceat(per_byte, self._word_bytes[:-1])
        return np.bincount(
            self._passage_of_word, per_word[self._words], self.text_passages[-1]
        )


def _compute_ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    padded = np.pad(data, (0, NGRAM_LENGTHS[-1]))
    window, rows = np.zeros(len(data), np.uint64), []
    for length in range(1, NGRAM_LENGTHS.stop):
        window = (window << np.uint64(8)) | padded[length - 1 : length - 1 + len(data)]
        if length in NGRAM_LENGTHS:
            rows.append(
                np.where(bytes_left >= length, _hash_to_bucket(window), PADDING_BUCKET)
            )
    # No n-gram starts at the last byte of a word, so that slot stores the whole-word bucket.
    positional_hashes = mix_uint64(bytes_left.astype(np.uint64) << np.uint64(8) | data)
    rows[0][offsets[1:] - 1] = _hash_to_bucket(
        np.add.reduceat(positional_hashes, offsets[:-1])
    )
    return np.stack(rows)


def _hash_to_bucket(values: np.ndarray) -> np.ndarray:
    return ((values * GOLDEN_RATIO_64) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
