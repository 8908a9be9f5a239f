"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from patentloom.llm.batches import (
    binary_array,
    iter_bounded_batches,
    segment_indices,
    releasing_memory,
    sizes_to_offsets,
    utf8_bytes,
)
from patentloom.llm.rows import sanitize_text

BATCH_BYTES = 8 << 20
WORDS_PER_CALL = 256
MAX_CACHED_WORDS = 1_000_000
TOKEN_ID_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORD_ENDINGS = ".,;:!?\n"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eod_token_id: int,
    max_tokens: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and return one (``doc_id``, ``piece``, ``start``, ``length``, ``ids``) row per piece.

    ``eod_token_id`` is appended to every document, so null or empty text yields only that id. Only documents
    longer than ``max_tokens`` are split: the first piece holds the remainder and the others are full length.
    ``ids`` is a binary column of little-endian uint32 values. Duplicate rows produce duplicate pieces.
    The tokenizer's JSON file is read on the driver and sent to the tasks.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    @releasing_memory
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(Tokenizer.from_str(tokenizer_json))
        for batch in iter_bounded_batches(batches, BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eod_token_id)
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // max_tokens)
            doc_idx = np.repeat(np.arange(len(counts)), counts)
            piece_idx = segment_indices(np.zeros_like(counts), counts)
            end = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * max_tokens
            length = np.minimum(end, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": binary_array(ids, sizes_to_offsets(length)).cast(
                        pa.binary()
                    ),
                }
            )

    texts = docs.select(F.col(id_column).alias("doc_id"), sanitize_text(text_column))
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


class BatchEncoder:
    """Encode texts without adding special tokens, tokenizing each distinct word only once.

    A plain byte-level tokenizer always starts a new token at a space followed by non-whitespace, and at
    punctuation after a letter. Texts can be split at these boundaries and the parts tokenized independently.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(token.lstrip or token.rstrip for token in added_tokens.values())
            and not any(
                sep in token.content
                for token in added_tokens.values()
                for sep in f" {_WORD_ENDINGS}"
            )
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text within them."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, text_offsets = utf8_bytes(texts)
        is_boundary = self._word_starts(data)
        endings = (
            np.flatnonzero(
                np.isin(
                    data[1:],
                    np.frombuffer(_WORD_ENDINGS.encode(), np.uint8),
                    kind="sort",
                )
            )
            + 1
        )
        is_boundary[endings[np.char.isalpha(data[endings - 1].view("S1"))]] = (
            is_boundary[text_offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, offsets = utf8_bytes(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        starts[spaces] = self._opens_word[data[spaces + 1]]
        return starts

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as binary, caching the first ``MAX_CACHED_WORDS`` words seen."""
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            :MAX_CACHED_WORDS
        ]
        self._known_ids = ids[:MAX_CACHED_WORDS]
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where safe to reduce the number of tokenizer calls."""
        data, offsets = utf8_bytes(words)
        joinable = self._word_starts(data)[offsets] & (
            np.diff(offsets, append=offsets[-1]) > 1
        )
        joinable[::WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            binary_array(data, offsets[~joinable]).cast(pa.large_string())
        )
        return binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), sizes_to_offsets([len(ids) for ids in encoded])
