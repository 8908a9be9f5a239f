"""Language identification with a string kernel (Ionescu et al., "Can characters reveal your native language?", 2014).

The blended-spectrum presence kernel of two texts is the number of distinct byte n-grams of length 1 to 4
that both contain, with cosine normalisation. One-versus-rest kernel ridge regression is solved in the span of
a few hundred landmark texts, as in the Nyström method. N-grams are hashed into a fixed number of features,
so a block of kernel values takes a single matrix multiplication.

In a multi-passage text, each n-gram is weighted by the square root of the number of passages that contain it.
Otherwise a short quotation would count as much as the surrounding text, and a book would saturate every feature.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.llm.batches import (
    iter_bounded_batches,
    iter_bounded_texts,
    releasing_memory,
    utf8_bytes,
)
from patentloom.llm.rows import sanitize_text, hash_uniform
from patentloom.llm.training import sample_per_label
from patentloom.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
PASSAGE_BYTES = 256
FEATURE_BITS = 16
BATCH_BYTES = 4 << 20
TEXTS_PER_MATMUL = 64

# Each training task returns one landmarks-by-landmarks matrix to the driver.
FIT_TASKS = 16

_LETTER = r"\p{L}"
# Knuth's multiplier for hashing 32-bit words.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose weights are the landmark n-gram matrix times the regression coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and that language's share of the positive regression outputs."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        outputs = np.concatenate(
            [block @ self.weights for block in iter_feature_blocks(texts)]
        ).astype(float)
        positive = np.maximum(outputs, 0)
        scores = positive.max(axis=1) / np.maximum(positive.sum(axis=1), 1e-12)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[outputs.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, scores, 0.0
        )


def iter_feature_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield blocks of L2-normalised n-gram vectors, one per full text; their dot products are the kernel values."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    for block_start in range(0, len(texts), TEXTS_PER_MATMUL):
        block = np.zeros(
            (min(TEXTS_PER_MATMUL, len(texts) - block_start), 1 << FEATURE_BITS),
            np.float32,
        )
        for row, start, end in zip(
            block, offsets[block_start:], offsets[block_start + 1 :]
        ):
            indices = _passage_feature_indices(data[start:end])
            np.add.at(row, indices, np.float32(1))
            row[indices] = np.sqrt(row[indices] / len(indices))
        yield block


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 4000,
    landmarks: int = 256,
    ridge: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the full texts of at most ``examples_per_language`` rows per language.

    Rows with a null id, a null language or no letters are excluded. If no rows remain, the model has no
    languages and predicts ``und`` for every text. Landmarks are split evenly across languages.
    """
    label = F.col(language_column).cast("string").alias("label")
    texts = docs.select(
        F.col(id_column).alias("doc_id"), label, sanitize_text(text_column)
    )
    valid_texts = texts.filter(F.col("text").rlike(_LETTER))
    with scratch_scope():
        labels = materialize(valid_texts.select("doc_id", "label"))
        examples = materialize(
            sample_per_label(valid_texts, labels, examples_per_language)
        )
        languages = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        if not languages:
            return LanguageModel((), np.zeros((1 << FEATURE_BITS, 0), np.float32))
        landmark_bitsets = _build_landmark_bitsets(
            examples, math.ceil(landmarks / len(languages))
        )
        products = _compute_kernel_products(examples, landmark_bitsets, languages)

    basis = _normalize_rows(landmark_bitsets)
    system_matrix = products[:, : len(landmark_bitsets)] + ridge * (basis @ basis.T)
    coefficients = np.linalg.lstsq(
        system_matrix, products[:, len(landmark_bitsets) :], rcond=1e-10
    )[0]
    return LanguageModel(tuple(languages), basis.T @ coefficients.astype(np.float32))


def predict_language(model: LanguageModel, text_column: str = "text") -> Column:
    """Return a (``lang_pred``, ``score``) struct column predicted from the full text.

    Text that is null or has no letters gets ``und`` with score 0; other scores are between 0 and 1. Ties go
    to the language that sorts first. Predictions depend only on the text, so duplicate rows get the same result.
    """

    @releasing_memory
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_bounded_texts(batches, BATCH_BYTES):
            yield pa.StructArray.from_arrays(
                model.predict(texts), ["lang_pred", "score"]
            )

    return F.arrow_udf(identify, "lang_pred string, score double")(
        sanitize_text(text_column)
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, predicted as one of the model's languages with a score of at least ``min_score``."""
    prediction = predict_language(model, text_column)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _passage_feature_indices(text: np.ndarray) -> np.ndarray:
    """Return the hashed feature index of each n-gram, once for every passage in which it starts."""
    # Pad with spaces to give the first and last words normal word boundaries and to fill the last passage.
    size = len(text) + 2
    padded = np.full(size, ord(" "), np.uint32)
    padded[1:-1] = text
    ngram_table = np.full(
        (size + -size % PASSAGE_BYTES, MAX_NGRAM_LENGTH), ord(" "), np.uint32
    )
    ngrams = padded
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        ngram_table[: len(ngrams), length - 1] = ngrams
        ngrams = (ngrams[:-1] << np.uint32(8)) | padded[length:]

    indices = ngram_table.reshape(-1, PASSAGE_BYTES * MAX_NGRAM_LENGTH)
    indices *= _HASH_MULTIPLIER
    indices >>= np.uint32(32 - FEATURE_BITS)
    indices.sort(axis=1)
    is_first = np.ones(indices.shape, bool)
    is_first[:, 1:] = indices[:, 1:] != indices[:, :-1]
    return np.extract(is_first, indices).astype(np.intp)


def _build_landmark_bitsets(examples: DataFrame, per_language: int) -> np.ndarray:
    """Sample landmarks from each language and return their distinct n-gram sets as rows of packed bits."""

    @releasing_memory
    def encode_bitsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, BATCH_BYTES):
            for block in iter_feature_blocks(batch["text"]):
                yield pa.record_batch(
                    {"bits": [row.tobytes() for row in np.packbits(block > 0, axis=1)]}
                )

    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_uniform("doc_id", seed=1), "doc_id")
    )
    sampled_ids = examples.select("doc_id", "label", rank.alias("place")).filter(
        F.col("place") <= per_language
    )
    bitsets = (
        examples.join(F.broadcast(sampled_ids), ["doc_id", "label"])
        .select("text")
        .mapInArrow(encode_bitsets, "bits binary")
    )
    return np.stack(
        [
            np.frombuffer(bits, np.uint8)
            for bits in sorted({bytes(row.bits) for row in bitsets.collect()})
        ]
    )


def _compute_kernel_products(
    examples: DataFrame, landmark_bitsets: np.ndarray, languages: list[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the examples-by-landmarks kernel matrix and Y holds the one-hot labels."""

    @releasing_memory
    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = _normalize_rows(landmark_bitsets)
        total = np.zeros(
            (len(landmark_bitsets), len(landmark_bitsets) + len(languages))
        )
        for batch in iter_bounded_batches(batches, BATCH_BYTES):
            kernel = np.concatenate(
                [block @ basis.T for block in iter_feature_blocks(batch["text"])]
            ).astype(float)
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        examples.coalesce(FIT_TASKS).mapInArrow(accumulate, "total binary").collect()
    )
    return sum(
        np.frombuffer(row.total).reshape(len(landmark_bitsets), -1)
        for row in partial_sums
    )


def _normalize_rows(bitsets: np.ndarray) -> np.ndarray:
    rows = np.unpackbits(bitsets, axis=1).astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows
