"""Toxicity scores from subword embeddings (Joulin et al., "Bag of tricks for efficient text classification", 2017).

The embeddings of a passage's character n-grams are averaged and fed to a linear softmax, and both layers are
trained together. A misspelt insult that was never seen still shares most n-grams with one that was.

A document is as toxic as its worst passage, in training as in scoring, so that one insult is not averaged away
in a long text. Each embedding is scaled by how clearly its n-gram's document counts differ between the classes,
after Wang and Manning (2012), which lets a few hundred labelled documents suffice.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patentloom.llm.batches import iter_bounded_texts
from patentloom.llm.rows import sanitize_text
from patentloom.llm.subwords import NUM_BUCKETS, PADDING_BUCKET, Passages
from patentloom.llm.training import sample_per_label
from patentloom.scratch import Snapshot, scratch_scope

BATCH_BYTES = 4 << 20
SHARD_BYTES = 8 << 20

# Imagined documents, in the proportion of the classes, that are added to the counts of every n-gram.
PRIOR_DOCUMENTS = 20

# The scale of the most telling n-gram: about the words in a passage, so that one word can decide it.
MAX_FEATURE_SCALE = 24


@dataclass(frozen=True)
class TrainingSettings:
    """At most ``examples_per_class`` labelled documents of each class are learned from, whole.

    ``label_noise`` is the chance that a harmless text is labelled toxic. It keeps the model from learning
    such texts by heart.
    """

    examples_per_class: int = 5000
    dimensions: int = 4
    epochs: int = 50
    learning_rate: float = 0.2
    weight_decay: float = 1e-6
    label_noise: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Both layers are linear, so after training they are multiplied out into log-odds per n-gram bucket."""

    log_odds: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """The probability of the toxic class for the worst passage of each text."""
        passages = Passages(texts)
        worst = np.maximum.reduceat(
            passages.average(self.log_odds), passages.text_passages[:-1]
        )
        return _sigmoid(worst + self.bias)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingSettings = TrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with 0 or 1.

    Other labels, null ids and ids without a document are ignored, and an id with both labels is toxic. Tasks
    sum counts and gradients over shards of a few megabytes, so one model is fitted at every size. With one class
    alone, every text gets about that class's score; without any label, every text scores 0.5.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), sanitize_text(text_column))
    marks = labels.select(
        F.col(id_column).alias("doc_id"),
        F.col(label_column).try_cast("int").alias("label"),
    )
    known = (
        marks.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("string").alias("label"))
    )

    with scratch_scope():
        sample = sample_per_label(
            texts, known.join(texts, "doc_id", "left_semi"), training.examples_per_class
        )
        examples = Snapshot(sample, size=F.zeroifnull(F.sum(F.octet_length("text"))))
        if not examples.count:
            return ToxicityModel(np.zeros(NUM_BUCKETS, np.float32), 0.0)
        shards = max(
            1, min(math.ceil(examples.aggregates["size"] / SHARD_BYTES), examples.count)
        )
        with _shard_aggregator(examples.rows, shards) as total:
            return _train(total, training)


def predict_toxicity(model: ToxicityModel, text_column: str = "text") -> Column:
    """A score between 0 and 1 for the whole text in the column; nothing is shuffled.

    A null or empty text gets the score of a text without any evidence. The score depends on nothing but the
    text, so repeated rows agree.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_bounded_texts(batches, BATCH_BYTES):
            yield pa.array(model.predict(texts))

    return F.arrow_udf(score, "double")(sanitize_text(text_column))


class _Shard:
    """Some of the examples, cut into passages once, and their part of each sum that training needs."""

    def __init__(self, rows: list[Row]):
        self._labels = np.array([int(row.label) for row in rows])
        self._passages = Passages(pa.array([row.text for row in rows]))
        self._buckets = self._passages.compact()

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The documents of each class: in all, and by the buckets that they hold."""
        counts = np.zeros((2, NUM_BUCKETS), np.int32)
        for text, label in enumerate(self._labels):
            counts[label][self._buckets[self._passages.buckets_of(text)]] += 1
        return np.bincount(self._labels, minlength=2), counts

    def gradients(
        self, buckets: np.ndarray, weights: np.ndarray, bias: float, noise: float
    ) -> tuple:
        """The gradient of the summed loss by the ``weights`` of the ``buckets``, and by the bias."""
        passages = self._passages
        places = np.searchsorted(buckets, self._buckets)
        firsts = passages.text_passages[:-1]
        counts = np.diff(passages.text_passages)
        margins = passages.average(weights[places])
        worst = np.maximum.reduceat(margins, firsts)
        log_odds = worst + bias
        truly_toxic = self._labels * _sigmoid(log_odds - math.log(noise))
        errors = _sigmoid(log_odds) - truly_toxic
        # Passages share the blame by softmax: evenly at first, and later nearly all on the worst one.
        blame = np.exp(margins - np.repeat(worst, counts))
        blame *= np.repeat(errors / np.add.reduceat(blame, firsts), counts)
        per_bucket = np.zeros(len(buckets))
        per_bucket[places] = passages.spread(blame, len(places))
        return per_bucket, errors.sum()


@contextmanager
def _shard_aggregator(
    examples: DataFrame, count: int
) -> Iterator[Callable[..., tuple]]:
    """A function that calls a method of ``_Shard`` on each of ``count`` shards, and sums the results part by part."""
    dealt = examples.repartitionById(
        count, F.pmod(F.hash("doc_id"), F.lit(count))
    ).sortWithinPartitions("doc_id")
    if count == 1:
        # The sums are the same, without a job for every epoch.
        only = _Shard(dealt.collect())
        yield lambda method, *arguments: method(only, *arguments)
        return
    shards = dealt.rdd.glom().filter(len).map(_Shard).persist(StorageLevel.DISK_ONLY)

    def total(method: Callable[..., tuple], *arguments: object) -> tuple:
        sent = shards.context.broadcast(arguments)
        results = shards.map(lambda shard: method(shard, *sent.value))
        sums = results.treeReduce(
            lambda ours, theirs: tuple(a + b for a, b in zip(ours, theirs))
        )
        sent.destroy()
        return sums

    try:
        yield total
    finally:
        shards.unpersist()


def _train(total: Callable[..., tuple], training: TrainingSettings) -> ToxicityModel:
    """Full-batch Adam on the embeddings, the output layer and its bias; returns them multiplied out."""
    documents, counts = total(_Shard.counts)
    buckets = np.union1d(np.flatnonzero(counts.any(axis=0)), [PADDING_BUCKET])
    random = np.random.default_rng(training.seed)
    scales = _compute_feature_scales(documents, counts[:, buckets])
    embeddings = random.normal(0, 0.01, (len(buckets), training.dimensions)).astype(
        np.float32
    )
    output = random.normal(0, 1, (training.dimensions, 2)).astype(np.float32)
    bias = np.log(documents + 1).astype(np.float32)
    optimisers = [_Adam(values, training) for values in (embeddings, output, bias)]
    # A softmax over two classes depends only on this difference of its two inputs.
    contrast = np.array([-1, 1], np.float32)

    for _ in range(training.epochs):
        direction = output @ contrast
        weights = scales * (embeddings @ direction)
        by_weight, by_bias = total(
            _Shard.gradients, buckets, weights, bias @ contrast, training.label_noise
        )
        per_bucket = scales * (by_weight / documents.sum()).astype(np.float32)
        gradients = (
            np.outer(per_bucket, direction),
            np.outer(per_bucket @ embeddings, contrast),
            by_bias / documents.sum() * contrast,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    log_odds = np.zeros(NUM_BUCKETS, np.float32)
    log_odds[buckets] = scales * (embeddings @ (output @ contrast))
    return ToxicityModel(log_odds, float(bias @ contrast))


def _compute_feature_scales(documents: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The squared, smoothed log ratio of each bucket's share of toxic documents to its share of clean ones."""
    if not documents.all():
        return np.zeros(counts.shape[1], np.float32)
    clean, toxic = counts / documents[:, None] + PRIOR_DOCUMENTS / documents.sum()
    scales = np.log(toxic / clean) ** 2
    scales[PADDING_BUCKET] = 0
    return (MAX_FEATURE_SCALE * scales / max(scales.max(), 1e-12)).astype(np.float32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class _Adam:
    """Updates one array in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray, training: TrainingSettings):
        self._values, self._training = values, training
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        gradient = gradient + self._training.weight_decay * self._values
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        rate = (
            self._training.learning_rate
            * math.sqrt(1 - 0.99**self._steps)
            / (1 - 0.9**self._steps)
        )
        self._values -= rate * self._mean / (np.sqrt(self._square) + 1e-9)
