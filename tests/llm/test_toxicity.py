"""Test toxicity classification on held-out data. The toxic words in these tests are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from patentloom.llm import queries, toxicity
from patentloom.llm.subwords import PADDING_BUCKET, Passages
from patentloom.llm.toxicity import fit_toxicity_model, predict_toxicity
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_input_rows,
    generate_random_words,
    table,
    create_documents_df,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("grobnitzer", "wuzzlefuj")


def prose(rng, num_words, *extra_words):
    words = generate_random_words(rng, num_words)
    for word in extra_words:
        words.insert(rng.randrange(num_words), word)
    return " ".join(words)


@pytest.fixture(
    scope="module", params=[toxicity.SHARD_BYTES, 100_000], ids=["one shard", "several"]
)
def model(spark, request):
    rng = random.Random(8)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    texts = [
        prose(rng, rng.randint(5, 150), *rng.choices(TOXIC_WORDS, k=toxic))
        for _, toxic in labels
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "SHARD_BYTES", request.param)
        return fit_toxicity_model(
            create_documents_df(spark, texts), table(spark, labels, LABELS_SCHEMA)
        )


def test_held_out_precision_and_recall(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(input_dir, "labels")
    }
    rows = queries.document_toxicity(spark, input_dir).collect()
    ids = [row["doc_id"] for row in read_input_rows(input_dir, "documents")]
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in ids],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    y_pred, y_true = np.array(held_out_pairs).T
    assert (
        y_pred @ y_true >= 0.9 * y_pred.sum() and y_pred @ y_true >= 0.8 * y_true.sum()
    )


def test_sharding_preserves_scores_even_for_rare_toxic_words(spark, monkeypatch):
    rng = random.Random(11)
    toxic_words_by_doc = [[TOXIC_WORDS[1]]] * 3 + [[TOXIC_WORDS[0]]] * 20 + [[]] * 100
    docs_df = create_documents_df(
        spark, [prose(rng, 20, *words) for words in toxic_words_by_doc]
    )
    labels_df = table(
        spark,
        [(doc_id, len(words)) for doc_id, words in enumerate(toxic_words_by_doc)],
        LABELS_SCHEMA,
    )
    unseen_texts = pa.array(
        [prose(rng, 20), *(prose(rng, 20, word) for word in TOXIC_WORDS)]
    )
    single_shard_scores = fit_toxicity_model(docs_df, labels_df).predict(unseen_texts)
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 6000)
    assert fit_toxicity_model(docs_df, labels_df).predict(
        unseen_texts
    ) == pytest.approx(single_shard_scores, abs=1e-4)


def test_detects_unseen_misspellings(model):
    rng = random.Random(9)
    misspelt_texts = [
        prose(rng, 40, word)
        for word in ("GROBNITZERS!!", "grobnitzr", "wuzzlefujj", "you-wuzzlefuj")
    ]
    assert model.predict(pa.array(misspelt_texts)).min() >= 0.7


def test_detects_toxic_word_at_end_of_long_text_without_length_bias(model):
    clean_text = prose(random.Random(10), 50_000)
    clean_score, toxic_score = model.predict(
        pa.array([clean_text, f"{clean_text} {TOXIC_WORDS[0]}"])
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_scores_edge_case_rows(spark, model):
    scores = [
        score
        for (score,) in table(spark, EDGE_CASE_DOCUMENTS)
        .select(predict_toxicity(model))
        .collect()
    ]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert table(spark, []).select(predict_toxicity(model)).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [
        ([], 0.5, 0.5),
        ([(None, 1), (1, None), (2, 7), (99, 1)], 0.5, 0.5),
        ([(1, 0), (5, 0)], 0, 0.1),
        ([(4, 1), (4, 0)], 0.7, 1),
    ],
)
def test_training_handles_empty_invalid_and_single_class_labels(
    spark, labels, low, high
):
    fitted_model = fit_toxicity_model(
        table(spark, EDGE_CASE_DOCUMENTS), table(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        low <= score <= high
        for score in fitted_model.predict(pa.array(["", "any text"]))
    )


def test_gradient_scatter_is_transpose_of_average_pooling():
    rng = np.random.default_rng(0)
    passages = Passages(
        pa.array([prose(random.Random(length), length) for length in (0, 1, 30, 200)])
    )
    values = rng.normal(size=len(passages.compact()))
    values[PADDING_BUCKET] = 0
    gradients = rng.normal(size=passages.text_passages[-1])
    assert passages.average(values) @ gradients == pytest.approx(
        values @ passages.spread(gradients, len(values))
    )
