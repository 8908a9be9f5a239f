"""Test language identification on held-out data, and its kernel against exact n-gram counts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from patentloom.llm import queries
from patentloom.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    predict_language,
    iter_feature_blocks,
)
from patentloom.llm.training import sample_per_label
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_input_rows,
    generate_random_words,
    table,
)
from tests.support import assert_same_rows, collect_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren"),
    "bb": ("ko", "la", "sch", "ün"),
    "cc": ("да", "ко", "ми", "ст"),
}


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(7)
    languages = rng.choices(list(SYLLABLES), weights=(20, 3, 1), k=600)
    return [
        (n, " ".join(generate_random_words(rng, 30, SYLLABLES[lang])), lang, "web")
        for n, lang in enumerate(languages, 10)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(table(spark, examples))


def test_kernel_approximates_cosine_similarity_of_ngram_sets():
    texts = ["The quick brown fox", "the quiet brown ox, the ox"]
    a, b = (
        {
            f" {t.lower()} "[pos : pos + n]
            for n in range(1, 5)
            for pos in range(len(t) + 3 - n)
        }
        for t in texts
    )
    (features,) = iter_feature_blocks(pa.array(texts))
    assert features[0] @ features[1] == pytest.approx(
        len(a & b) / np.sqrt(len(a) * len(b)), abs=0.01
    )


def test_held_out_accuracy(spark, given_folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(given_folder, "documents")
    }
    rows = queries.document_languages(spark, given_folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in true_labels],
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, examples, tmp_path):
    corrupted_rows = [
        (n, text, "zz" if zlib.crc32(str(n).encode()) % 4 == 2 else lang, "x")
        for n, text, lang, _ in examples
    ]
    table(spark, corrupted_rows).write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.document_languages(spark, str(tmp_path)).select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(
        collect_rows(predictions_df), [(n, lang) for n, _, lang, _ in examples]
    )


def test_handles_edge_case_rows_and_predicts_from_full_text(spark, examples):
    model = fit_language_model(
        table(spark, examples), examples_per_language=50, landmarks=30
    )
    late_switch_text = "kalo " * 20_000 + " ".join(
        text for _, text, lang, _ in examples if lang == "cc"
    )
    docs_df = table(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (8, "12 + 34 = ?", "aa", "a"),
            (9, late_switch_text, None, None),
        ],
    )
    predictions = docs_df.select("doc_id", predict_language(model)).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) + 2
    assert sorted(
        doc_id for doc_id, prediction in predictions if prediction == ("und", 0.0)
    ) == [1, 2, 3, 8]
    assert dict(predictions)[9].lang_pred == "cc"


@pytest.mark.parametrize(("main", "quoted"), [("aa", "cc"), ("cc", "aa"), ("bb", "aa")])
def test_quotation_does_not_change_predicted_language_of_long_text(model, main, quoted):
    rng = random.Random(3)
    words = [
        *generate_random_words(rng, 100, SYLLABLES[quoted]),
        *generate_random_words(rng, 5000, SYLLABLES[main]),
    ]
    (language,), (score,) = model.predict(pa.array([" ".join(words)]))
    assert language == main and score > 0.75


def test_filter_keeps_only_high_confidence_documents(spark, examples):
    multilingual_text = " ".join(
        next(text for _, text, lang, _ in examples if lang == target_lang)
        for target_lang in SYLLABLES
    )
    docs_df = table(
        spark,
        [
            *examples,
            (1, None, None, None),
            (2, "123", "aa", "a"),
            (3, multilingual_text, None, "a"),
        ],
    )
    filtered_df = filter_by_language_score(
        docs_df, fit_language_model(docs_df), min_score=0.5
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows([row[:4] for row in filtered_df.collect()], examples)


def test_training_handles_edge_case_rows_and_empty_input(spark):
    assert fit_language_model(table(spark, EDGE_CASE_DOCUMENTS)).languages == (
        "de",
        "en",
    )
    empty_model = fit_language_model(table(spark, []))
    assert set(
        table(spark, EDGE_CASE_DOCUMENTS)
        .select(predict_language(empty_model))
        .collect()
    ) == {(("und", 0.0),)}
    assert filter_by_language_score(table(spark, []), empty_model).collect() == []


def test_sample_size_is_capped_per_label(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "IF(id < 7, 'rare', 'common') AS label", "'text' AS text"
    )
    sample_df = sample_per_label(df.union(df), df.drop("text"), per_label=100)
    assert_same_rows(
        collect_rows(sample_df.groupBy("label").count()), [("rare", 7), ("common", 100)]
    )
