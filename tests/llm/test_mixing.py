"""Test per-source targets against an iterative reference, and the weighted sampling that meets them."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from patentloom.llm import queries
from patentloom.llm.mixing import (
    MixtureSettings,
    mix_sources,
    plan_mixture,
    prose_quality,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_input_rows,
    table,
    create_documents_df,
)
from tests.support import CLUSTER_LIKE_CONFIG, assert_same_rows, collect_rows


def count_words(text):
    return len((text or "").encode().split())


def compute_expected_targets(sizes, mixture):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: mixture.weights[rank % len(mixture.weights)]
        for rank, source in enumerate(sources)
    }
    caps, capped = {
        source: mixture.max_epochs * size for source, size in sizes.items()
    }, {}
    while True:
        remaining_budget = mixture.budget * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: caps[source] for source in uncapped if shares[source] > caps[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan, documents, mixture):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in documents:
        sizes[source] += count_words(text)
    for row in plan:
        rows_by_source[row.source].append(row)
    targets = compute_expected_targets(sizes, mixture)
    assert_same_rows(
        [row[:4] for row in plan],
        [
            (doc_id, count_words(text), sizes[name], float(targets[name]))
            for doc_id, text, name in documents
        ],
    )
    for name, rows in rows_by_source.items():
        epochs = targets[name] / (sizes[name] or 1)
        assert (
            abs(sum(row.taken for row in rows) - targets[name])
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            math.floor(epochs) <= row.copies <= math.ceil(epochs) for row in rows
        )
        assert all(row.taken == row.copies * row.size for row in rows)


def test_query_meets_targets_regardless_of_partitioning(spark, given_folder, configure):
    documents = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input_rows(given_folder, "documents")
    ]
    plan = queries.source_mixture(spark, given_folder).collect()
    assert_meets_targets(plan, documents, queries.MIXTURE)
    configure({**CLUSTER_LIKE_CONFIG, "spark.sql.shuffle.partitions": "13"})
    assert_same_rows(
        collect_rows(queries.source_mixture(spark, given_folder)),
        [tuple(row) for row in plan],
    )


@pytest.mark.parametrize("budget", [0.4, 1.9, 5])
def test_handles_edge_case_rows_and_source_skew(spark, configure, budget):
    configure(CLUSTER_LIKE_CONFIG)
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(8, "", "en", "wordless")]
        + [(n, "w " * (n % 90), "en", "hot") for n in range(10, 1500)]
    )
    mixture = MixtureSettings((5, 2, 1), budget, max_epochs=2)
    plan = plan_mixture(
        table(spark, rows), mixture, prose_quality(F.col("text"))
    ).collect()
    assert_meets_targets(
        plan, [(doc_id, text, source) for doc_id, text, _, source in rows], mixture
    )


def test_samples_documents_in_proportion_to_quality(spark):
    quality = F.expr(
        "element_at(array(1D, 3D, 0D, double('NaN'), NULL), int(doc_id % 5) + 1)"
    )
    plan_df = plan_mixture(
        create_documents_df(spark, ["word"] * 20_000),
        MixtureSettings((1,), budget=0.03),
        quality,
    )
    sample_counts = Counter(
        row.doc_id % 5 for row in plan_df.filter("copies = 1").collect()
    )
    assert set(sample_counts) == {0, 1} and sample_counts.total() == 600
    assert 2.3 < sample_counts[1] / sample_counts[0] < 3.5


def test_mixing_upsamples_full_rows_and_excludes_unlisted_sources(spark):
    docs_df = table(spark, EDGE_CASE_DOCUMENTS)
    mixed_df = mix_sources(docs_df, MixtureSettings({"b": 1, None: 1}, max_epochs=3))
    assert mixed_df.dtypes == docs_df.dtypes
    assert_same_rows(
        [row[:4] for row in mixed_df.collect()],
        [row for row in EDGE_CASE_DOCUMENTS if row[3] in ("b", None)] * 3,
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, []), queries.MIXTURE).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        MixtureSettings((1, -1))
