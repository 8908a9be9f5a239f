"""Test exact deduplication and the range partitioning it relies on."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from patentloom.llm import queries, statements
from patentloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from patentloom.llm.splitters import Splitters
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    query_documents,
    table,
    create_documents_df,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def assert_equals_brute_force(result_df, input_rows, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text, *_ in input_rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    keep_ids = {
        digest: select_keep_id((i for i in ids if i is not None), default=None)
        for digest, ids in groups.items()
    }
    actual = result_df.collect()
    assert_same_rows(
        [(row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in actual],
        [
            (doc_id, keep_ids[digest], len(ids), digest)
            for digest, ids in groups.items()
            for doc_id in ids
        ],
    )
    assert_same_rows(
        [(row.text_sha256, row.doc_id) for row in actual if row.kept], keep_ids.items()
    )


def test_query_matches_reference_sql(spark, given_folder):
    expected = query_documents(given_folder, statements.EXACT_DUPLICATES_SQL)
    assert_same_rows(
        collect_rows(queries.exact_duplicates(spark, given_folder)), expected
    )


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_handles_edge_case_rows_and_groups_spanning_multiple_blocks(spark, keep, best):
    rng = random.Random(1)
    texts = [
        "a long common head " * 5 + suffix
        for suffix in ["hot"] * 6 + ["warm"] * 3 + ["hot "]
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        (n, rng.choice([*texts, str(n % 90), str(n)]), "en", "a")
        for n in range(10, 2000)
    ]
    assert_equals_brute_force(
        find_exact_duplicates(table(spark, rows), keep=keep), rows, best
    )


def test_compares_full_text_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda column, bits: F.lit("always the same"))
    docs_df = create_documents_df(spark, ["x" * 50 + str(i % 3) for i in range(600)])
    assert Counter(row[1:3] for row in find_exact_duplicates(docs_df).collect()) == {
        (keep_id, 200): 200 for keep_id in range(3)
    }


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = table(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        [row[:4] for row in deduplicated_df.collect()],
        [EDGE_CASE_DOCUMENTS[i] for i in (0, 2, 3, 5, 6, 7, 9, 10)],
    )


def test_deduplicates_on_normalised_text(spark):
    docs_df = create_documents_df(
        spark, ["Two  Words", " two\N{NO-BREAK SPACE}words\n", "two word"]
    )
    assert sorted(
        row.doc_id
        for row in drop_exact_duplicates(
            docs_df, normalise=fold_case_and_space
        ).collect()
    ) == [0, 2]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(table(spark, [])).collect() == []


def test_splitters_partition_skewed_key_into_balanced_ordered_ranges_with_one_shuffle(
    spark,
):
    df = spark.range(8000).withColumn(
        "value", F.expr("IF(id % 2 = 0, 'hot', string(id))")
    )
    key = F.struct("value", "id")
    splitters = Splitters.sample(df, key)
    blocks = splitters.shuffle(df.withColumn("block", splitters.block_of(key))).groupBy(
        "block"
    )
    summary_df = blocks.agg(F.min(key), F.max(key), F.count("*"))
    ranges = sorted(summary_df.collect())
    assert max(count for *_, count in ranges) < 2000
    assert all(
        previous[2] < current[1] for previous, current in zip(ranges, ranges[1:])
    )
    assert get_executed_plan(summary_df).count("Exchange") == 1
