"""Test the near-duplicate join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from patentloom.llm import queries, statements
from patentloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_random_words,
    query_documents,
    table,
    create_documents_df,
)
from tests.support import assert_same_rows, brute_force_components, collect_rows


def brute_force_clusters(texts, width, threshold):
    words = [text.encode().lower().split() for text in texts]
    shingles = [
        (
            {tuple(w[pos : pos + width]) for pos in range(max(len(w) - width + 1, 1))}
            if w
            else set()
        )
        for w in words
    ]
    min_jaccard = Fraction(str(threshold))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if a and len(a & b) >= min_jaccard * len(a | b)
    ]
    components = brute_force_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    ]


def generate_near_duplicates(rng):
    """Generate texts derived from each other by small edits, so that many pairs are close to any threshold."""
    texts, shared_prefix = [], generate_random_words(rng, 60)
    for num_words, num_variants in [
        (1, 5),
        (3, 10),
        (8, 30),
        (25, 60),
        (60, 150),
        (150, 60),
        *[(40, 3)] * 30,
    ]:
        variants = [generate_random_words(rng, num_words)]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(2)] = generate_random_words(
                    rng, rng.randrange(2)
                )
            variants.append(words)
        texts += variants
    texts += [
        shared_prefix + generate_random_words(rng, rng.randrange(20)) for _ in range(80)
    ]
    rng.shuffle(texts)
    return [
        rng.choice([str, str.upper])(rng.choice([" ", "\n ", "\t"]).join(words))
        for words in texts
    ]


def test_query_matches_reference_sql(spark, given_folder):
    expected = query_documents(given_folder, statements.NEAR_DUPLICATES_SQL)
    assert_same_rows(
        collect_rows(queries.near_duplicates(spark, given_folder)), expected
    )


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"),
    [(4, 0.85, 1 << 19), (5, 0.8, 500), (1, 0.5, 500), (2, 1, 500)],
)
def test_components_match_brute_force_for_any_tile_size(
    spark, width, threshold, tile_shingles
):
    texts = generate_near_duplicates(random.Random(width))
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), width, threshold, tile_shingles=tile_shingles
    )
    assert_same_rows(
        [row[:4] for row in result_df.collect()],
        brute_force_clusters(texts, width, threshold),
    )


def test_threshold_is_inclusive_and_normalisation_is_ascii_only(spark):
    def build_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    texts = [
        build_text("a", 100),
        build_text("A", 85),
        build_text("b", 100),
        build_text("b", 84),
        "É",
        "é",
        "x\N{NO-BREAK SPACE}y",
        "x y",
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), width=1, threshold=0.85
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_handles_edge_case_rows(spark):
    docs_df = table(
        spark,
        [*EDGE_CASE_DOCUMENTS, (8, EDGE_CASE_DOCUMENTS[-1][1] + " more", "en", "a")],
    )
    singletons = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (5, 2, 5),
        (5, 1, 5),
        (None, 1, None),
        (6, 1, 6),
    ]
    duplicates = [(4, 1, 4), (4, 1, 4), (None, 1, 4), (7, 59_996, 7), (8, 59_997, 7)]
    assert_same_rows(
        [row[:3] for row in find_near_duplicates(docs_df).collect()],
        singletons + duplicates,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        [row[:4] for row in deduplicated_df.collect()],
        [EDGE_CASE_DOCUMENTS[i] for i in (0, 1, 2, 3, 5, 6, 7, 9, 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
