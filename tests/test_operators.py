"""Tests that compare the generic operators with brute force, using low thresholds to trigger skew handling."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from patentloom.operators import pairs
from patentloom.operators.cleaning import keep_first, keep_last
from patentloom.operators.joins import skew_join
from patentloom.operators.neighbours import find_nearest_neighbours, build_unit_vectors
from patentloom.operators.ranking import top_k_per_group, with_ranks
from patentloom.operators.running import OrderedRows
from patentloom.operators.set_similarity import find_similar_sets
from patentloom.operators.spelling import build_one_edit_edges
from patentloom.plans.build import build_patent_links
from patentloom.session import create_literal_table
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_same_rows,
    brute_force_components,
    get_executed_plan,
    collect_rows,
    within_one_edit,
)

AGGRESSIVE_SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
}


@pytest.fixture(autouse=True)
def cluster_like(configure):
    configure(CLUSTER_LIKE_CONFIG)


def generate_random_sets(seed, count=40, universe=30):
    """Generate sets of widely varying sizes that share one hot element, including some near-duplicates."""
    rng = random.Random(seed)
    sizes = [universe, universe - 2, universe - 5, 0] + [
        rng.randint(1, 9) for _ in range(count)
    ]
    sets = [{"hot", *map(str, rng.sample(range(universe), size))} for size in sizes]
    sets += [original ^ {str(rng.randrange(universe))} for original in sets[::3]]
    return {f"s{i}": members for i, members in enumerate(sets)}


def create_membership_df(spark, sets):
    return create_literal_table(
        spark,
        [(name, item) for name, items in sets.items() for item in items],
        "g string, i string",
    )


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    rows = [
        ("k", 2, "b", None),
        ("k", 1, None, "x"),
        ("k", 3, None, None),
        ("", 4, "c", "y"),
        (None, 5, "d", "z"),
    ]
    df = create_literal_table(
        spark, rows, "key string, at int, u string, v string"
    ).repartition(3)
    assert_same_rows(
        collect_rows(keep_first(df, "key", "at")), [("k", None, "x"), ("", "c", "y")]
    )
    assert_same_rows(
        collect_rows(keep_last(df, "key", "at")), [("k", None, None), ("", "c", "y")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_other_side_is_aggregated(spark, configure, how):
    configure(AGGRESSIVE_SKEW_JOIN_CONFIG)
    facts_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "IF(id % 10 < 8, 0, id) AS key", "hash(id) AS payload"
    )
    totals_df = spark.range(10_000).selectExpr("id * 2 AS key").groupBy("key").count()
    plain_join_df = facts_df.join(totals_df, "key", how)
    skew_join_df = skew_join(facts_df, totals_df, "key", how)
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert_same_rows(collect_rows(skew_join_df), collect_rows(plain_join_df))


@pytest.mark.parametrize("crowded", ["inventor_id", "assignee_id"])
def test_patent_links_join_handles_inventor_or_assignee_skew(spark, configure, crowded):
    configure(AGGRESSIVE_SKEW_JOIN_CONFIG)

    def create_join_input(id_column):
        patent_id_expr = "IF(id % 10 < 8, 0, id)" if id_column == crowded else "id"
        return spark.range(0, 20_000, numPartitions=8).selectExpr(
            f"{patent_id_expr} AS patent_id", f"md5(string(id)) AS {id_column}"
        )

    plan = get_executed_plan(
        build_patent_links(
            create_join_input("inventor_id"), create_join_input("assignee_id")
        )
    )
    assert any("skew=true" in line and "Inner" in line for line in plan.splitlines())


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr(
        "id", "id % 2 AS g", "id div 10 AS v"
    )
    top_k_df = top_k_per_group(df, "g", "v", "id", 2)
    assert_same_rows(
        collect_rows(top_k_df),
        [(90, 0, 9, 1), (92, 0, 9, 2), (91, 1, 9, 1), (93, 1, 9, 2)],
    )
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(top_k_df).splitlines())
        if "WindowGroupLimit" in line
    )


def test_tied_rows_share_rank_and_leave_gaps(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaab"), rng.choice([0, 1, 1, 1, 2, 9])) for _ in range(200)]
    ranked_df = with_ranks(
        create_literal_table(spark, rows, "g string, n bigint"),
        "n",
        overall=(),
        at_home=("g",),
    )
    expected = [
        (
            g,
            n,
            1 + sum(m > n for _, m in rows),
            1 + sum(m > n and h == g for h, m in rows),
        )
        for g, n in rows
    ]
    assert_same_rows(collect_rows(ranked_df), expected)


def test_running_aggregates_accumulate_across_blocks(spark):
    rng = random.Random(3)
    values = [None] * 60 + [
        rng.choice([None, rng.randint(-50, 50)]) for _ in range(240)
    ]
    df = create_literal_table(
        spark,
        [(index**5, value) for index, value in enumerate(values)],
        "at bigint, v int",
    )
    ordered = OrderedRows.of(df, "at")
    assert ordered.blocks.select("_block").distinct().count() > 4
    result_df = (
        ordered.max_before("peak", F.col("v"))
        .sum_before("total", F.col("v"))
        .rows.orderBy("at")
    )
    prefixes = [
        [value for value in values[:index] if value is not None]
        for index in range(len(values))
    ]
    assert collect_rows(result_df.select("peak", "total")) == [
        (max(prefix, default=None), sum(prefix)) for prefix in prefixes
    ]


@pytest.mark.parametrize("tile", [4, 1000])
def test_group_pairs_are_generated_exactly_once(spark, tile):
    sets = generate_random_sets(4)
    membership_df = create_membership_df(spark, sets).withColumn(
        "carried", F.lit(None).cast("int")
    )
    expected = [
        (name, None, a, b)
        for name, items in sets.items()
        for a, b in itertools.combinations(sorted(items), 2)
    ]
    assert_same_rows(
        collect_rows(pairs.generate_group_pairs(membership_df, "g", "i", tile)),
        expected,
    )


@pytest.mark.parametrize(
    ("at_least", "tile"), [(1, 5), (2, 5), (3, 3), (3, 20), (3, 1000)]
)
def test_co_occurrence_counts_match_brute_force(spark, at_least, tile):
    sets = generate_random_sets(5)
    item_counts = Counter(item for items in sets.values() for item in items)
    pair_counts = Counter(
        pair
        for items in sets.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= at_least
    ]
    assert_same_rows(
        collect_rows(
            pairs.count_co_occurrences(
                create_membership_df(spark, sets), "g", "i", at_least, tile
            )
        ),
        expected,
    )


def test_frequent_pairs_are_counted_without_expanding_large_group(spark):
    """Enumerating all five billion pairs in the large group would take hours."""
    items_df = spark.range(100_000).toDF("i")
    membership_df = items_df.selectExpr(
        "explode(array(-1, i div 2, 100000 + i div 2)) AS g", "i"
    )
    pair_counts_df = pairs.count_co_occurrences(membership_df, "g", "i", at_least=3)
    assert collect_rows(pair_counts_df.groupBy(F.expr("b - a"), "shared").count()) == [
        (1, 3, 50_000)
    ]


@pytest.mark.parametrize(
    ("threshold", "min_shared", "piece"),
    [(0.5, 3, 1000), (0.5, 3, 4), (0.3, 1, 1000), (0.8, 2, 7)],
)
def test_similar_sets_match_brute_force(spark, threshold, min_shared, piece):
    sets = generate_random_sets(6, count=120, universe=90)
    all_pairs = itertools.combinations(sorted(sets), 2)
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in all_pairs
    )
    expected = [
        (a, b, n, n / union)
        for a, b, n, union in overlaps
        if n >= min_shared and n / union >= threshold
    ]
    assert len(expected) > 10
    assert_same_rows(
        collect_rows(
            find_similar_sets(
                create_membership_df(spark, sets),
                "g",
                "i",
                threshold,
                min_shared,
                piece,
            )
        ),
        expected,
    )


def test_element_shared_by_all_sets_generates_no_candidate_pairs(spark):
    """Joining on the shared element would produce five billion candidate pairs."""
    membership_df = spark.range(100_000).selectExpr(
        "id AS g", "explode(array(-1, id div 2, 100000 + id div 2)) AS i"
    )
    assert find_similar_sets(membership_df, "g", "i", 0.5, 3).count() == 50_000


def test_one_edit_edges_match_brute_force_connected_components(spark):
    rng = random.Random(7)
    texts = ["", "", "a"] + [
        "".join(rng.choices("ab:1é\U0001d400", k=rng.randint(3, 6))) for _ in range(300)
    ]
    rows = [
        (key, text, rng.choice(["US", "", "US:1"])) for key, text in enumerate(texts)
    ]
    matches = {
        (x[0], y[0])
        for x in rows
        for y in rows
        if x[2] == y[2] and within_one_edit(x[1], y[1])
    }
    df = create_literal_table(spark, rows, "id int, name string, land string")
    edges = collect_rows(build_one_edit_edges(df, "id", "name", "land"))
    assert len(edges) > 30
    assert set(edges) <= matches
    assert brute_force_components(range(len(rows)), edges) == brute_force_components(
        range(len(rows)), matches
    )


def test_one_edit_edges_compare_long_strings_in_full(spark):
    """Materializing every deletion variant of these strings would take sixty billion characters."""
    text = "".join(random.Random(8).choices("abcdef", k=100_000))
    rows = [(0, text, ""), (1, text[:-9] + text[-8:], ""), (2, text[:-2] + "xy", "")]
    edges_df = build_one_edit_edges(
        create_literal_table(spark, rows, "id int, name string, land string"),
        "id",
        "name",
        "land",
    )
    assert set(collect_rows(edges_df)) == {(1, 0)}


def test_nearest_neighbours_have_high_recall_with_small_window(spark):
    rng = np.random.default_rng(8)
    popularity = 1 / np.arange(1, 121)
    counts = np.zeros((4000, 120), dtype=int)
    for row, primary_feature in zip(
        counts, rng.choice(120, len(counts), p=popularity / popularity.sum())
    ):
        row[primary_feature] = rng.integers(1, 6)
        np.add.at(
            row, rng.choice(120, rng.integers(0, 5), p=popularity / popularity.sum()), 1
        )
    counts[:1300] = counts[-1]
    entries = [
        (int(key), str(feature), int(counts[key, feature]))
        for key, feature in np.argwhere(counts)
    ]
    vectors_df = build_unit_vectors(
        create_literal_table(spark, entries, "id int, feature string, n int"),
        "id",
        "feature",
        "n",
    )

    neighbours_by_id = defaultdict(list)
    for row in sorted(
        find_nearest_neighbours(vectors_df, "id", k=5, window=96).collect()
    ):
        neighbours_by_id[row.id].append(row)
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosine_matrix = unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))
    hits = 0
    for key, rows in neighbours_by_id.items():
        similarities = [row.similarity for row in rows]
        assert len({row.neighbour for row in rows} - {key}) == len(rows) <= 5
        assert similarities == sorted(similarities, reverse=True)
        assert np.allclose(
            similarities,
            cosine_matrix[key, [row.neighbour for row in rows]],
            rtol=0,
            atol=1e-12,
        )
        hits += sum(
            similarity >= np.sort(cosine_matrix[key])[-5] - 1e-9
            for similarity in similarities
        )
    assert hits >= 0.95 * 5 * len(unit_vectors)


def test_adjacent_vectors_are_compared_across_block_boundaries(spark):
    # Vectors are evenly spaced on an arc, so each one's two nearest neighbours are adjacent to it in every pass.
    angles = np.linspace(0.1, 0.7, 200).tolist()
    rows = [
        (key, [(float(np.cos(angle)), "x"), (float(np.sin(angle)), "y")])
        for key, angle in enumerate(angles)
    ]
    vectors_df = create_literal_table(
        spark, rows, "id int, vector array<struct<weight: double, feature: string>>"
    )
    neighbour_pairs = {
        (row.id, row.neighbour)
        for row in find_nearest_neighbours(vectors_df, "id", k=2, window=2).collect()
    }
    assert {
        (key, key + offset) for key in range(1, 199) for offset in (-1, 1)
    } - neighbour_pairs == set()
