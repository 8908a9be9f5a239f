"""Tests that shuffle volume, storage size and per-task data stay proportional to the input."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from patentloom import TableStore, open_register, sizing
from patentloom.graph import paths
from patentloom.graph.pagerank import pagerank
from patentloom.jobs.leaderboards import Leaderboards
from patentloom.models import title_classes
from patentloom.operators.pairs import count_co_occurrences
from patentloom.plans import audits
from patentloom.plans.citations import company_citation_flows
from patentloom.plans.disruption import disruption_index
from patentloom.session import create_literal_table
from patentloom.sources.files import get_input_bytes
from tests.support import (
    assert_same_rows,
    collect_rows,
    shuffling_less_than,
    write_parquet_extracts,
)


def test_title_classifier_does_not_replicate_common_word_weights_per_title(
    spark, monkeypatch
):
    monkeypatch.setattr(title_classes, "TITLES_PER_BLOCK", 3000)
    patents_df = spark.range(10_000).selectExpr(
        "string(id) AS patent_id",
        "concat('Method w', id % 300) AS title",
        "md5(string(id % 300)) AS lead_class",
    )
    classifier = title_classes.TitleClassifier.fit(patents_df)
    with shuffling_less_than(spark, 3_000_000):
        assert (
            classifier.predict(patents_df)
            .filter("predicted_class = lead_class")
            .count()
            == 10_000
        )


def test_disruption_index_does_not_shuffle_patent_pairs_sharing_a_reference(
    spark, tmp_path
):
    citation_counts = {"hub": 1600, "other": 1500}
    citations = [
        (cited, day) for cited, count in citation_counts.items() for day in range(count)
    ]
    folder = write_parquet_extracts(
        tmp_path,
        raw_patents=[
            (f"{cited}{day}", None, str(date(2000, 1, 1) + timedelta(day)))
            for cited, day in citations
        ],
        raw_citations=[(f"{cited}{day}", cited, None) for cited, day in citations],
    )
    with shuffling_less_than(spark, 2_000_000):
        rows = collect_rows(disruption_index(open_register(spark, folder), hubs=1))
    assert_same_rows(
        rows,
        [
            (
                f"{c}{d}",
                0,
                0,
                citation_counts[c] - d - 1,
                0.0 if d + 1 < citation_counts[c] else None,
            )
            for c, d in citations
        ],
    )


@pytest.fixture
def outgrown_register(spark, tmp_path, configure, monkeypatch):
    """Return a synthetic register large enough to need several tasks, in a session with one shuffle partition."""
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        }
    )
    monkeypatch.setattr(sizing, "TASK_BYTES", 8192)
    inventors = [(f"P{i}", f"I{i}", "Ann", "Lee", None) for i in range(2000)]
    return open_register(
        spark, write_parquet_extracts(tmp_path, raw_inventors=inventors)
    )


def test_audit_scales_partitions_with_input_and_restores_session_config(
    spark, outgrown_register
):
    original_conf = spark.conf.getAll
    audit_df = audits.audit_constraints(outgrown_register)
    assert collect_rows(audit_df.filter("violations > 0")) == [
        ("links_patent_fk", 2000)
    ]
    assert (
        max(spark.read.parquet(file).count() for file in audit_df.inputFiles()) < 1000
    )
    assert spark.conf.getAll == original_conf


def test_orphan_ids_are_distributed_across_partitions(outgrown_register):
    orphans_df = audits.orphan_ids(outgrown_register)
    assert_same_rows(
        collect_rows(orphans_df),
        [("links_patent_fk", f"P{i}", 1, False) for i in range(2000)],
    )
    assert (
        max(
            Counter(
                collect_rows(
                    orphans_df.selectExpr("spark_partition_id()", "input_file_name()")
                )
            ).values()
        )
        < 1000
    )


@pytest.mark.parametrize(
    "switch",
    ["spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"],
)
def test_orphan_ids_are_distributed_without_aqe_coalescing(
    spark, outgrown_register, configure, switch
):
    configure({switch: "false"})
    original_conf = spark.conf.getAll
    orphans_df = audits.orphan_ids(outgrown_register)
    assert_same_rows(
        collect_rows(orphans_df),
        [("links_patent_fk", f"P{i}", 1, False) for i in range(2000)],
    )
    assert (
        max(spark.read.parquet(file).count() for file in orphans_df.inputFiles()) < 1000
    )
    assert spark.conf.getAll == original_conf


def test_chain_depths_propagate_across_periods(spark, monkeypatch):
    monkeypatch.setattr(paths, "MIN_PERIOD_EDGES", 25)
    rng = random.Random(5)
    edges = [
        (src, dst)
        for dst in range(4, 48)
        for src in rng.sample(range(dst), 1 + dst % 3)
    ]
    depths = Counter()
    for src, dst in edges:
        depths[dst] = max(depths[dst], depths[src] + 1)
    dated_edges_df = create_literal_table(spark, edges, "s int, t int").selectExpr(
        "*", "date_from_unix_date(s) AS since", "date_from_unix_date(t) AS until"
    )
    assert_same_rows(
        collect_rows(
            paths.longest_dated_chains(dated_edges_df, "s", "t", "since", "until")
        ),
        depths.items(),
    )


def test_infrequent_pairs_are_not_shuffled_as_rows(spark):
    """Groups are the rows, columns and diagonals of a square grid, so any two cells co-occur at most once."""
    groups_expr = (
        "explode(array(id % 100, 100 + id div 100, 200 + (id + id div 100) % 100)) AS g"
    )
    with shuffling_less_than(spark, 12_000_000):
        assert (
            count_co_occurrences(
                spark.range(10_000).selectExpr(groups_expr, "id"), "g", "id", at_least=3
            ).count()
            == 0
        )


def test_stored_tables_compress_below_raw_id_size(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(
        "lead_classes",
        spark.range(20_000).selectExpr(
            "md5(string(id)) AS patent_id", "'417' AS lead_class"
        ),
    )
    assert store.read("lead_classes").count() == 20_000
    assert get_input_bytes(store.read("lead_classes")) < 0.7 * 32 * 20_000


def test_pagerank_does_not_shuffle_long_ids_every_iteration(spark):
    def build_long_id_expr(id_expr):
        return f"array_join(transform(sequence(1, 16), part -> sha2(concat({id_expr}, '-', part), 256)), '')"

    ring_edges_df = spark.range(1000).selectExpr(
        f"{build_long_id_expr('id')} AS s",
        f"{build_long_id_expr('(id + 1) % 1000')} AS t",
    )
    with shuffling_less_than(spark, 6_000_000):
        scores_df = pagerank(ring_edges_df, "s", "t", iterations=5)
    assert [row.score for row in scores_df.collect()] == pytest.approx([0.001] * 1000)


def test_leaderboard_aggregation_is_distributed_across_tasks(
    spark, outgrown_register, tmp_path
):
    Leaderboards(outgrown_register, str(tmp_path / "boards")).create()
    stored_df = spark.read.parquet(str(tmp_path / "boards"))
    assert collect_rows(stored_df.groupBy("entry.board", "patents").count()) == [
        ("inventor", 1, 2000)
    ]
    assert (
        max(Counter(collect_rows(stored_df.selectExpr("input_file_name()"))).values())
        < 1000
    )


def test_citation_flows_do_not_shuffle_company_ids_per_citation(spark, tmp_path):
    # Synthetic IDs long enough that shuffle compression cannot remove repeated values.
    citing_id, cited_id = (
        random.Random(seed).randbytes(20_000).hex() for seed in range(2)
    )
    owner_by_patent = {
        f"{prefix}{i}": key
        for prefix, key in (("A", citing_id), ("B", cited_id))
        for i in range(10)
    }
    unassigned_patents = [f"X{i}" for i in range(2000)]
    folder = write_parquet_extracts(
        tmp_path,
        raw_inventors=[(patent, "I", None, None, None) for patent in owner_by_patent],
        raw_assignees=[
            (patent, key, "Firm", None, None, "2", None)
            for patent, key in owner_by_patent.items()
        ],
        raw_citations=[
            ("A0", patent, None) for patent in ["B0", "B1", *unassigned_patents]
        ],
    )
    with shuffling_less_than(spark, 20_000_000):
        assert collect_rows(company_citation_flows(open_register(spark, folder))) == [
            (citing_id, cited_id, 2, 2, 100.0)
        ]
