"""Test that each streaming job matches its batch equivalent after uneven micro-batches, a restart and a batch replay."""

import os
from collections import defaultdict
from pathlib import Path

import pytest

from patentloom import Extracts
from patentloom.schemas import EXTRACT_LAYOUTS
from patentloom.streaming.citations import CitationCounts
from patentloom.streaming.entities import CompanyTotals, LocationUpsert, PatentLinks
from patentloom.streaming.grants import LateGrants, PatentLoad, YearlyTrends
from tests.samples import generate_messy_extracts
from tests.support import (
    assert_same_rows,
    query_reference_tables,
    collect_rows,
    write_rows_with_positions,
)


class Feed:
    """Simulates a streaming source by writing a messy extract incrementally as Parquet files."""

    def __init__(self, inbox, extract):
        self.folder = inbox / extract
        self.extract = extract
        self.folder.mkdir()
        self.rows = generate_messy_extracts()[f"raw_{extract}"]
        self.sent = 0

    def send_up_to(self, fraction):
        end = int(len(self.rows) * fraction)
        path = self.folder / f"{self.sent}.parquet"
        write_rows_with_positions(
            path,
            EXTRACT_LAYOUTS[self.extract].columns,
            self.rows[self.sent : end],
            first=self.sent,
        )
        os.utime(path, (1_600_000_000 + end,) * 2)
        self.sent = end


@pytest.fixture
def run(spark, tmp_path, messy_folder):
    """Run a job over all of its input, simulating a crash just before the second micro-batch is committed."""

    def run_job(job_cls):
        feeds = [Feed(tmp_path, extract) for extract in job_cls.feeds]

        def ingest(*fractions):
            for feed in feeds:
                for fraction in fractions:
                    feed.send_up_to(fraction)
            job = job_cls(spark, str(tmp_path / "job"))
            job.run(
                str(tmp_path), Extracts.open(spark, messy_folder), files_per_batch=1
            )
            return job

        assert ingest(0.1, 0.6).read().count() > 0
        for commits_dir in Path(tmp_path, "job", "checkpoints").glob("*/commits"):
            for name in ("1", ".1.crc"):
                (commits_dir / name).unlink()
        return ingest(1.0)

    return run_job


def test_patent_load(run, messy_folder):
    job = run(PatentLoad)
    assert_same_rows(
        collect_rows(job.read()), query_reference_tables(messy_folder, "FROM patents")
    )


def test_yearly_trends(run, messy_folder):
    expected = query_reference_tables(
        messy_folder, "SELECT year, total_patents FROM report_years"
    )
    assert_same_rows(collect_rows(run(YearlyTrends).read()), expected)


def test_late_grants(run, messy_folder):
    grant_dates_sql = (
        "SELECT file_pos, grant_date FROM patent_rows WHERE grant_date IS NOT NULL"
    )
    rows = sorted(query_reference_tables(messy_folder, grant_dates_sql))
    delays_by_month = defaultdict(list)
    max_grant_date = rows[0][1]
    for _, grant_date in rows:
        max_grant_date = max(max_grant_date, grant_date)
        delays_by_month[grant_date.replace(day=1)].append(
            (max_grant_date - grant_date).days
        )
    expected = [
        (month, len(delays), sum(delay > 28 for delay in delays), max(delays))
        for month, delays in delays_by_month.items()
    ]
    assert_same_rows(collect_rows(run(LateGrants).read()), expected)


def test_location_upsert(run, messy_folder):
    version_counts_sql = "SELECT location_id, count(*) FROM location_rows GROUP BY 1"
    expected = query_reference_tables(
        messy_folder, f"FROM locations JOIN ({version_counts_sql}) USING (location_id)"
    )
    assert_same_rows(collect_rows(run(LocationUpsert).read()), expected)


def test_company_totals(run, messy_folder):
    job = run(CompanyTotals)
    expected = query_reference_tables(
        messy_folder, "SELECT company_id, company, total_patents FROM ranked_companies"
    )
    assert_same_rows(collect_rows(job.read()), expected)


def assert_stored_bridge_matches(job, messy_folder):
    expected = query_reference_tables(messy_folder, "FROM patent_links")
    assert_same_rows(collect_rows(job.read()), expected)
    assert_same_rows(
        collect_rows(
            job.spark.read.parquet(f"{job.folder}/patent_links").drop("bucket")
        ),
        expected,
    )


def test_patent_links(run, messy_folder):
    assert_stored_bridge_matches(run(PatentLinks), messy_folder)


@pytest.mark.parametrize(
    "order",
    [PatentLinks.feeds, PatentLinks.feeds[::-1]],
    ids=["owners last", "owners first"],
)
def test_bridge_table_is_independent_of_feed_arrival_order(
    spark, tmp_path, messy_folder, order
):
    job = PatentLinks(spark, str(tmp_path / "job"))
    for feed in [Feed(tmp_path, extract) for extract in order]:
        feed.send_up_to(1.0)
        job.run(str(tmp_path))
    assert_stored_bridge_matches(job, messy_folder)


def test_micro_batch_rewrites_only_affected_link_buckets(spark, tmp_path):
    job = PatentLinks(spark, str(tmp_path / "job"))
    feeds = [Feed(tmp_path, extract) for extract in PatentLinks.feeds]
    files_by_batch = []
    for batch_id, patent_numbers in enumerate([range(0, 2_000_000, 100_000), [7]]):
        rows = [
            (f"{patent_number:08}", "I", None, None, None)
            for patent_number in patent_numbers
        ]
        write_rows_with_positions(
            feeds[0].folder / f"{batch_id}.parquet",
            EXTRACT_LAYOUTS["inventors"].columns,
            rows,
        )
        job.run(str(tmp_path))
        files_by_batch.append(set(job.read().inputFiles()))
    assert job.read().count() == 21 and len(
        files_by_batch[0] - files_by_batch[1]
    ) == 1 < len(files_by_batch[0])


def test_citation_counts(run, messy_folder):
    citations = query_reference_tables(messy_folder, "FROM citations")
    citing_by_cited = defaultdict(list)
    for citing, cited, _ in citations:
        citing_by_cited[cited].append(citing)
    expected = [
        (cited, len(ids), len(set(ids) - {None, cited}))
        for cited, ids in citing_by_cited.items()
        if cited is not None
    ]
    job = run(CitationCounts)
    assert_same_rows(collect_rows(job.read()), expected)
    assert_same_rows(collect_rows(job.read_citations()), citations)
