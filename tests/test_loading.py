"""Tests that loads, exports and deliveries are idempotent, recover from failures and match a full rebuild."""

import csv
import io
import json
import shutil
from pathlib import Path

import pytest

from patentloom import (
    BuiltRegister,
    Extracts,
    StoredRegister,
    TableStore,
    open_register,
)
from patentloom.functions.text import MISSING_TOKENS
from patentloom.jobs import deliveries, derived, load
from patentloom.plans.audits import audit_constraints
from patentloom.queries import analyses, workflows
from patentloom.schemas import (
    EXTRACT_LAYOUTS,
    STORED_SCHEMAS,
    TABLE_SCHEMAS,
    build_string_schema,
)
from patentloom.session import create_literal_table
from patentloom.sources import batches
from patentloom.sources.exports import format_csv
from patentloom.sources.tsv import MissingColumnError
from tests.samples import SMALL_REGISTER, generate_messy_extracts
from tests.support import (
    assert_same_rows,
    query_reference_tables,
    collect_rows,
    write_parquet_extracts,
    write_tsv,
    write_tsv_extracts,
)


def assert_store_equals(store, register):
    for name in STORED_SCHEMAS:
        assert store.read(name).schema == STORED_SCHEMAS[name]
        parquet_df = store.spark.read.parquet(store.path(name))
        assert_same_rows(
            collect_rows(parquet_df.drop("delivery")),
            collect_rows(register.table(name).drop("delivery")),
        )


def read_exported_records(folder):
    records = []
    for part_file in Path(folder).glob("part-*"):
        with open(part_file, encoding="utf-8", newline="") as file:
            records += [tuple(record.values()) for record in csv.DictReader(file)]
    return records


@pytest.fixture
def history_and_delivery(spark, messy_folder):
    return Extracts.from_parquet(spark, messy_folder), Extracts.from_parquet(
        spark, messy_folder, "delta"
    )


def test_full_reload_of_two_deliveries_overwrites_tables_and_exports(
    spark, small_folder, history_and_delivery, tmp_path
):
    tables_dir = str(tmp_path / "tables")
    exports_dir = tmp_path / "exports"
    messy_extracts = generate_messy_extracts()
    load.run_load(spark, [small_folder], tables_dir, str(exports_dir))
    first_delivery = write_tsv_extracts(
        tmp_path / "z-first",
        {name: messy_extracts[f"raw_{name}"] for name in EXTRACT_LAYOUTS},
    )
    second_delivery = write_tsv_extracts(
        tmp_path / "a-second",
        {
            name: messy_extracts[f"delta_{name}"]
            for name in deliveries.INCREMENTAL_EXTRACTS
        },
    )
    store = load.run_load(
        spark, [first_delivery, second_delivery], tables_dir, str(exports_dir)
    )

    assert_store_equals(
        store, BuiltRegister(Extracts.followed_by(*history_and_delivery))
    )
    for name in load.EXPORTED_TABLES:
        expected = [
            tuple("" if cell is None else str(cell) for cell in row)
            for row in collect_rows(store.read(name))
        ]
        assert_same_rows(
            read_exported_records(exports_dir / f"clean_{name}.csv"), expected
        )


def test_invalid_delivery_writes_no_output(spark, tmp_path):
    delivery = write_tsv_extracts(
        tmp_path / "in",
        {name: SMALL_REGISTER[name] for name in list(EXTRACT_LAYOUTS)[:-1]},
    )
    output_dirs = str(tmp_path / "tables"), str(tmp_path / "exports")
    with pytest.raises(FileNotFoundError, match="citations"):
        load.run_load(spark, [delivery], *output_dirs)
    write_tsv(
        Path(delivery) / EXTRACT_LAYOUTS["citations"].file_name, ["patent_id"], []
    )
    with pytest.raises(MissingColumnError, match="citation_patent_id"):
        load.run_load(spark, [delivery], *output_dirs)
    assert not any(Path(folder).exists() for folder in output_dirs)


def test_empty_extracts_produce_table_schemas_and_csv_headers(spark, tmp_path):
    delivery = write_tsv_extracts(tmp_path / "in", dict.fromkeys(EXTRACT_LAYOUTS, ()))
    store = load.run_load(
        spark, [delivery], str(tmp_path / "tables"), str(tmp_path / "exports")
    )
    assert collect_rows(load.compute_table_metrics(store)) == [
        (name, 0, 0, 0, 0) for name in TABLE_SCHEMAS
    ]
    assert all(
        spark.read.parquet(store.path(name)).schema == schema
        for name, schema in TABLE_SCHEMAS.items()
    )
    (part_file,) = (tmp_path / "exports" / "clean_inventors.csv").glob("part-*")
    assert part_file.read_text() == "inventor_id,name,city,state,country\n"


def test_missing_value_tokens_are_configurable(spark, small_folder):
    extracts = Extracts.open(
        spark, small_folder, [token for token in MISSING_TOKENS if token != "NA"]
    )
    assert (
        BuiltRegister(extracts).inventors.filter("city = 'Windhoek'").first().country
        == "NA"
    )


@pytest.mark.parametrize("foreign", ["patents", "patents/notes.txt"])
def test_unmanaged_files_are_not_overwritten(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("keep")
    with pytest.raises(FileExistsError):
        TableStore(spark, str(tmp_path)).create_empty()
    assert (tmp_path / foreign).read_text() == "keep"


def test_reading_partially_written_table_raises(spark, tmp_path):
    (tmp_path / "patents" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="incomplete"):
        TableStore(spark, str(tmp_path)).read("patents")


def test_audit_counts_violations_in_stored_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.create_empty()
    rows = [
        (key, name, None, None, None)
        for key, name in [("I1", "Ann"), ("I1", None), (None, None)]
    ]
    store.append("inventors", spark.createDataFrame(rows, TABLE_SCHEMAS["inventors"]))
    violations = {
        check: count
        for check, count in collect_rows(audit_constraints(StoredRegister(store)))
        if count
    }
    assert violations == {"inventors_pk": 2, "inventors_name": 2}


def test_links_are_counted_without_being_materialized(spark, tmp_path):
    """The single patent in this test has ten billion inventor-assignee links."""
    ids = [str(i) for i in range(100_000)]
    folder = write_parquet_extracts(
        tmp_path,
        raw_inventors=[("P", key, None, None, None) for key in ids],
        raw_assignees=[("P", key, "Firm", None, None, None, None) for key in ids],
    )
    assert collect_rows(analyses.table_summary(spark, folder)) == [
        (0, 0, 100_000, 10**10)
    ]
    violations = {
        check: count
        for check, count in collect_rows(
            audit_constraints(open_register(spark, folder))
        )
        if count
    }
    assert violations == {"links_patent_fk": 10**10, "links_inventor_fk": 10**10}


def test_delivery_is_idempotent_and_matches_full_rebuild(
    history_and_delivery, tmp_path
):
    history, delivery = history_and_delivery
    store = load.store_tables(history, str(tmp_path))
    stored_files = set(tmp_path.glob("*/part-*")) - set(tmp_path.glob("patent_links/*"))
    deliveries.merge_new_entities(store, delivery)
    for _ in range(2):
        deliveries.apply_delivery(store, delivery)
    assert_store_equals(store, BuiltRegister(history.followed_by(delivery)))
    assert stored_files <= set(tmp_path.glob("*/part-*"))

    assert_store_equals(
        load.store_tables(history, str(tmp_path)), BuiltRegister(history)
    )


def test_uncommitted_files_from_killed_delivery_are_ignored(
    history_and_delivery, tmp_path
):
    history, delivery = history_and_delivery
    store = load.store_tables(history, str(tmp_path))
    task_dir = "_temporary/0/task_202001010000_0001_m_000000"
    for table in ("patents", "credits", "patent_links"):
        (tmp_path / table / task_dir).mkdir(parents=True)
        shutil.copy(
            next((tmp_path / table).glob("part-*")),
            tmp_path / table / task_dir / "part-stale.parquet",
        )
    deliveries.apply_delivery(store, delivery)
    assert_store_equals(store, BuiltRegister(history.followed_by(delivery)))


def test_delivery_can_be_retried_after_interrupted_bridge_table_overwrite(
    history_and_delivery, tmp_path
):
    history, delivery = history_and_delivery
    store = load.store_tables(history, str(tmp_path))
    deliveries.refresh_patent_links(store, delivery)
    for file in [
        *tmp_path.glob("patent_links/part-*"),
        tmp_path / "patent_links" / "_SUCCESS",
    ]:
        file.unlink()
    deliveries.apply_delivery(store, delivery)
    assert_store_equals(store, BuiltRegister(history.followed_by(delivery)))


def test_published_reports_are_valid_csv_and_json(spark, messy_folder):
    files = dict(workflows.publish_report_files(spark, messy_folder).collect())
    ranking_sql = (
        "SELECT company, country, total_patents FROM ranked_companies ORDER BY position"
    )
    ranked_companies = query_reference_tables(messy_folder, ranking_sql)
    records = list(csv.reader(io.StringIO(files["top_companies.csv"], newline="")))
    assert len(files) == 7
    assert records[1:] == [
        [name, country or "", str(patents)]
        for name, country, patents in ranked_companies[:10]
    ]
    document = json.loads(files["patent_report.json"])
    assert [entry["name"] for entry in document["top_companies"]] == [
        name for name, *_ in ranked_companies[:10]
    ]
    assert (
        format_csv([["a b", 'say "x"', "c,d", "e\rf", "", None, 0.0001]])
        == 'a b,"say ""x""","c,d","e\rf",,,0.0001\n'
    )


def test_delivery_with_non_incremental_extracts_is_rejected(
    spark, history_and_delivery, tmp_path
):
    history, _ = history_and_delivery
    with pytest.raises(ValueError, match="full load"):
        deliveries.apply_delivery(TableStore(spark, str(tmp_path)), history)


def test_quarantine_preserves_raw_values(spark, small_folder, tmp_path):
    quarantine_df = derived.quarantine_rejected_rows(
        Extracts.open(spark, small_folder), str(tmp_path)
    )
    assert collect_rows(
        quarantine_df.filter("source = 'raw_patents'")
        .orderBy("file_pos")
        .select("reason", "cells")
    ) == [
        (
            "duplicate_id",
            {
                "patent_id": "P1",
                "patent_title": "Duplicate",
                "patent_date": "2001-01-02",
            },
        ),
        (
            "missing_id",
            {"patent_id": "", "patent_title": "No key", "patent_date": "2020-01-07"},
        ),
    ]


def test_keyed_table_handles_batch_replays_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FULL_BATCH_INTERVAL", 3)
    table = batches.KeyedTable(
        spark, str(tmp_path), build_string_schema("key", "value"), "key"
    )
    assert collect_rows(table.read()) == []
    changes = ["a1 a2 b1 c1", "a3", "a4 b2", "d1", "b3 b3"]
    expected = ["a1 a2 b1 c1", "a3 b1 c1", "a4 b2 c1", "a4 b2 c1 d1", "a4 b3 b3 c1 d1"]
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.write(
            create_literal_table(
                spark, changes[batch_id].split(), "key string, value string"
            ),
            batch_id,
        )
        assert (
            sorted(map("".join, collect_rows(table.read())))
            == expected[batch_id].split()
        )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_json_report_lists_top_entries_in_rank_order(spark, folder):
    def query_top_rows(columns, table, limit):
        return query_reference_tables(
            folder, f"SELECT {columns} FROM {table} ORDER BY position LIMIT {limit}"
        )

    (document,) = workflows.report_json_document(spark, folder).collect()
    assert document.summary == tuple(
        len(query_reference_tables(folder, f"FROM {name}"))
        for name in load.EXPORTED_TABLES
    )
    assert document.top_inventors == query_top_rows(
        "position, inventor, country, total_patents", "ranked_inventors", 10
    )
    assert document.top_companies == query_top_rows(
        "position, company, country, total_patents", "ranked_companies", 10
    )
    country_columns = "country, total_patents, total_inventors, round(share_pct, 4)"
    assert document.top_countries == query_top_rows(
        country_columns, "ranked_countries", 15
    )
    assert document.yearly_trends == query_top_rows(
        "year, total_patents", "report_years", 35
    )
    assert document.top_categories == query_top_rows(
        "mainclass_id, patents", "ranked_categories", 10
    )
