"""End-to-end tests for the CLI subcommands, in the order a user would run them."""

import pytest

from patentloom.cli import main
from patentloom.schemas import EXTRACT_LAYOUTS
from tests.samples import SMALL_REGISTER
from tests.support import collect_rows, write_rows_with_positions, write_tsv_extracts


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_load_update_and_query(spark, run, small_folder, tmp_path):
    tables_args = "--tables", tmp_path / "tables"
    assert "|patent_links|13|" in run(
        "load", small_folder, *tables_args, "--exports", tmp_path, "--keep-token", "NA"
    )
    assert "ShilongoNA1" in run("report", *tables_args, "--out", tmp_path / "reports")

    delta_extracts = {
        "patents": [("P9", "Cog", "2023-05-02")],
        "inventors": [],
        "assignees": [("P9", "C1", *[None] * 5)],
    }
    run(
        "update",
        write_tsv_extracts(tmp_path / "delivery", delta_extracts),
        *tables_args
    )
    assert "|1|2023|1|" in run("page", "trends", *tables_args, "--years", 2023, 2024)

    (tmp_path / "script.sql").write_text(
        "SELECT title FROM patents WHERE year = :year;"
    )
    assert "|Cog|" in run(
        "sql", tmp_path / "script.sql", *tables_args, "--set", "year", 2023
    )

    run("query", "top_companies", tmp_path / "tables", "--out", tmp_path / "result")
    assert collect_rows(spark.read.parquet(str(tmp_path / "result")))[0] == (
        "C1",
        "Acme",
        "US",
        "2",
        3,
    )


def test_stream(run, small_folder, tmp_path):
    (tmp_path / "patents").mkdir()
    write_rows_with_positions(
        tmp_path / "patents" / "first.parquet",
        EXTRACT_LAYOUTS["patents"].columns,
        SMALL_REGISTER["patents"],
    )
    command = "stream", "patent_load", "--inbox", tmp_path, "--out", tmp_path / "live"
    with pytest.raises(SystemExit, match="static extract of applications"):
        run(*command)
    assert "|P1|Widget|2017-03-02|2019-01-08|2019|" in run(
        *command, "--static", small_folder
    )


def test_update_rejects_full_load_extracts(run, small_folder, tmp_path):
    with pytest.raises(SystemExit, match="full load"):
        run("update", small_folder, "--tables", tmp_path)


def test_querying_before_load_exits_with_helpful_error(run, tmp_path):
    with pytest.raises(SystemExit, match="run the load first"):
        run("page", "overview", "--tables", tmp_path)
