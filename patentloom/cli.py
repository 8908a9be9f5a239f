"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from patentloom.functions.dates import REPORT_YEARS, YearRange
from patentloom.functions.text import MISSING_TOKENS
from patentloom.jobs import dashboard, deliveries, load, report, scripts
from patentloom.queries import analyses, tables, workflows
from patentloom.register import StoredRegister
from patentloom.session import build_session
from patentloom.sources.extracts import Extracts
from patentloom.sources.store import TableStore
from patentloom.streaming.citations import CitationCounts
from patentloom.streaming.entities import CompanyTotals, LocationUpsert, PatentLinks
from patentloom.streaming.grants import LateGrants, PatentLoad, YearlyTrends

Query = Callable[[SparkSession, str], DataFrame]

STREAM_JOBS = {
    "patent_load": PatentLoad,
    "yearly_trends": YearlyTrends,
    "late_grants": LateGrants,
    "location_upsert": LocationUpsert,
    "company_totals": CompanyTotals,
    "patent_links": PatentLinks,
    "citation_counts": CitationCounts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, exit with an error message instead of a traceback."""
    arguments = build_parser().parse_args(argv)
    spark = build_session()
    try:
        arguments.run(spark, arguments)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"patentloom: {error}") from error


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of ``patentloom.queries``, keyed by name."""
    return {
        name: function
        for module in (tables, analyses, workflows)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. The parsed arguments expose the selected handler as ``run``."""
    store_options, cleaning_options, display_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    store_options.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="the folder of the stored tables",
    )
    cleaning_options.add_argument(
        "--keep-token",
        action="append",
        default=[],
        metavar="TEXT",
        help="do not read TEXT as missing",
    )
    display_options.add_argument(
        "--rows", type=int, default=50, help="how many rows to show (default 50)"
    )

    parser = argparse.ArgumentParser(
        prog="patentloom", description="Load and analyse a patent register."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command("load", _load, store_options, cleaning_options)
    command.add_argument(
        "deliveries",
        nargs="+",
        metavar="DELIVERY",
        help="folders of extracts, oldest first",
    )
    command.add_argument(
        "--exports",
        required=True,
        metavar="FOLDER",
        help="where the clean CSV exports go",
    )

    command = add_command("update", _update, store_options, cleaning_options)
    command.add_argument(
        "delivery", metavar="DELIVERY", help="the folder of the new delivery"
    )

    command = add_command("stream", _stream, display_options)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "--inbox",
        required=True,
        metavar="FOLDER",
        help="has a folder of Parquet files per feed",
    )
    command.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="where the job keeps its table and state",
    )
    command.add_argument(
        "--static",
        metavar="DELIVERY",
        help="has the static extracts, if the job needs any",
    )
    command.add_argument(
        "--interval",
        help='keep running and look for new files this often, such as "10 minutes"',
    )

    command = add_command("report", _report, store_options)
    command.add_argument(
        "--out", required=True, metavar="FOLDER", help="where the reports go"
    )

    command = add_command("page", _page, store_options, display_options)
    command.add_argument("page", choices=dashboard.PAGES)
    command.add_argument(
        "--top", type=int, default=10, metavar="N", help="the length of a leader list"
    )
    command.add_argument(
        "--years", type=int, nargs=2, default=REPORT_YEARS, metavar=("FIRST", "LAST")
    )

    command = add_command("sql", _sql, store_options, display_options)
    command.add_argument(
        "script", nargs="?", type=Path, help="a file of SQL statements"
    )
    command.add_argument(
        "--set",
        action="append",
        nargs=2,
        default=[],
        metavar=("NAME", "VALUE"),
        help="bind :NAME",
    )

    command = add_command("query", _query, display_options)
    command.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    command.add_argument(
        "folder",
        metavar="FOLDER",
        help="raw extracts or, for most analyses, stored tables",
    )
    command.add_argument(
        "--out",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    command.epilog = "queries:" + "".join(
        f"\n  {name:30}{query.__doc__}" for name, query in get_named_queries().items()
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def _get_missing_tokens(arguments: argparse.Namespace) -> list[str]:
    return [token for token in MISSING_TOKENS if token not in arguments.keep_token]


def _open_stored_register(
    spark: SparkSession, arguments: argparse.Namespace
) -> StoredRegister:
    return StoredRegister(TableStore(spark, arguments.tables))


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the tables and the clean CSV exports from raw extracts."""
    store = load.run_load(
        spark,
        arguments.deliveries,
        arguments.tables,
        arguments.exports,
        _get_missing_tokens(arguments),
    )
    load.compute_table_metrics(store).show(truncate=False)


def _update(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply an incremental delivery of patents, inventors and assignees to the stored tables."""
    delivery = Extracts.open(spark, arguments.delivery, _get_missing_tokens(arguments))
    deliveries.apply_delivery(TableStore(spark, arguments.tables), delivery)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest new files from a streaming job's feeds and show its current result."""
    job = STREAM_JOBS[arguments.job](spark, arguments.out, arguments.interval)
    job.run(
        arguments.inbox,
        Extracts.open(spark, arguments.static) if arguments.static else None,
    )
    job.read().show(arguments.rows, truncate=False)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the CSV and JSON reports and print their metrics."""
    print(
        report.format_report(
            report.run_report(_open_stored_register(spark, arguments), arguments.out)
        )
    )


def _page(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the data for one dashboard page."""
    settings = dashboard.PageSettings(arguments.top, YearRange(*arguments.years))
    dashboard.build_page_rows(
        _open_stored_register(spark, arguments), arguments.page, settings
    ).show(arguments.rows, truncate=False)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a SQL script against the stored tables, by default the seven standard analyses."""
    script = (
        arguments.script.read_text("utf-8")
        if arguments.script
        else scripts.get_standard_script()
    )
    for result in scripts.run_script(
        _open_stored_register(spark, arguments), script, dict(arguments.set)
    ):
        result.show(arguments.rows, truncate=False)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query on stored tables or on raw extracts."""
    result = get_named_queries()[arguments.name](spark, arguments.folder)
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show(arguments.rows, truncate=False)
