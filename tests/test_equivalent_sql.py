"""Tests that every query handles empty input and matches its equivalent SQL statement, if it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patentloom import Extracts
from patentloom.cli import get_named_queries
from patentloom.equivalent_sql import get_equivalent_statements
from patentloom.jobs.load import store_tables
from patentloom.queries import analyses
from tests.support import assert_matches_sql

QUERIES = get_named_queries()
STATEMENTS = get_equivalent_statements()

EMPTY_INPUT_ROW_COUNTS = {
    "table_summary": 1,
    "audit_constraints": 10,
    "raw_column_profile": 27,
    "dashboard_pages": 4,
    "report_json_document": 1,
    "publish_report_files": 7,
    "approx_year_range_totals": 1225,
}

# Integer columns exempt from the zero-count check because they hold a position or are null by definition.
NON_COUNT_COLUMNS = {
    "dashboard_pages": {"position", "total_inventors"},
    "raw_column_profile": {"max_length"},
}


@pytest.fixture(scope="module")
def stored_folder(spark, messy_folder, tmp_path_factory):
    return store_tables(
        Extracts.open(spark, messy_folder), str(tmp_path_factory.mktemp("tables"))
    ).root


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected test case to a future. Queries this small are latency-bound, so they run concurrently."""

    def run_query(name, folder):
        result_df = QUERIES[name](spark.newSession(), folder)
        return dict(result_df.dtypes), result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, data): pool.submit(
                run_query, name, request.getfixturevalue(f"{data}_folder")
            )
            for name, data in ((case["name"], case["data"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["given", "messy"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_equivalent_sql(request, results, name, data):
    dtypes, rows = results[name, data].result()
    assert_matches_sql(
        list(dtypes), rows, request.getfixturevalue(f"{data}_folder"), STATEMENTS[name]
    )


@pytest.mark.parametrize("data", ["stored"])
@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if hasattr(analyses, name)]
)
def test_analysis_on_stored_tables_matches_sql_on_extracts(
    results, messy_folder, name, data
):
    dtypes, rows = results[name, data].result()
    assert_matches_sql(list(dtypes), rows, messy_folder, STATEMENTS[name])


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows_or_zero_counts(results, name, data):
    dtypes, rows = results[name, data].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    count_columns = {
        column for column, dtype in dtypes.items() if dtype == "bigint"
    } - NON_COUNT_COLUMNS.get(name, set())
    assert all(row[column] == 0 for row in rows for column in count_columns)
