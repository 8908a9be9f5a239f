"""Helpers for writing test extracts, querying them with DuckDB and comparing results."""

import csv
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentloom.equivalent_sql import with_loaded_tables
from patentloom.schemas import EXTRACT_LAYOUTS

PARQUET_TABLES = {
    **{f"raw_{name}": layout.columns for name, layout in EXTRACT_LAYOUTS.items()},
    **{
        f"delta_{name}": EXTRACT_LAYOUTS[name].columns
        for name in ("patents", "inventors", "assignees")
    },
    "tsv_records": ("file_name", "record_text"),
}

# Force small inputs to execute like large ones, with shuffle joins and many partitions.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_rows_with_positions(path, columns, rows, first=0):
    """Write rows to Parquet in reverse, with gaps in ``file_pos``, so readers must order by that column."""
    schema = pa.schema(
        [("file_pos", pa.int64()), *((name, pa.string()) for name in columns)]
    )
    records = [
        dict(zip(schema.names, (7 * index, *row), strict=True))
        for index, row in enumerate(rows, first)
    ]
    pq.write_table(pa.Table.from_pylist(records[::-1], schema), path)


def write_parquet_extracts(folder, **tables):
    """Write every Parquet extract, using an empty table for any not provided."""
    for name, columns in PARQUET_TABLES.items():
        write_rows_with_positions(
            Path(folder) / f"{name}.parquet", columns, tables.get(name, [])
        )
    return str(folder)


def write_tsv(path, header, rows, **dialect):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(
            file, delimiter="\t", **{"lineterminator": "\n", **dialect}
        ).writerows([header, *rows])
    return str(path)


def write_tsv_extracts(folder, extracts):
    for name, rows in extracts.items():
        write_tsv(
            Path(folder) / EXTRACT_LAYOUTS[name].file_name,
            EXTRACT_LAYOUTS[name].columns,
            rows,
        )
    return str(folder)


def run_duckdb(folder, statement):
    connection = duckdb.connect()
    for name in PARQUET_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.execute(statement)


def query_reference_tables(folder, query):
    """Query the loaded tables as built by DuckDB, independently of the Spark implementation."""
    return run_duckdb(folder, with_loaded_tables(query)).fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row):
        return [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(columns, rows, folder, statement):
    result = run_duckdb(folder, statement)
    assert columns == [column[0] for column in result.description]
    assert_same_rows(map(_as_tuples, rows), map(_as_tuples, result.fetchall()))


def _as_tuples(value):
    """Convert nested values to tuples, since Spark returns structs as Rows and DuckDB returns them as dicts."""
    if isinstance(value, dict):
        return _as_tuples(list(value.values()))
    return tuple(map(_as_tuples, value)) if isinstance(value, (list, tuple)) else value


def brute_force_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def within_one_edit(a, b):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def shuffling_less_than(spark, limit):
    """Assert that the block leaves fewer than ``limit`` bytes of new shuffle files."""
    local_dirs = [
        Path(folder.getPath())
        for folder in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            file for folder in local_dirs for file in folder.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert shuffle_bytes < limit, f"{shuffle_bytes} bytes were shuffled"
