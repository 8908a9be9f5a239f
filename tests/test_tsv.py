"""Tests for the TSV reader. The malformed records are synthetic."""

import csv
import random

import pytest
from pyspark.errors import SparkRuntimeException

from patentloom.sources.tsv import MissingColumnError, read_tsv
from tests.samples import EDGE_CASE_TEXTS
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    get_executed_plan,
    collect_rows,
    write_tsv,
)


@pytest.fixture(params=["whole", "split"])
def read(request, spark, configure):
    """Read the rows of a path in file order, as one split or in splits of a few hundred bytes."""
    if request.param == "split":
        configure(
            {
                "spark.sql.files.maxPartitionBytes": "300",
                "spark.sql.files.openCostInBytes": "0",
                **CLUSTER_LIKE_CONFIG,
            }
        )

    def read_rows(path, columns=("a", "b"), **kwargs):
        return collect_rows(
            read_tsv(spark, str(path), columns, **kwargs)
            .orderBy("file_pos")
            .drop("file_pos")
        )

    return read_rows


@pytest.fixture
def file_with(tmp_path):
    def write_file(text):
        path = tmp_path / "extract.tsv"
        path.write_bytes(text.encode())
        return path

    return write_file


@pytest.mark.parametrize(
    "dialect", [{}, {"quoting": csv.QUOTE_ALL, "lineterminator": "\r\n"}]
)
def test_arbitrary_text_round_trips(read, tmp_path, dialect):
    rng = random.Random(1)
    values = EDGE_CASE_TEXTS + [
        "".join(rng.choices('x\t\n\n"" ', k=rng.randint(0, 5))) for _ in range(200)
    ]
    rows = [tuple(rng.choices(values, k=3)) for _ in range(400)] + [
        ("long", "line\n" * 300 + '"' * 20_000, "")
    ]
    assert (
        read(write_tsv(tmp_path / "extract.tsv", "abc", rows, **dialect), "abc") == rows
    )


def test_preserves_order_of_single_line_records(read, tmp_path):
    rows = [(str(i), "x" * (i % 7)) for i in range(500)]
    assert read(write_tsv(tmp_path / "extract.tsv", "ab", rows)) == rows


def test_ragged_and_blank_records(read, file_with):
    path = file_with(
        "\N{ZERO WIDTH NO-BREAK SPACE}b\tother\ta\n1\n\n   \n2\tx\t3\tsurplus\n\t\t\n4\ty\t5"
    )
    assert read(path) == [(None, "1"), ("3", "2"), ("", ""), ("5", "4")]


def test_unescaped_quotes_and_backslashes_are_literal(read, file_with):
    path = file_with('a\tb\n3.5"\tends\\\n"x\\"\t5" rail\n"two\nlines"\t7"\n')
    assert read(path) == [('3.5"', "ends\\"), ("x\\", '5" rail'), ("two\nlines", '7"')]


def test_malformed_record_does_not_affect_other_records(read, file_with):
    path = file_with(
        'a\tb\n1\t"open\n2\tplain\n"3"\t"quoted"\n4\t"text" after\n5\t"two\nlines"\n6\t"open\n7\tlast\n'
    )
    assert read(path, skip_broken=True) == [
        ("2", "plain"),
        ("3", "quoted"),
        ("5", "two\nlines"),
        ("7", "last"),
    ]
    assert [a for a, _ in read(path)] == list("1234567")


def test_keeps_data_row_matching_header(read, file_with):
    assert read(file_with("a\tb\n1\t2\na\tb\n")) == [("1", "2"), ("a", "b")]


def test_reads_directory_in_filename_order_with_per_file_headers(read, tmp_path):
    write_tsv(tmp_path / "part-2", "ba", [("y", "3")])
    write_tsv(tmp_path / "part-3", "ab", [('4"', "z")])
    write_tsv(tmp_path / "part-4", "ab", [])
    (tmp_path / "part-1").write_text('a\tb\n1\tw\n2\t"open at the end')
    (tmp_path / "_SUCCESS").touch()
    assert read(tmp_path, skip_broken=True) == [("1", "w"), ("3", "y"), ('4"', "z")]


@pytest.mark.parametrize("split_bytes", ["20k", "128m"])
def test_long_multiline_field_stays_in_one_record(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rows = [("1", "x\ty\n" * 100_001), ("2", "last")]
    assert (
        sorted(
            collect_rows(
                read_tsv(
                    spark, write_tsv(tmp_path / "long.tsv", "ab", rows), "ab"
                ).drop("file_pos")
            )
        )
        == rows
    )


def test_single_line_records_are_not_materialized_or_shuffled(spark, file_with):
    path = file_with('a\tb\n1\t"two\nlines"\n' + "2\tplain\n" * 100)
    df = read_tsv(spark, str(path), "ab")
    assert path.as_uri() in df.inputFiles()
    assert get_executed_plan(df).count("Exchange hashpartitioning") == 1


def test_raises_when_file_splits_change_between_scans(spark, configure, file_with):
    df = read_tsv(spark, str(file_with("a\tb\n" + "1\t2\n" * 200)), "ab")
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    with pytest.raises(SparkRuntimeException, match="changed while"):
        df.collect()


def test_raises_on_missing_column_or_file(spark, file_with, tmp_path):
    with pytest.raises(MissingColumnError, match="extract.tsv lacks the columns b"):
        read_tsv(spark, str(file_with("a\t b\n1\t2\n")), "ab")
    with pytest.raises(FileNotFoundError):
        read_tsv(spark, str(tmp_path / "absent.tsv"), "ab")
