"""Test the pipeline end to end on documents with injected duplicates and junk text."""

from collections import Counter

import corpus_pipeline
from patentloom.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_input_rows,
    table,
    create_documents_df,
)


def test_each_stage_processes_previous_stage_output(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    input_rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_input_rows(input_dir, "documents")
    ]
    text_counts = Counter(text for _, text, *_ in input_rows)
    first, second = [
        row
        for row in input_rows
        if text_counts[row[1]] == 1 and len(set(row[1].split())) > 400
    ][:2]
    injected_rows = [
        (1000, "12345 !!!", "en", "src0"),
        (1001, *first[1:]),
        (1002, f"{second[1]} and more", *second[2:]),
    ]

    docs_df, ids_by_stage = table(spark, input_rows + injected_rows), []
    for name, stage in corpus_pipeline.STAGES:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, input_dir))
        assert name == "best_fit_packing" or (
            docs_df.dtypes == previous_df.dtypes
            and docs_df.subtract(previous_df).isEmpty()
        )
        ids_by_stage.append(
            Counter(
                row.doc_id for row in docs_df.collect() if getattr(row, "piece", 0) == 0
            )
        )

    language_filtered, exact_deduped, near_deduped, mixed, packed = ids_by_stage
    assert (
        1000 not in language_filtered
        and len(language_filtered) >= 0.99 * len(input_rows) + 2
    )
    assert (
        first[0] not in exact_deduped
        and 1001 in exact_deduped
        and 1002 in exact_deduped
    )
    assert (
        1002 not in near_deduped
        and second[0] in near_deduped
        and len(near_deduped) > 0.95 * len(exact_deduped)
    )
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2}
    assert packed == mixed


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    table(spark, EDGE_CASE_DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    ids = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {4, 5, 7, None} <= ids and not ids & {1, 2, 3}


def test_cli_writes_sequences_containing_all_packed_tokens(spark, tmp_path, capsys):
    create_documents_df(
        spark, ["one short text", "one short text", "and another", "123"]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), "--out", str(tmp_path / "out")])
    row_counts = {
        name: int(count)
        for name, count, _ in map(str.split, capsys.readouterr().out.splitlines())
    }
    assert [
        row_counts[name]
        for name in ("documents", "language_id", "exact_dedup", "sequences")
    ] == [4, 3, 2, 1]

    chunks = (
        spark.read.parquet(str(tmp_path / "out" / "best_fit_packing"))
        .orderBy("offset")
        .collect()
    )
    assert spark.read.parquet(
        str(tmp_path / "out" / "sequences")
    ).first().ids == b"".join(row.ids for row in chunks)


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
