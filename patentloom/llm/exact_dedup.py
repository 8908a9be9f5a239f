"""Sort-based exact deduplication.

The normalised text bytes are range-partitioned into blocks using sampled splitters. Spark's external sort
makes equal texts adjacent, and each text is compared in full with the previous one, so equality never
depends on a hash.

A splitter consists of a text prefix, the text's digest and an id. This keeps splitters small regardless of
text length and spreads a large duplicate group over many blocks. Only a splitter's own text can span
multiple blocks, and those few runs are merged afterwards, again by comparing full texts.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patentloom.llm.rows import row_key, select_rows_by_key
from patentloom.llm.splitters import Splitters
from patentloom.scratch import materialize

SPLITTER_HEAD_BYTES = 32


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse each run of whitespace to one space and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return (``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``row_key``) for every row.

    Rows whose texts are equal after ``normalise`` form a group, and the row with the smallest or largest id
    is kept. Null text is treated as empty. A null id is kept only if its group has no non-null id. Identical
    rows are all counted and returned, and exactly one row per group is ``kept``. Empty input gives empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(F.col(text_column), F.lit(""))
    content = (normalise(text) if normalise else text).cast("binary")
    rows = docs.select(row_key(id_column, text_column), content.alias("content"))

    keep_agg = F.min if keep == "smallest" else F.max
    doc_id = F.col("row_key.id")
    id_rank = doc_id.isNull() if keep == "smallest" else doc_id.isNotNull()
    priority = F.struct(id_rank.alias("rank"), doc_id.alias("id"), "block", "position")
    run_window = Window.partitionBy("block", "run")
    runs = materialize(
        _number_sorted_runs(rows).withColumns(
            {
                "winner": keep_agg(priority).over(run_window),
                "size": F.count("*").over(run_window),
            }
        )
    )

    # Merge runs that span blocks. There are at most two rows per block, which bounds this window and the broadcast.
    boundary_window = Window.partitionBy("border_content")
    merged_runs = runs.filter("border_content IS NOT NULL").select(
        "block",
        "run",
        keep_agg("winner").over(boundary_window).alias("overall_winner"),
        F.sum("size").over(boundary_window).alias("overall_size"),
    )
    winner = F.coalesce("overall_winner", "winner")
    return runs.join(F.broadcast(merged_runs), ["block", "run"], "left").select(
        doc_id.alias("doc_id"),
        winner["id"].alias("keep_id"),
        F.coalesce("overall_size", "size").alias("group_size"),
        (winner == priority).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    decisions = find_exact_duplicates(docs, id_column, text_column, normalise, keep)
    return select_rows_by_key(
        docs, row_key(id_column, text_column), decisions.filter("kept")
    )


def _number_sorted_runs(rows: DataFrame) -> DataFrame:
    """Number the rows and the runs of equal ``content`` in each block.

    The content is dropped, except as ``border_content`` on the first row of a run that may span multiple blocks.
    """

    def range_key(digest: Column) -> Column:
        prefix = F.substring("content", 1, SPLITTER_HEAD_BYTES)
        return F.struct(
            prefix.alias("head"),
            digest.alias("digest"),
            F.col("row_key.id").alias("id"),
        )

    splitters = Splitters.sample(rows, range_key(F.sha2("content", 256)))
    hashed = rows.withColumn("digest", F.sha2("content", 256))
    blocks = splitters.shuffle(
        hashed.withColumn("block", splitters.block_of(range_key(F.col("digest"))))
    )

    content_window = Window.partitionBy("block").orderBy("content", "row_key")
    with_run_starts = blocks.withColumns(
        {
            "position": F.row_number().over(content_window),
            "opens_run": ~F.col("content").eqNullSafe(
                F.lag("content").over(content_window)
            ),
        }
    )
    at_boundary = F.col("digest").isin(
        *(splitter["digest"] for splitter in splitters.around(F.col("block")))
    )
    with_boundaries = with_run_starts.withColumn(
        "border_content", F.when(F.col("opens_run") & at_boundary, F.col("content"))
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_boundaries.drop("content")
        .withColumn("run", F.count_if("opens_run").over(running_window))
        .drop("opens_run")
    )
