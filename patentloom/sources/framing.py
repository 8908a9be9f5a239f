"""Record boundary detection for TSV files whose quoted fields may contain line breaks.

Spark's ``multiLine`` CSV mode reads each file in a single task. This module instead reads files of any
size line by line, in parallel. An initial scan aggregates each input split into one summary row. The
summaries identify multiline records, including those that cross split boundaries. Only the lines of
those records are grouped, with no limit on lines per record; the rest of the input is not copied.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from patentloom.functions.records import (
    closes_quote,
    opens_quote,
    reopens_quote,
    split_records,
)
from patentloom.operators.joins import skew_join
from patentloom.schemas import POSITION_COLUMN
from patentloom.scratch import Snapshot, materialize

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Sentinel line number meaning that the previously open record remains open.
_STILL_OPEN = -1


class TextFiles:
    """A text file or folder of files, with split metadata from an initial scan.

    ``splits`` has one row per input split, with its ``file``, that file's ``header`` line, and ``marks``:
    the lines in the split that can open or close a quoted field.
    """

    def __init__(self, spark: SparkSession, path: str, **aggregates: Column):
        # Pin this setting: its default depends on the executor count, so two scans could split the files differently.
        spark.conf.set(
            _MIN_PARTITIONS_KEY,
            spark.conf.get(_MIN_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism,
        )
        self._lines = spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_name AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS id",
            "value AS text",
        )
        open_quote_split_count = F.expr("count_if(exists(marks, mark -> mark.opens))")
        self.splits = Snapshot(
            _summarize_splits(self._lines), opening=open_quote_split_count, **aggregates
        )

    def records(self, layout: Column) -> DataFrame:
        """Return ``file_pos``, ``record`` and ``layout`` (an expression over ``header``) for each non-header record."""
        splits_df = self.splits.rows.select(
            "file", "split", "first_id", "last_id", "shift", layout.alias("layout")
        )
        line_number = F.when(
            F.col("id").between(F.col("first_id"), F.col("last_id")),
            F.col("id") + F.col("shift"),
        ).otherwise(
            F.raise_error(
                "the files, or the settings that split them, changed while they were being read"
            )
        )
        joined_df = skew_join(self._lines, splits_df, ["split", "file"], "left")
        lines_df = joined_df.select("file", "layout", line_number.alias("line"), "text")
        if self.splits.aggregates["opening"]:
            lines_df = _merge_multiline_records(
                lines_df, _find_multiline_spans(self.splits.rows)
            )
        return lines_df.filter("line > 0").select(
            F.struct("file", "line").alias(POSITION_COLUMN),
            F.rtrim("text", F.lit("\r")).alias("record"),
            "layout",
        )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return one row per split. IDs are consecutive within a split; adding ``shift`` gives zero-based line numbers."""
    text = F.col("text")
    opens = opens_quote(text)
    closes = closes_quote(text)
    quote_marker = F.struct(
        "id",
        opens.alias("opens"),
        closes.alias("closes"),
        reopens_quote(text).alias("reopens"),
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min_by("text", "id").alias("header"),
        F.sort_array(F.collect_list(F.when(opens | closes, quote_marker))).alias(
            "marks"
        ),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    line_offset = (
        F.expr("sum(last_id - first_id + 1)").over(file_window) - 1 - F.col("last_id")
    )
    return splits_df.withColumns(
        {"shift": line_offset, "header": F.first("header").over(file_window)}
    )


def _find_multiline_spans(splits_df: DataFrame) -> DataFrame:
    """Return the ``start`` and ``end`` line of each multiline record.

    The parser state between two lines is the start line of the open record, if any. Each quote marker
    is a state transition, and so is an entire split. The state is therefore propagated first across
    the splits of a file, and then across the markers within each split.
    """
    transitions_sql = f"""transform(filter(marks, mark -> mark.id + shift > 0), mark -> (
        mark.id + shift AS line,
        IF(mark.opens, mark.id + shift, NULL) AS if_closed,
        CASE WHEN mark.closes THEN NULL WHEN mark.reopens THEN {_STILL_OPEN} ELSE mark.id + shift END AS if_open
    ))"""

    def build_exit_state_sql(entry_state: str) -> str:
        next_state_sql = f"IF(state IS NULL, step.if_closed, IF(step.if_open = {_STILL_OPEN}, state, step.if_open))"
        return f"aggregate(steps, bigint({entry_state}), (state, step) -> {next_state_sql})"

    transitions_df = splits_df.selectExpr(
        "file", "split", f"{transitions_sql} AS steps"
    )
    split_transitions_df = transitions_df.selectExpr(
        "file",
        "split",
        f"{build_exit_state_sql('NULL')} AS if_closed",
        f"{build_exit_state_sql(str(_STILL_OPEN))} AS if_open",
    )
    entry_states_df = _with_open_record(
        split_transitions_df, Window.partitionBy("file").orderBy("split")
    )
    line_transitions_df = transitions_df.select(
        "file", "split", F.inline("steps")
    ).union(
        entry_states_df.selectExpr(
            "file", "split", "0 AS line", "start AS if_closed", "start AS if_open"
        )
    )
    line_states_df = _with_open_record(
        line_transitions_df, Window.partitionBy("file", "split").orderBy("line")
    )
    return line_states_df.filter("start IS NOT NULL AND if_open IS NULL").selectExpr(
        "file", "start", "line AS end"
    )


def _with_open_record(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``start``, the state before each transition, from the next-state columns ``if_closed`` and ``if_open``.

    A transition sets the state to open or closed, leaves it unchanged, or toggles it, as a lone quote does.
    Whether a record is open thus follows from the last state set and the parity of the toggles since.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("if_closed").isNotNull()
    stays_open = F.col("if_open").isNotNull()
    toggle_counts_df = transitions_df.withColumn(
        "flips", F.count_if(opens & ~stays_open).over(preceding_window)
    )
    parity_offset = F.last(
        F.when(opens == stays_open, opens.cast("int") + F.col("flips")),
        ignorenulls=True,
    ).over(preceding_window)
    states_df = toggle_counts_df.withColumn(
        "is_open", (F.zeroifnull(parity_offset) + F.col("flips")) % 2 == 1
    )
    latest_start = F.last(
        F.expr(f"nullif(IF(is_open, if_open, if_closed), {_STILL_OPEN})"),
        ignorenulls=True,
    )
    return states_df.withColumn(
        "start", F.when(F.col("is_open"), latest_start.over(preceding_window))
    )


def _merge_multiline_records(lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each span; all other lines pass through ungrouped."""
    span_lines_df = materialize(
        spans_df.select(
            "file", "start", F.explode(F.sequence("start", "end")).alias("line")
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))
    merged_df = (
        lines_df.join(span_lines_df, ["file", "line"])
        .groupBy("file", "layout", "start")
        .agg(F.array_join(sorted_lines["text"], "\n").alias("span"))
        # A span between two stray quotes is not a valid record, so it is split back into lines.
        .select(
            "file",
            "layout",
            "start",
            F.posexplode(split_records(F.col("span"))).alias("offset", "text"),
        )
        .selectExpr("file", "layout", "start + offset AS line", "text")
    )
    return lines_df.join(span_lines_df, ["file", "line"], "left_anti").unionByName(
        merged_df
    )
