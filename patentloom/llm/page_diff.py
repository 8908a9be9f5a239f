"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages are sorted by host and path, and consecutive duplicates form a run. A page's diff partner is the page
before or after its run, whichever shares the longer path prefix. Their lines are aligned by longest common
subsequence (LCS), and the shared lines are removed as part of the site template.

The diff alone makes two kinds of error: adverts and comments differ from page to page, and two articles may
share a paragraph. The markup therefore overrides it. Lines marked as boilerplate (``FURNITURE``) are dropped
even if they are not shared, and prose inside a declared article is kept even if it is shared.
"""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from os.path import commonprefix
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, ByteType, StringType, StructType

from patentloom.llm.batches import iter_bounded_batches
from patentloom.llm.html_lines import ARTICLE, FURNITURE, UNMARKED, page_lines
from patentloom.llm.rows import sanitize_text
from patentloom.llm.splitters import Splitters
from patentloom.llm.url_filter import url_host, url_path

BATCH_BYTES = 4 << 20
PAGES_PER_BATCH = 256

# A line counts as an aside (e.g. an advert) if it is at least this many times shorter than the longest shared line.
ASIDE_RATIO = 4

_NUMBER = re.compile(r"\d+")
_DATE_OR_TIME = re.compile(r"\d{1,4}([-./])\d\d?\1\d{1,4}|\d\d?(?::\d\d)+")
_SORT_COLUMNS = ("host", "path", "page_id", "url", "lines", "marks")


class _Page(NamedTuple):
    page_id: object
    url: str | None
    host: str
    path: str
    block: int
    is_guest: bool
    lines: list[str]
    marks: list[int]


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return (``page_id``, ``url``, ``lines``, ``partner_url``, ``shared_lines``) for every input row.

    ``lines`` holds the main text blocks in page order, with character references decoded and whitespace
    collapsed; it is empty for null or empty HTML. A page with no host, or with only its own duplicates on its
    host, has no diff partner and is filtered by markup alone. Pages with the same path are ordered by id.
    Duplicate rows are preserved, and empty input gives empty output. Only visible text is shuffled, and only once.
    """
    url = F.col(url_column)
    keyed_df = pages.select(
        F.col(id_column).alias("page_id"),
        url.alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        sanitize_text(html_column),
    )
    range_key = F.struct("host", "path", "page_id")
    splitters = Splitters.sample(keyed_df, range_key)
    with_block_df = keyed_df.withColumns(
        {"block": splitters.block_of(range_key), "is_guest": F.lit(False)}
    )
    page_schema = StructType(
        [field for field in with_block_df.schema if field.name != "text"]
    )
    page_schema.add("lines", ArrayType(StringType())).add(
        "marks", ArrayType(ByteType())
    )
    partitioned_df = splitters.shuffle(
        with_block_df.mapInArrow(_parse_html_batches, page_schema)
    )

    # Four boundary pages per block are enough to track runs across partitions. The pages just outside a block's
    # first and last run are added to it as context pages (is_guest), by joining them to the partition's first row.
    boundary_schema = StructType.fromDDL("block int").add(
        "ends", ArrayType(page_schema)
    )
    context_schema = StructType.fromDDL("invited_to int").add(
        "guests", ArrayType(page_schema)
    )
    boundary_df = _map_rows(
        partitioned_df.sortWithinPartitions(*_SORT_COLUMNS),
        _get_block_boundary_pages,
        boundary_schema,
    )
    context_df = _map_rows(
        boundary_df.repartition(1).sortWithinPartitions("block"),
        _get_context_pages,
        context_schema,
    )
    context_join_key = F.when(
        F.monotonically_increasing_id() % (1 << 33) == 0, F.col("block")
    )
    with_context_df = (
        partitioned_df.withColumn("invited_to", context_join_key)
        .join(F.broadcast(context_df), "invited_to", "left")
        .select(
            F.inline(
                F.concat(
                    F.array(F.struct(*_Page._fields)), F.coalesce("guests", F.array())
                )
            )
        )
    )

    output_schema = StructType.fromDDL(
        f"page_id {keyed_df.dtypes[0][1]}, url string, lines array<string>, partner_url string, shared_lines int"
    )
    return _map_rows(
        with_context_df.sortWithinPartitions(*_SORT_COLUMNS),
        _diff_sorted_pages,
        output_schema,
    )


def find_common_lines(lines: list[str], other_lines: list[str]) -> set[int]:
    """Return the positions in ``lines`` of a longest common subsequence with ``other_lines``."""
    codes = {
        line: code for code, line in enumerate(set(lines).intersection(other_lines))
    }
    positions = [position for position, line in enumerate(lines) if line in codes]
    left_codes = np.array([codes[lines[position]] for position in positions])
    right_codes = np.array([codes[line] for line in other_lines if line in codes])
    return {positions[index] for index in _align_lcs(left_codes, right_codes)}


def _parse_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches, BATCH_BYTES):
        lines, marks = zip(*map(page_lines, batch["text"].to_pylist()))
        with_lines = batch.drop_columns("text").append_column(
            "lines", pa.array(lines, pa.list_(pa.string()))
        )
        yield with_lines.append_column("marks", pa.array(marks, pa.list_(pa.int8())))


def _map_rows(
    rows: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``func``, converting only one small batch to Python objects at a time."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + PAGES_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), PAGES_PER_BATCH)
        )
        results = func(row for batch in chunks for row in batch.to_pylist())
        while output_rows := list(islice(results, PAGES_PER_BATCH)):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def _get_content_lines(page: _Page) -> set[str]:
    return {line for line, mark in zip(page.lines, page.marks) if mark != FURNITURE}


def _are_duplicate_pages(earlier: _Page, later: _Page) -> bool:
    """Return whether two pages are on the same host and differ only in insignificant lines.

    Boilerplate, dates and times are always ignored. If one path is a prefix of the other, as with a print version,
    lines added by only one page are ignored too. If the paths are equal, numbers and one aside may also differ.
    """
    if earlier.host != later.host:
        return False
    left, right = _get_content_lines(earlier), _get_content_lines(later)
    shared = left & right
    same_path = earlier.path == later.path
    is_path_prefix = later.path.startswith(earlier.path)
    if len(left) != len(right) and not is_path_prefix:
        return False
    volatile_pattern = _NUMBER if same_path else _DATE_OR_TIME
    left, right = (
        {volatile_pattern.sub("0", line) for line in lines - shared}
        for lines in (left, right)
    )
    if left == right or (is_path_prefix and (left < right or right < left)):
        return True
    one_line_diff = len(left - right) == len(right - left) == 1
    return (
        same_path
        and one_line_diff
        and ASIDE_RATIO * max(map(len, left ^ right))
        <= max(map(len, shared), default=0)
    )


def _assign_run_ids(rows: Iterable[dict]) -> Iterator[tuple[int | None, _Page]]:
    """Yield (run id, page) pairs. Pages with no host or content get None, and each context page is its own run."""
    run_id, previous = 0, None
    for page in (_Page(**row) for row in rows):
        if not page.host or all(mark == FURNITURE for mark in page.marks):
            yield None, page
            continue
        if previous and (
            previous.is_guest
            or page.is_guest
            or not _are_duplicate_pages(previous, page)
        ):
            run_id += 1
        yield run_id, page
        previous = page


def _get_block_boundary_pages(rows: Iterator[dict]) -> Iterator[tuple]:
    """Yield a block's first page, the page after its first run, the page before its last run, and its last page."""
    first = after_first = before_last = last = None
    run_entries = (entry for entry in _assign_run_ids(rows) if entry[0] is not None)
    for run_id, entries in groupby(run_entries, lambda entry: entry[0]):
        before_last = last
        for _, last in entries:
            first = first or last
            after_first = after_first or (last if run_id else None)
    if first:
        yield first.block, [first, after_first, before_last, last]


def _get_context_pages(rows: Iterator[dict]) -> Iterator[tuple]:
    """For each block, yield the pages before its first run and after its last, which may be several blocks away."""
    boundary_pages = [
        [page and _Page(**page)._replace(is_guest=True) for page in row["ends"]]
        for row in rows
    ]
    boundaries = [
        (left[2], left[3], right[0], right[1])
        for left, right in pairwise(boundary_pages)
    ]
    before, after = {}, {}
    for before_last, last, first, _ in boundaries:
        before[first.block] = (
            (before_last or before.get(last.block))
            if _are_duplicate_pages(last, first)
            else last
        )
    for _, last, first, after_first in reversed(boundaries):
        after[last.block] = (
            (after_first or after.get(first.block))
            if _are_duplicate_pages(last, first)
            else first
        )
    for block in before | after:
        yield block, [page for page in (before.get(block), after.get(block)) if page]


def _diff_sorted_pages(rows: Iterator[dict]) -> Iterator[tuple]:
    page_before_run = last_page = current_run_id = None
    num_buffered = 0
    # Buffer each run until the page after it arrives. Large runs spill to disk.
    with SpooledTemporaryFile(BATCH_BYTES) as spool:
        for run_id, page in chain(_assign_run_ids(rows), [(-1, None)]):
            if run_id is None:
                yield _diff_page(page, [])
                continue
            if run_id == current_run_id:
                pickle.dump(tuple(last_page), spool)
                num_buffered += 1
            elif last_page:
                spool.seek(0)
                buffered_pages = (
                    _Page(*pickle.load(spool)) for _ in range(num_buffered)
                )
                for run_page in chain(
                    buffered_pages, [] if last_page.is_guest else [last_page]
                ):
                    yield _diff_page(run_page, [page_before_run, page])
                spool.seek(0)
                page_before_run, num_buffered = last_page, 0
            current_run_id, last_page = run_id, page


def _diff_page(page: _Page, neighbours: list[_Page | None]) -> tuple:
    partner_url, shared_positions = _find_template_lines(page, neighbours)
    main_lines = [
        line
        for position, (line, mark) in enumerate(zip(page.lines, page.marks))
        if mark == ARTICLE or (mark == UNMARKED and position not in shared_positions)
    ]
    return page.page_id, page.url, main_lines, partner_url, len(shared_positions)


def _find_template_lines(
    page: _Page, neighbours: list[_Page | None]
) -> tuple[str | None, set[int]]:
    """Return the URL of the nearest same-host neighbour and the positions of the lines shared with it.

    A neighbour ranks last if either page contains all of the other's content, as one may be a longer version.
    """
    content = _get_content_lines(page)

    def distance(other: _Page) -> tuple[bool, int]:
        other_content = _get_content_lines(other)
        return content <= other_content or other_content <= content, -len(
            commonprefix([page.path, other.path])
        )

    same_host_pages = [
        other for other in neighbours if other and other.host == page.host
    ]
    for other in sorted(same_host_pages, key=distance):
        if not content.issubset(other.lines):
            return other.url, find_common_lines(page.lines, other.lines)
    return None, set()


def _align_lcs(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of an LCS with ``right``, using Hirschberg's linear-space algorithm."""
    if np.array_equal(left, right):
        return list(range(len(left)))
    if len(left) < 2 or not len(right):
        return [0] if len(left) and left[0] in right else []
    mid = len(left) // 2
    split = np.argmax(
        _compute_lcs_lengths(left[:mid], right)
        + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    return _align_lcs(left[:mid], right[:split]) + [
        mid + index for index in _align_lcs(left[mid:], right[split:])
    ]


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for code in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == code))
        )
    return lengths
