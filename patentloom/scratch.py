"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor, and gives the planner its true
size, so joins against it are broadcast only when it really is small.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patentloom.sources.files import COMPRESSION, resolve_hadoop_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, str] = {}
_lock = threading.Lock()
_scoped_folders: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, create a temporary one in local mode and raise otherwise."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="patentloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder, which is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_folders:
            _run_folders[app_id] = _make_run_folder(spark)
        folder = f"{_run_folders[app_id]}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append((spark, folder))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Required for long-running streams."""
    tracked_folders: list[tuple[SparkSession, str]] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for spark, folder in tracked_folders:
            _remove_scratch_folder(spark, folder)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job`` to materialize its result and then delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, job(*args, **kwargs))

    return wrapper


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in this context, instead of waiting for garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folder before exit. Any unconsumed results are lost."""
    with _lock:
        folder = _run_folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        _remove_scratch_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to avoid recomputation when a plan reuses it."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_with_surrogate_ids(
    rows: DataFrame, id_column: str = "number"
) -> DataFrame:
    """Materialize ``rows`` with increasing, non-negative surrogate ids, which replace wide keys in shuffles."""
    return materialize(rows.withColumn(id_column, F.monotonically_increasing_id()))


class Snapshot:
    """A materialized DataFrame with its row count and optional aggregates, observed during the write."""

    def __init__(self, rows: DataFrame, **aggregates: Column):
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        self._folder = new_scratch_path(rows.sparkSession, "snapshot")
        self.rows = _write_and_read_back(
            rows.observe(observation, F.count("*").alias("count"), *metrics),
            self._folder,
        )
        self.aggregates = observation.get
        self.count: int = self.aggregates["count"]

    def replaced_by(self, rows: DataFrame, **aggregates: Column) -> "Snapshot":
        """Write the next iteration's snapshot, then discard this one."""
        next_snapshot = Snapshot(rows, **aggregates)
        self.discard()
        return next_snapshot

    def discard(self) -> None:
        """Delete this snapshot's files. Call this once a later step has superseded it."""
        _remove_scratch_folder(self.rows.sparkSession, self._folder)


def _make_run_folder(spark: SparkSession) -> str:
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/patentloom-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``. Only pass randomly named paths generated by this module in the current run."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)
