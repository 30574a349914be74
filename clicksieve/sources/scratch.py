"""Materialize intermediate results to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clicksieve.session import is_local
from clicksieve.sources import files
from clicksieve.sources.files import TemporaryDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[TemporaryDirectory]] = ContextVar("folders_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to one in the Spark warehouse if all executors can access it."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = files.qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/checkpoints"


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in shared storage."""
    return f"{shared_folder(spark)}/clicksieve/{purpose}-{uuid.uuid4().hex}"


def _create_scoped_temp_dir(spark: SparkSession) -> TemporaryDirectory:
    temp_dir = TemporaryDirectory(spark, make_unique_path(spark, "intermediate"))
    _scoped_temp_dirs.get([]).append(temp_dir)
    return temp_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory in shared storage that is deleted when its scratch scope or the application exits."""
    return _create_scoped_temp_dir(spark).path


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. The result is valid until its scope or the application exits.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and accurate
    size statistics, so Spark broadcasts the result only if it is actually small.
    """
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and clean up its intermediate results."""
    path = create_scratch_dir(spark)
    with scratch_scope():
        return _write_and_read(job(), path)


class LoopState:
    """State of an iterative job. Each iteration replaces ``rows``, and only the latest materialized version is kept."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._folder: TemporaryDirectory | None = None

    def advance(self, step: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``step`` to the current rows, materialize the output and clean up intermediate results."""
        temp_dir = _create_scoped_temp_dir(self.rows.sparkSession)
        with scratch_scope():
            self.rows = _write_and_read(step(self.rows), temp_dir.path)
        if self._folder:
            self._folder.remove()
        self._folder = temp_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so streaming or long-running jobs do not fill shared storage."""
    temp_dirs: list[TemporaryDirectory] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
