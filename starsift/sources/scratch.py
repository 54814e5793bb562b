"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        filesystem.qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        local_dir = _local_scratch_folder(sc.master)
        sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir()


def _local_scratch_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="starsift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path and delete it on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        _delete_folder(spark, temp_dir)


def _delete_folder(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = filesystem.resolve(spark, scratch_path)
    fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Use for aggregates that are reused."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a Parquet staging table and read it back.

    Use for results as large as the input: unlike a checkpoint, the table is compressed, gives the
    planner size statistics, and supports column pruning.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``stage``, and delete the staging table on exit."""
    with temporary_folder(rows.sparkSession, "stage") as temp_dir:
        yield _write_and_reload(rows, temp_dir)


class IterationCheckpointer:
    """Materializes each iteration's result and deletes the previous iteration's output."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._folder = self._folder, new_scratch_path(
            rows.sparkSession, "iteration"
        )
        rows = _write_and_reload(rows, self._folder)
        if previous_dir:
            _delete_folder(rows.sparkSession, previous_dir)
        return rows


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
