"""Scratch space in the cluster's shared checkpoint folder.

Intermediate tables are written there so that they survive executor loss. Each application creates
its own subfolder and deletes it on exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roomtide.session import is_local
from roomtide.sources.folders import Folder, OwnFolder
from roomtide.sources.tables import SCRATCH_WRITE_OPTIONS, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], OwnFolder] = {}
_scoped_folder: ContextVar[OwnFolder | None] = ContextVar("scoped_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder.

    It is required except in local mode, which falls back to the system temporary folder.
    """
    context = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _application_folder(spark: SparkSession) -> OwnFolder:
    checkpoint_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(spark, checkpoint_dir).new_child(
            "roomtide"
        )
        _application_folders[cache_key].remove_at_exit()
    return _application_folders[cache_key]


def output_folder(
    spark: SparkSession, out_dir: str | None, other_than: str | None = None
) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new scratch folder.

    A job whose input and output tables share a name passes its input folder as ``other_than`` to
    guard against overwriting the input.
    """
    if not out_dir:
        return _application_folder(spark).new_child("output").path
    if other_than and Folder(spark, out_dir).uri == Folder(spark, other_than).uri:
        raise ValueError(f"writing to {out_dir} would replace the job's own input")
    return str(out_dir)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly write the rows to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, freezes nondeterministic values, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    parent = _scoped_folder.get() or _application_folder(spark)
    path = f"{parent.path}/step-{uuid.uuid4().hex}"
    write_table(rows, path, *partition_by, **SCRATCH_WRITE_OPTIONS)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, so that a stream does not fill the disk."""
    folder = _application_folder(spark).new_child("scope")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()
