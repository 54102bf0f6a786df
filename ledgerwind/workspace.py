"""Temporary folders on storage shared by all executors.

Intermediate results are written to shared storage instead of cached on executors, so losing an executor
costs only its running tasks. Each folder has a unique name, and only folders created here are ever deleted.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.sources import storage
from ledgerwind.sources.sinks import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_JOB_FOLDER: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    fs, hadoop_path = storage.resolve_hadoop_path(spark, _get_local_folder())
    fs.deleteOnExit(hadoop_path)
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="ledgerwind-")


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing `job_workspace` exits, or otherwise on application exit."""
    return _make_folder(spark, _JOB_FOLDER.get() or get_shared_folder(spark), label)


def create_application_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is kept until the application exits, even if created inside a `job_workspace`."""
    return _make_folder(spark, get_shared_folder(spark), label)


def _make_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create an empty folder that is deleted when the `with` block exits."""
    folder = create_temp_folder(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = storage.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def job_workspace(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary tables that this thread created inside the `with` block.

    A long-running session should run each job in its own workspace and write the result before the block exits.
    """
    with scratch_folder(spark, "job") as folder:
        token = _JOB_FOLDER.set(folder)
        try:
            yield
        finally:
            _JOB_FOLDER.reset(token)


def materialize(df: DataFrame, label: str, parent: str | None = None) -> DataFrame:
    """Compute `df` once by writing it to Parquet, and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. `parent` is a scratch
    folder to write into, for tables that need not outlive it.
    """
    spark = df.sparkSession
    folder = (
        f"{parent}/{label}-{uuid.uuid4().hex}"
        if parent
        else create_temp_folder(spark, label)
    )
    write_parquet(df, folder)
    return spark.read.schema(df.schema).parquet(folder)
