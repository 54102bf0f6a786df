"""Helpers for listing directories and managing small control files on any file system Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_JOB_OUTPUT_PATTERN = re.compile(r"_temporary|_draft-|\.spark-|\.?part-|\w+=")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if `path` is not a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file."""
    _, hadoop_path = resolve_hadoop_path(spark, path)
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_cls.open(
            input_file_cls.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
        )
    ) as reader:
        return reader.getRowGroups().size()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names in `folder` that match a glob, or an empty list if it does not exist."""
    fs, glob_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or []
    )


def ensure_no_overlap(spark: SparkSession, sources: Iterable[str], target: str) -> None:
    """Raise `ValueError` if `target` equals, contains or is inside a source path. Call before overwriting it."""
    for source in sources:
        shorter, longer = sorted(
            (get_glob_base_path(spark, path) for path in (source, target)), key=len
        )
        if longer.startswith(shorter):
            raise ValueError(f"the target {target} overlaps the source {source}")


def ensure_replaceable(spark: SparkSession, target: str) -> None:
    """Raise `ValueError` if `target` holds anything other than the complete or partial output of a previous job."""
    if exists(spark, f"{target}/_SUCCESS"):
        return
    unexpected_names = [
        name
        for name in list_names(spark, target)
        if not _JOB_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_names or is_file(spark, target):
        raise ValueError(
            f"{target} is not the output of an earlier job, so it will not be replaced"
        )


def to_literal_path(uri: str) -> str:
    """Decode a URI from `DataFrame.inputFiles` and escape glob characters so that Spark reads it literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, staging_path = resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(staging_path, False)) as stream:
        stream.write(text.encode("utf-8"))
    if not fs.rename(staging_path, hadoop_path):
        raise OSError(f"could not create {path}")


@contextmanager
def draft_folder(spark: SparkSession, dataset: str) -> Iterator[str]:
    """Yield a staging path inside `dataset` that readers ignore. Anything left there is deleted on exit."""
    staging_dir = f"{dataset}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield f"{staging_dir}/rows"
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move staged output to `target`, merging recursively if `target` is an existing directory."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.isDirectory(target_path):
        for name in list_names(spark, source):
            move(spark, f"{source}/{name}", f"{target}/{name}")
    elif fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def get_glob_base_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified prefix of `path` before its first glob segment, with a trailing slash."""
    base_path = re.sub(r"/[^/]*[*?\[{].*", "", path) or "/"
    if not urlsplit(base_path).netloc:
        fs, hadoop_path = resolve_hadoop_path(spark, base_path)
        base_path = fs.makeQualified(hadoop_path).toString()
    return base_path.rstrip("/") + "/"
