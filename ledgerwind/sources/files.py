"""Readers for text, CSV and Parquet files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.operators.reshape import union_aligned
from ledgerwind.session import MIN_BYTES_PER_TASK
from ledgerwind.sources import storage

LINE = "line_text"

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}

_IDS_PER_RUN = 256


def read_lines(
    spark: SparkSession, *paths: str, line_end: str | None = None
) -> DataFrame:
    """Read the files under `paths` as one row per line, with columns `source_file` and `line_text`.

    Unless `line_end` is given, \\n, \\r\\n and \\r are all treated as line separators.
    """
    return _with_source_file(
        spark.read.text(list(paths), lineSep=line_end, recursiveFileLookup=True)
    )


def read_ordered_lines(
    spark: SparkSession, path: str, line_end: str | None = None, multipart: bool = False
) -> DataFrame:
    """Read lines like `read_lines`, adding sort keys: `stretch` (the input split) and `line_id` (the order within it).

    With `multipart`, the files in each folder are treated as the numbered part files of one `source_file`.
    """
    file_path = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        (F.regexp_extract(file_path, "(.*)/", 1) if multipart else file_path).alias(
            "source_file"
        ),
        F.struct(
            F.length(file_name).alias("name_length"),
            file_name,
            "_metadata.file_block_start",
        ).alias("stretch"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias(LINE),
    )


def stream_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a folder, with the same columns as `read_lines`."""
    return _with_source_file(
        spark.readStream.text(path, lineSep=line_end, recursiveFileLookup=True)
    )


def _with_source_file(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias(LINE)
    )


def read_parquet(
    spark: SparkSession, *paths: str, schema: str | None = None
) -> DataFrame:
    """Read flat or partitioned Parquet datasets into one DataFrame, filling missing columns with null.

    Without a DDL `schema`, the schema is inferred by reading every file's footer.
    """
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    # Flat paths can share a scan, but partition discovery and streaming metadata logs require a single root path.
    standalone_paths = [
        path
        for path in paths
        if storage.list_names(spark, path, "{*=*,_spark_metadata}")
    ]
    flat_paths = [path for path in paths if path not in standalone_paths]
    path_groups = ([flat_paths] if flat_paths else []) + [
        [path] for path in standalone_paths
    ]
    return union_aligned(reader.parquet(*roots) for roots in path_groups)


def repartition_single_file(df: DataFrame, path: str, id_column: str) -> DataFrame:
    """Repartition `df` for expensive processing if `path` is a single file that would leave most cores idle.

    Spark reads a Parquet file with at most one task per row group. Blocks of consecutive IDs stay in the
    same partition, as they tend to be written to the same output files. Data read from a folder, or from
    a file with enough row groups, is returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    num_partitions = min(
        storage.get_file_size(spark, path) // MIN_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    if num_partitions < 2 or num_partitions < 2 * storage.count_row_groups(spark, path):
        return df
    return df.repartition(num_partitions, F.floor(F.col(id_column) / _IDS_PER_RUN))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream rows from a single Parquet file, or from files as they arrive in a folder."""
    if storage.is_file(spark, path):
        # The streaming file source only accepts a folder or a glob, so build a glob that matches just this file.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder or '.'}/{{{file_name}}}"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)
