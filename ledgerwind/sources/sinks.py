"""Dataset and report writers. Writers that overwrite their entire target return the written data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.text import quoted
from ledgerwind.session import WRITE_DEFAULTS, job_defaults
from ledgerwind.sources import storage

ROWS_PER_FILE = 1_000_000
_MIN_ROWS_PER_FILE = 10_000

# A high partition count makes hash collisions between files unlikely with `max_files`. Empty partitions need no task.
_TASK_PER_FILE_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000"
}


def read_back(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Read the dataset at `path` with the schema and column order of `df`. Supports empty datasets."""
    stored_df = df.sparkSession.read.schema(df.schema).format(file_format).load(path)
    return (
        stored_df
        if stored_df.columns == df.columns
        else stored_df.selectExpr(*map(quoted, df.columns))
    )


def limit_files_per_partition(
    df: DataFrame, partition_by: Sequence[str], max_files: int | None
) -> DataFrame:
    """Repartition `df` so that a write produces at most `max_files` files per partition directory.

    Without a limit, no shuffle occurs. With one, the shuffle prevents upstream parallelism from
    being reduced to the number of output files.
    """
    if not max_files:
        return df
    if not partition_by:
        return df.repartition(max_files)
    salted_df = df.withColumn("_file", F.pmod(_row_hash(df, partition_by), max_files))
    return salted_df.repartition(*partition_by, "_file").drop("_file")


def repartition_for_file_size(
    df: DataFrame, partition_by: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Repartition `df` so that a write produces few, evenly sized files in each partition directory.

    Rows are counted first so that each file gets its own task: a small partition becomes one file
    and a large one is split evenly across many. Files hold up to about `rows_per_file` rows.
    """
    if not partition_by:
        return df.repartition(
            max(
                int(_compute_file_counts(df, np.array([df.count()]), rows_per_file)[0]),
                1,
            )
        )
    file_plan = _plan_output_files(df, partition_by, rows_per_file)
    join_condition = [
        F.col(name).eqNullSafe(F.col("_partition")[name]) for name in partition_by
    ]
    file_number = (F.col("_first_file") + F.pmod("_hash", "_n_files")).cast("int")
    return (
        df.withColumn("_hash", _row_hash(df, partition_by))
        .join(df.sparkSession.createDataFrame(file_plan), join_condition)
        .repartitionById(
            max(int(file_plan["_n_files"].to_numpy().sum()), 1), file_number
        )
        .drop("_hash", *file_plan.column_names)
    )


def _row_hash(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Hash each row, preferring cheaper non-string columns. The Spark partition ID spreads out duplicates."""
    hash_columns = [
        name
        for name, dtype in df.dtypes
        if dtype != "string" and name not in partition_by
    ]
    return F.xxhash64(*map(quoted, hash_columns or df.columns), F.spark_partition_id())


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    max_files: int | None = None,
    mode: str = "append",
) -> None:
    """Write `df` as Parquet, with at most `max_files` new files per partition directory.

    `mode` is "append", "overwrite", or "overwrite_partitions" for a dynamic partition overwrite,
    which replaces only the partitions present in `df`.
    """
    df = limit_files_per_partition(df, partition_by, max_files)
    if mode == "overwrite":
        storage.ensure_replaceable(df.sparkSession, path)
    save_mode, overwrite_mode = (
        ("overwrite", "dynamic") if mode == "overwrite_partitions" else (mode, "static")
    )
    writer = (
        df.write.mode(save_mode)
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*partition_by)
    )
    with job_defaults(
        df.sparkSession, WRITE_DEFAULTS | (_TASK_PER_FILE_CONF if max_files else {})
    ):
        (writer.option("maxRecordsPerFile", 0) if max_files else writer).parquet(path)


def overwrite_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    files: int | None = None,
) -> DataFrame:
    """Overwrite a dataset with `df`. Unpartitioned data is split evenly across `files` files, if given."""
    write_parquet(
        df, path, partition_by=partition_by, max_files=files, mode="overwrite"
    )
    return read_back(df, path)


def overwrite_compacted(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    file_format: str = "parquet",
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite a dataset, partitioned or not, with evenly sized files; see `repartition_for_file_size`."""
    spark = df.sparkSession
    storage.ensure_replaceable(spark, path)
    repartitioned_df = repartition_for_file_size(df, partition_by, rows_per_file)
    with job_defaults(spark, WRITE_DEFAULTS):
        writer = repartitioned_df.write.option("partitionOverwriteMode", "static")
        writer.save(path, file_format, mode="overwrite", partitionBy=list(partition_by))
    return read_back(df, path, file_format)


def _plan_output_files(
    df: DataFrame, partition_by: Sequence[str], rows_per_file: int
) -> pa.Table:
    """Return one row per output partition, with its file count and the index of its first file."""
    row_counts_df = df.groupBy(*partition_by).agg(F.count("*").alias("_rows"))
    plan = row_counts_df.select(
        F.struct(*partition_by).alias("_partition"), "_rows"
    ).toArrow()
    n_files = _compute_file_counts(df, plan["_rows"].to_numpy(), rows_per_file)
    return plan.append_column("_n_files", [n_files]).append_column(
        "_first_file", [n_files.cumsum() - n_files]
    )


def _compute_file_counts(
    df: DataFrame, row_counts: np.ndarray, rows_per_file: int
) -> np.ndarray:
    """Return the file count per partition. Small datasets get smaller files to avoid leaving cores idle."""
    rows_per_core = max(
        row_counts.sum() / df.sparkSession.sparkContext.defaultParallelism,
        _MIN_ROWS_PER_FILE,
    )
    return np.ceil(row_counts / min(rows_per_file, rows_per_core)).astype(np.int64)


def write_if_absent(df: DataFrame, folder: str, name: str) -> None:
    """Atomically write `df` to the subdirectory `name` of `folder`, unless it already exists."""
    spark = df.sparkSession
    if not storage.exists(spark, f"{folder}/{name}"):
        with storage.draft_folder(spark, folder) as staging_path:
            write_parquet(df, staging_path)
            storage.move(spark, staging_path, f"{folder}/{name}")


def overwrite_json(
    report_df: DataFrame, path: str, *, single_file: bool = True
) -> DataFrame:
    """Overwrite `path` with a report in JSON Lines format.

    The report is always computed in parallel; `single_file` shuffles only the final rows to one
    task. Disable it for reports that are too large for a single file.
    """
    storage.ensure_replaceable(report_df.sparkSession, path)
    if single_file:
        report_df.repartition(1).write.option("maxRecordsPerFile", 0).json(
            path, mode="overwrite"
        )
    else:
        report_df.write.json(path, mode="overwrite")
    return read_back(report_df, path, "json")
