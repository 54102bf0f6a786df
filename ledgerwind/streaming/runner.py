"""Helpers for running streaming queries. Every query has a checkpoint and resumes from it on restart.

A job's `interval` is its processing-time trigger interval, such as "30 seconds". With None, the query
uses the available-now trigger: it processes all available data and then stops.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerwind.session import WRITE_DEFAULTS, job_defaults
from ledgerwind.sources import storage
from ledgerwind.sources.sinks import read_back, write_if_absent, write_parquet
from ledgerwind.sources.versioned import UpsertTable
from ledgerwind.workspace import job_workspace, create_temp_folder

DEFAULT_TRIGGER_INTERVAL = "30 seconds"

# Partition column for outputs that are partitioned by micro-batch.
BATCH_COLUMN = "batch"

# For state that grows with message volume: store it on disk in RocksDB, with changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Artifact isolation gives each query its own class loader, so generated code is recompiled on every start.
_NO_ARTIFACT_ISOLATION_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

# A query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query. `settings` apply only to this query and never override values set on the session.

    The number of state partitions is `spark.sql.shuffle.partitions` if set, or one per core otherwise. The
    checkpoint fixes that number permanently, so set it before the first run if the cluster will grow.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _QUERY_START_LOCK, job_defaults(
        spark,
        {
            **WRITE_DEFAULTS,
            **_NO_ARTIFACT_ISOLATION_SETTINGS,
            **shuffle_settings,
            **(settings or {}),
        },
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def build_file_writer(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataStreamWriter:
    """Build a file sink writer that appends each row to `path` exactly once, even across restarts."""
    return (
        df.writeStream.outputMode("append")
        .format(file_format)
        .partitionBy(*partition_by)
        .option("path", path)
    )


def build_upsert_writer(aggregates: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Build a writer that upserts running aggregates into `table`, writing only the groups that changed."""
    table.create(aggregates.schema)
    return aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries have terminated. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def start_append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    settings: Mapping[str, str] | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that appends each row to `path` exactly once."""
    return start(
        df.sparkSession,
        build_file_writer(df, path, file_format, partition_by),
        checkpoint,
        interval,
        settings,
    )


def start_foreach_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and a unique folder name that is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            batch_df, _batch_name(batch_df.sparkSession, checkpoint, batch_id)
        )

    return start(
        df.sparkSession,
        df.writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def start_stateful_stream(
    df: DataFrame,
    update_state: Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]],
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that persists its state as a table between micro-batches.

    `update_state(batch_df, state_df)` returns the rows to append to `path` exactly once, and the new state.
    `state_df` is None for the first micro-batch.
    """

    def get_state_path(batch_id: int) -> str:
        """Alternate between two state folders so that a retried batch can still read its input state."""
        return f"{checkpoint}/carried/{batch_id % 2}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with job_workspace(spark):
            output_df, state_df = update_state(
                batch_df,
                spark.read.parquet(get_state_path(batch_id - 1)) if batch_id else None,
            )
            write_if_absent(output_df, path, _batch_name(spark, checkpoint, batch_id))
            write_parquet(state_df, get_state_path(batch_id), mode="overwrite")

    storage.make_folder(df.sparkSession, path)
    return start(
        df.sparkSession,
        df.writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def _batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    query_id = json.loads(storage.read_text(spark, f"{checkpoint}/metadata"))["id"]
    return f"{BATCH_COLUMN}={batch_id:010d}-{query_id}"


def run_available_now(
    df: DataFrame,
    settings: Mapping[str, str] | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write all available data from a stream to a new temporary folder and return the output."""
    folder = create_temp_folder(df.sparkSession, "stream")
    await_queries(
        start_append_stream(
            df,
            f"{folder}/out",
            f"{folder}/checkpoint",
            None,
            settings,
            file_format,
            partition_by,
        )
    )
    return read_back(df, f"{folder}/out", file_format)
