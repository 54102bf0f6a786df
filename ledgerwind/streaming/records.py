"""Streaming pipeline for payment records: CSV files -> raw topic -> JSON topic -> ORC archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.dates import DateRepair, extract_calendar_parts
from ledgerwind.functions.numbers import MONEY
from ledgerwind.ingest.decode import REASON, decode_lines, filter_record_lines
from ledgerwind.layouts import RESEARCH_MESSAGE, Layout, merged_schema
from ledgerwind.operators.reshape import with_column_no_pushdown
from ledgerwind.payments import AMOUNT, PROGRAM_YEAR, select_fields
from ledgerwind.sources import storage
from ledgerwind.sources.files import LINE, read_lines
from ledgerwind.sources.landing import LINE_END, read_landed, restore_by_layout
from ledgerwind.sources.sinks import write_if_absent
from ledgerwind.sources.topics import FolderTopic, Topic, get_stored_topic
from ledgerwind.streaming.codec import (
    WELL_FORMED_COLUMN,
    as_lines,
    decode_records,
    read_header_file,
    record_payload,
)
from ledgerwind.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    start_append_stream,
    start_foreach_batch,
    await_queries,
)
from ledgerwind.workspace import create_temp_folder, scratch_folder

ARCHIVE_PARTITIONS = ("year", "month", "day", "hour", "minute")

# Limit memory use: a task can write many minute partitions, and each open ORC writer buffers every column of a wide schema.
SINGLE_FILE_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "0"}


def publish_files(
    spark: SparkSession, paths: Sequence[str], topic: Topic, line_end: str | None = None
) -> None:
    """Publish each line of the files as a message, including headers and empty lines. Order is not guaranteed."""
    topic.publish(
        read_lines(spark, *paths, line_end=line_end).select(
            F.col(LINE).alias("payload")
        )
    )


def start_csv_to_json(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    header_path: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    dates: DateRepair = DateRepair(),
) -> StreamingQuery:
    """Publish valid CSV lines from `source` to `target` as typed JSON, and write invalid lines to `rejects_path`.

    Each micro-batch is read and parsed once for both sinks. If it is retried after a crash, any output
    it has already written to a folder is left unchanged.
    """
    layout = read_header_file(spark, header_path)
    is_valid = F.col(REASON).isNull()
    outcomes = decode_lines(
        filter_record_lines(as_lines(source.stream(spark)), layout), layout, dates
    ).select(
        F.when(is_valid, record_payload(layout)).cast("binary").alias("payload"),
        F.when(~is_valid, F.struct("message_id", "broker_ts", LINE, REASON)).alias(
            "reject"
        ),
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_df.persist()
        try:
            target.publish_batch(batch_df.filter("payload IS NOT NULL"), batch_name)
            write_if_absent(
                batch_df.filter("reject IS NOT NULL").select("reject.*"),
                rejects_path,
                batch_name,
            )
        finally:
            batch_df.unpersist()

    target.prepare(spark)
    return start_foreach_batch(outcomes, write_batch, checkpoint, interval)


def start_archive(
    spark: SparkSession,
    topic: Topic,
    header_path: str,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    partition_by: Sequence[str] = ARCHIVE_PARTITIONS,
    *,
    header_names: bool = False,
    with_ids: bool = False,
) -> StreamingQuery:
    """Archive every JSON message as an ORC row, partitioned by broker timestamp in UTC.

    Partitioning ignores the payment date, so no message counts as late. Malformed payloads are archived as nulls.
    There is no shuffle, so every task writes to a high-volume partition; `compact_archive` merges their files.
    `header_names` uses the header's original column names, and `with_ids` includes the `message_id` column.
    """
    layout = read_header_file(spark, header_path)
    messages = topic.stream(spark).select(
        *(["message_id"] if with_ids else []), "broker_ts", "payload"
    )
    records = decode_records(
        messages.withColumns(extract_calendar_parts("broker_ts", partition_by)), layout
    ).drop(WELL_FORMED_COLUMN)
    if header_names:
        records = records.withColumnsRenamed(layout.header_names)
    return start_append_stream(
        records,
        path,
        checkpoint,
        interval,
        SINGLE_FILE_WRITER_SETTINGS,
        "orc",
        partition_by,
    )


def replay_into_archive(
    spark: SparkSession,
    paths: Sequence[str],
    raw_topic: Topic,
    json_topic: Topic,
    header_path: str,
    folder: str,
    line_end: str | None = None,
) -> None:
    """Publish CSV files and run both streams until caught up, writing to `archive` and `rejects` under `folder`.

    Each stream also has its own checkpoint under `folder`. Pass empty `paths` to resume a run that
    was interrupted after publishing.
    """
    if paths:
        publish_files(spark, paths, raw_topic, line_end)
    json_checkpoint = f"{folder}/checkpoints/csv-to-json"
    archive_checkpoint = f"{folder}/checkpoints/archive"
    await_queries(
        start_csv_to_json(
            spark,
            raw_topic,
            json_topic,
            header_path,
            f"{folder}/rejects",
            json_checkpoint,
            interval=None,
        )
    )
    await_queries(
        start_archive(
            spark,
            json_topic,
            header_path,
            f"{folder}/archive",
            archive_checkpoint,
            interval=None,
        )
    )


def read_archive(
    spark: SparkSession,
    path: str,
    layout: Layout = RESEARCH_MESSAGE,
    partition_by: Sequence[str] = ARCHIVE_PARTITIONS,
    *,
    header_names: bool = False,
    with_ids: bool = False,
) -> DataFrame:
    """Read the rows committed by `start_archive`. The options must match those used to write the archive."""
    metadata_schema = (
        "message_id bigint, broker_ts timestamp" if with_ids else "broker_ts timestamp"
    )
    schema_parts = [
        metadata_schema,
        merged_schema([layout], header_names),
        *(f"{column} int" for column in partition_by),
    ]
    return spark.read.schema(", ".join(schema_parts)).orc(path)


def archive_stored_topic(
    spark: SparkSession, data_dir: str, folder: str, with_ids: bool = False
) -> DataFrame:
    """Archive the JSON topic in `data_dir` to `<folder>/archive` and return the archived rows."""
    topic = get_stored_topic(data_dir, "research_json_topic")
    header_path = _write_header(spark, folder)
    await_queries(
        start_archive(
            spark,
            topic,
            header_path,
            f"{folder}/archive",
            f"{folder}/checkpoint",
            None,
            with_ids=with_ids,
        )
    )
    return read_archive(spark, f"{folder}/archive", with_ids=with_ids)


def _write_header(spark: SparkSession, folder: str) -> str:
    storage.create_text(spark, f"{folder}/header.csv", RESEARCH_MESSAGE.header)
    return f"{folder}/header.csv"


def _restore_research(spark: SparkSession, data_dir: str, folder: str) -> list[str]:
    return list(
        restore_by_layout(
            read_landed(spark, data_dir, "research", "v2"), folder, ["v2"]
        ).values()
    )


def publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the v2 research files into a topic and return its messages."""
    topic = FolderTopic(create_temp_folder(spark, "topic"))
    with scratch_folder(spark, "delivery") as staging_folder:
        publish_files(
            spark, _restore_research(spark, data_dir, staging_folder), topic, LINE_END
        )
    return topic.read(spark).select(
        F.col("message_key").cast("string"), F.col("payload").cast("string")
    )


def stream_csv_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the research CSV topic to a typed JSON topic and return selected fields and a field count per message."""
    folder = create_temp_folder(spark, "csv-to-json")
    source = get_stored_topic(data_dir, "research_csv_topic")
    target = FolderTopic(f"{folder}/topic")
    header_path = _write_header(spark, folder)
    await_queries(
        start_csv_to_json(
            spark,
            source,
            target,
            header_path,
            f"{folder}/rejects",
            f"{folder}/checkpoint",
            None,
        )
    )

    payload_map = F.from_json(F.col("payload").cast("string"), "map<string, string>")
    field_column_pairs = zip(RESEARCH_MESSAGE.fields, RESEARCH_MESSAGE.columns)
    records = with_column_no_pushdown(
        target.read(spark), "members", payload_map
    ).selectExpr(
        *(f"members['{field}'] AS {column}" for field, column in field_column_pairs),
        "size(members) AS n_members",
    )
    amount = F.col(AMOUNT).cast(MONEY).alias("amount")
    return select_fields(
        records,
        "record_id",
        PROGRAM_YEAR,
        "payer",
        "study",
        amount,
        "paid_on",
        "n_members",
    )


def stream_archive_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the research JSON topic as ORC partitioned by broker minute and return the archived rows."""
    archive = archive_stored_topic(
        spark, data_dir, create_temp_folder(spark, "archive")
    )
    return select_fields(
        archive,
        "broker_ts",
        *ARCHIVE_PARTITIONS,
        "record_id",
        PROGRAM_YEAR,
        "payer",
        "amount",
        "paid_on",
    )


def csv_replay_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the v2 research files through the raw and JSON topics into the archive and return the archived rows."""
    folder = create_temp_folder(spark, "replay")
    raw_topic = FolderTopic(f"{folder}/raw")
    json_topic = FolderTopic(f"{folder}/typed")
    header_path = _write_header(spark, folder)
    with scratch_folder(spark, "delivery") as staging_folder:
        replay_into_archive(
            spark,
            _restore_research(spark, data_dir, staging_folder),
            raw_topic,
            json_topic,
            header_path,
            folder,
            LINE_END,
        )
    archive = read_archive(spark, f"{folder}/archive")
    return select_fields(
        archive,
        "record_id",
        PROGRAM_YEAR,
        "payer",
        "study",
        "context_of_research",
        "amount",
        "paid_on",
    )
