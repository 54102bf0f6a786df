"""Streaming recipes: topics, sinks, watermarks, windows and checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import extract_calendar_parts, to_local_date
from ledgerwind.ingest.decode import REASON, decode_lines, filter_record_lines
from ledgerwind.layouts import LAYOUTS, merged_schema
from ledgerwind.payments import AMOUNT, PAID_ON, PROGRAM_YEAR, select_fields
from ledgerwind.readings import LOCAL_ZONE, readings_in_messages
from ledgerwind.sources import storage
from ledgerwind.sources.datasets import read_table
from ledgerwind.sources.sinks import read_back, write_parquet
from ledgerwind.sources.topics import FolderTopic, get_stored_topic
from ledgerwind.streaming.codec import as_lines, decode_records, encode_records
from ledgerwind.streaming.records import ARCHIVE_PARTITIONS
from ledgerwind.streaming.replay import replay_in_batches
from ledgerwind.streaming.runner import (
    run_available_now,
    start,
    start_append_stream,
    await_queries,
)
from ledgerwind.streaming.weather import DATE_PARTITIONS, WATERMARK_DELAY
from ledgerwind.workspace import create_temp_folder


def subscribe_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather topic and return each message's ID, broker timestamp and text."""
    return run_available_now(
        as_lines(
            get_stored_topic(data_dir, "weather_topic", spread=False).stream(spark)
        )
    )


def publish_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the v2 research payments as JSON messages, then read them back and decode them."""
    topic = FolderTopic(create_temp_folder(spark, "topic"))
    research = read_table(spark, data_dir, "research_v2")
    topic.publish(encode_records(research))
    records = decode_records(
        topic.read(spark), columns=["record_id", "payer_name", AMOUNT, PAID_ON]
    )
    return select_fields(
        records,
        F.col("message_key").cast("string"),
        "record_id",
        "payer",
        "amount",
        "paid_on",
    )


def raw_lines_to_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV topic's raw lines to ORC, partitioned by broker timestamp down to the minute."""
    lines = as_lines(
        get_stored_topic(data_dir, "research_csv_topic", spread=False).stream(spark)
    )
    with_partition_cols = lines.withColumns(
        extract_calendar_parts("broker_ts", ARCHIVE_PARTITIONS)
    )
    return run_available_now(
        with_partition_cols, file_format="orc", partition_by=ARCHIVE_PARTITIONS
    )


def readings_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather topic's readings to JSON, partitioned by local event date."""
    readings = readings_in_messages(
        get_stored_topic(data_dir, "weather_topic").stream(spark)
    )
    with_partition_cols = readings.withColumns(
        extract_calendar_parts("event_time", DATE_PARTITIONS, LOCAL_ZONE)
    )
    return run_available_now(
        with_partition_cols, file_format="json", partition_by=DATE_PARTITIONS
    )


def load_batch_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV topic with `foreachBatch`. Each micro-batch overwrites its own folder, so retries are idempotent."""
    folder = create_temp_folder(spark, "batches")
    layout = LAYOUTS["research"]["v2"]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        records = decode_lines(
            filter_record_lines(as_lines(batch), layout), layout
        ).filter(F.col(REASON).isNull())
        write_parquet(
            records.selectExpr(*layout.columns),
            f"{folder}/out/batch={batch_id}",
            mode="overwrite",
        )

    storage.make_folder(spark, f"{folder}/out")
    messages = get_stored_topic(data_dir, "research_csv_topic").stream(spark)
    await_queries(
        start(
            spark,
            messages.writeStream.foreachBatch(load_batch),
            f"{folder}/checkpoint",
            interval=None,
        )
    )
    stored = spark.read.schema(merged_schema([layout])).parquet(f"{folder}/out")
    return select_fields(
        stored, "record_id", PROGRAM_YEAR, "payer", "amount", "paid_on"
    )


def _run_with_daily_restarts(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    topic_name: str,
) -> DataFrame:
    folder = create_temp_folder(spark, "stream")
    for topic in replay_in_batches(
        get_stored_topic(data_dir, topic_name).read(spark), to_local_date("broker_ts")
    ):
        stream = transform(topic.stream(spark))
        await_queries(
            start_append_stream(
                stream, f"{folder}/out", f"{folder}/checkpoint", interval=None
            )
        )
    return read_back(stream, f"{folder}/out")


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather messages and payload bytes per finalized one-hour tumbling window of broker time."""
    messages = (
        get_stored_topic(data_dir, "weather_topic", spread=False)
        .stream(spark)
        .withWatermark("broker_ts", WATERMARK_DELAY)
    )
    hourly = messages.groupBy(F.window("broker_ts", "1 hour")).agg(
        F.count("*").alias("n_messages"),
        F.sum(F.octet_length("payload")).alias("n_bytes"),
    )
    return run_available_now(
        hourly.selectExpr(
            "window.start AS start_time",
            "window.end AS end_time",
            "n_messages",
            "n_bytes",
        )
    )


def readings_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per hour, dropping late readings whose window the watermark has already closed."""

    def count_by_hour(messages: DataFrame) -> DataFrame:
        readings = readings_in_messages(messages).withWatermark(
            "event_time", WATERMARK_DELAY
        )
        hourly = readings.groupBy(F.window("event_time", "1 hour")).count()
        return hourly.selectExpr("window.start AS start_time", "count AS n_readings")

    return _run_with_daily_restarts(spark, data_dir, count_by_hour, "weather_topic")


def copy_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each CSV message exactly once, restarting the stream from its checkpoint for each day of data."""
    return _run_with_daily_restarts(spark, data_dir, as_lines, "research_csv_topic")
