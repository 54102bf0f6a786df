"""Event-time windows over streams of temperature readings.

A window is emitted once, when the watermark (the latest event time across all locations minus the
allowed lateness) passes its end. Its state is then evicted, and late readings for it are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.dates import extract_calendar_parts, to_local_date
from ledgerwind.operators.aggregates import mean_by
from ledgerwind.readings import (
    LOCAL_ZONE,
    complete_readings,
    encode_readings,
    read_landed_responses,
    readings_in_messages,
    parse_response_readings,
)
from ledgerwind.sources.datasets import table_path
from ledgerwind.sources.topics import FolderTopic, Topic, get_stored_topic
from ledgerwind.streaming.replay import replay_in_batches
from ledgerwind.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    run_available_now,
    start,
    start_append_stream,
    build_file_writer,
    await_queries,
)
from ledgerwind.workspace import create_temp_folder

WATERMARK_DELAY = "10 minutes"
DATE_PARTITIONS = ("year", "month", "day")
HOURLY_SCHEMA = "location string, year int, month int, day int, start_time timestamp, end_time timestamp, avg_temp_c double"

# Merge sessions within each partition first, so a high-volume location shuffles sessions instead of readings.
SESSION_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_WINDOW_BOUNDS = ("window.start AS start_time", "window.end AS end_time")


def compute_hourly_averages(
    readings: DataFrame,
    zone: str = LOCAL_ZONE,
    length: str = "1 hour",
    offset: str = "0 seconds",
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Compute the mean temperature per location, tumbling window and calendar day in `zone`.

    Windows start `offset` after whole UTC hours. A window that spans local midnight produces a row for each day.
    """
    date_parts = extract_calendar_parts("event_time", DATE_PARTITIONS, zone)
    watermarked = readings.withColumns(date_parts).withWatermark("event_time", lateness)
    group_keys = ["location", *DATE_PARTITIONS]
    averages = mean_by(
        watermarked,
        [*group_keys, F.window("event_time", length, startTime=offset)],
        "temp_c",
        "avg_temp_c",
    )
    return averages.selectExpr(*group_keys, *_WINDOW_BOUNDS, "avg_temp_c")


def compute_sliding_window_stats(
    readings: DataFrame,
    length: str = "1 hour",
    slide: str = "10 minutes",
    lateness: str = WATERMARK_DELAY,
) -> DataFrame:
    """Compute the reading count and the mean, min and max temperature per location and sliding window."""
    aggregations = {
        "n_readings": F.count,
        "avg_temp_c": F.avg,
        "min_temp_c": F.min,
        "max_temp_c": F.max,
    }
    return (
        readings.withWatermark("event_time", lateness)
        .groupBy("location", F.window("event_time", length, slide))
        .agg(
            *(agg_func("temp_c").alias(name) for name, agg_func in aggregations.items())
        )
        .selectExpr("location", *_WINDOW_BOUNDS, *aggregations)
    )


def sessionize_readings(
    readings: DataFrame, gap_seconds: int = 600, lateness: str = WATERMARK_DELAY
) -> DataFrame:
    """Group each location's readings into sessions with gaps of at most `gap_seconds`. Run with `SESSION_SETTINGS`."""
    return (
        readings.withWatermark("event_time", lateness)
        .groupBy("location", F.session_window("event_time", f"{gap_seconds} seconds"))
        .agg(F.count("*").alias("n_readings"))
        .selectExpr(
            "location",
            "session_window.start AS first_time",
            f"timestamp_micros(unix_micros(session_window.end) - {gap_seconds * 1_000_000}) AS last_time",
            "n_readings",
        )
    )


def start_hourly_average(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    zone: str = LOCAL_ZONE,
    **window: str,
) -> StreamingQuery:
    """Append a topic's hourly averages to `path` as JSON in local time, partitioned by local date."""
    averages = compute_hourly_averages(
        readings_in_messages(topic.stream(spark)), zone, **window
    )
    writer = build_file_writer(averages, path, "json", DATE_PARTITIONS).option(
        "timeZone", zone
    )
    return start(spark, writer, checkpoint, interval)


def read_hourly_averages(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly averages written by `start_hourly_average`."""
    averages = spark.read.schema(HOURLY_SCHEMA).json(path)
    return averages.select(
        "location", *DATE_PARTITIONS, "start_time", "end_time", "avg_temp_c"
    )


def start_observations(
    spark: SparkSession,
    responses_path: str,
    topic: Topic,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Publish the reading from each weather service response that lands in `responses_path`."""
    readings = parse_response_readings(
        read_landed_responses(spark, responses_path, as_stream=True)
    )
    return start(spark, topic.writer(encode_readings(readings)), checkpoint, interval)


def start_moving_ranges(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append a topic's sliding-window temperature statistics to `path` as Parquet."""
    return start_append_stream(
        compute_sliding_window_stats(complete_readings(topic.stream(spark))),
        path,
        checkpoint,
        interval,
    )


def start_feed_sessions(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Sessionize a topic's readings and append the sessions to `path` as Parquet."""
    sessions = sessionize_readings(complete_readings(topic.stream(spark)))
    return start_append_stream(sessions, path, checkpoint, interval, SESSION_SETTINGS)


def _stream_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_readings(get_stored_topic(data_dir, "weather_topic").stream(spark))


def _run_hourly_average(spark: SparkSession, topic: Topic, folder: str) -> None:
    await_queries(
        start_hourly_average(
            spark, topic, f"{folder}/out", f"{folder}/checkpoint", interval=None
        )
    )


def shape_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed weather responses as compact messages and return the parsed payload fields."""
    topic = FolderTopic(create_temp_folder(spark, "topic"))
    responses = read_landed_responses(spark, table_path(data_dir, "weather_responses"))
    topic.publish(encode_readings(parse_response_readings(responses)))
    parsed_payload = F.from_json(
        F.col("payload").cast("string"),
        "location string, temp_c double, timestamp_s string",
    )
    return topic.read(spark).select(F.inline(F.array(parsed_payload)))


def stream_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per location and finalized hourly window of the weather topic."""
    folder = create_temp_folder(spark, "hourly")
    _run_hourly_average(spark, get_stored_topic(data_dir, "weather_topic"), folder)
    return read_hourly_averages(spark, f"{folder}/out")


def stream_hourly_average_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages by replaying the topic one day at a time, resuming from the checkpoint for each day."""
    folder = create_temp_folder(spark, "hourly")
    for topic in replay_in_batches(
        get_stored_topic(data_dir, "weather_topic").read(spark),
        to_local_date("broker_ts"),
    ):
        _run_hourly_average(spark, topic, folder)
    return read_hourly_averages(spark, f"{folder}/out")


def responses_to_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into a readings topic, then aggregate that topic into hourly averages."""
    folder = create_temp_folder(spark, "hourly")
    responses_path = table_path(data_dir, "weather_responses")
    topic = FolderTopic(f"{folder}/topic")
    await_queries(
        start_observations(
            spark, responses_path, topic, f"{folder}/publishing", interval=None
        )
    )
    _run_hourly_average(spark, topic, folder)
    return read_hourly_averages(spark, f"{folder}/out")


def stream_sliding_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature statistics per location over a one-hour window that slides every ten minutes."""
    return run_available_now(
        compute_sliding_window_stats(_stream_stored_readings(spark, data_dir))
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized session windows for each location, which show when its producer was up."""
    return run_available_now(
        sessionize_readings(_stream_stored_readings(spark, data_dir)), SESSION_SETTINGS
    )
