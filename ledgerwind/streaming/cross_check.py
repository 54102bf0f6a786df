"""Compare two streaming temperature feeds by location and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.dates import period_number
from ledgerwind.operators.reshape import union_labelled
from ledgerwind.plans.temperatures import HOUR_SECONDS
from ledgerwind.readings import (
    complete_readings,
    read_landed_responses,
    parse_response_readings,
)
from ledgerwind.sources.datasets import table_path
from ledgerwind.sources.topics import Topic, get_stored_topic
from ledgerwind.streaming.runner import (
    BATCH_COLUMN,
    DEFAULT_TRIGGER_INTERVAL,
    start_stateful_stream,
    await_queries,
)
from ledgerwind.workspace import materialize, create_temp_folder

LATENESS_SECONDS = 600
COMPARISON_SCHEMA = (
    "location string, start_time timestamp, n_topic bigint, n_responses bigint, "
    "topic_avg_c double, response_avg_c double"
)

_FEEDS = ("topic", "responses")


def start_compared_feeds(
    spark: SparkSession,
    topic: Topic,
    responses_path: str,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Append a comparison to `path` for each location and hour present in both `topic` and the landed responses.

    An hourly window closes once the latest event time in both feeds is `lateness_seconds` past its end;
    readings that arrive for it later are dropped. State holds one row of partial aggregates per feed,
    location and open window. A feed's latest reading is always in an open window, so the watermark can
    be derived from the state.
    """

    def is_window_closed(hourly_df: DataFrame) -> Column:
        max_times = hourly_df.agg(
            *(_get_feed_metric(feed, "newest") for feed in _FEEDS)
        ).first()
        return (
            F.lit(False)
            if None in max_times
            else (F.col("hour") + 1) * HOUR_SECONDS <= min(max_times) - lateness_seconds
        )

    def process_batch(
        batch_df: DataFrame, state_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        on_time_df = (
            batch_df
            if state_df is None
            else batch_df.filter(~is_window_closed(state_df)).unionByName(state_df)
        )
        aggregations = (
            F.sum("n").alias("n"),
            F.sum("sum_c").alias("sum_c"),
            F.max("newest").alias("newest"),
        )
        hourly_df = materialize(
            on_time_df.groupBy("feed", "location", "hour").agg(*aggregations), "hours"
        )
        is_closed = is_window_closed(hourly_df)
        return _pivot_feeds(hourly_df.filter(is_closed)), hourly_df.filter(~is_closed)

    responses_df = read_landed_responses(spark, responses_path, as_stream=True)
    feeds = map(
        _to_partial_aggregates,
        (complete_readings(topic.stream(spark)), parse_response_readings(responses_df)),
    )
    return start_stateful_stream(
        union_labelled(dict(zip(_FEEDS, feeds)), "feed"),
        process_batch,
        path,
        checkpoint,
        interval,
    )


def read_feed_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly comparisons written by `start_compared_feeds`."""
    return spark.read.schema(COMPARISON_SCHEMA).parquet(path).drop(BATCH_COLUMN)


def _to_partial_aggregates(readings: DataFrame) -> DataFrame:
    return readings.select(
        "location",
        period_number("event_time", HOUR_SECONDS).alias("hour"),
        F.lit(1).cast("bigint").alias("n"),
        F.col("temp_c").alias("sum_c"),
        F.unix_seconds("event_time").alias("newest"),
    )


def _get_feed_metric(feed: str, metric_expr: str) -> Column:
    return F.max(F.when(F.col("feed") == feed, F.expr(metric_expr)))


def _pivot_feeds(hourly_df: DataFrame) -> DataFrame:
    start_time = F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("start_time")
    comparison_df = hourly_df.groupBy("location", start_time).agg(
        _get_feed_metric("topic", "n").alias("n_topic"),
        _get_feed_metric("responses", "n").alias("n_responses"),
        _get_feed_metric("topic", "sum_c / n").alias("topic_avg_c"),
        _get_feed_metric("responses", "sum_c / n").alias("response_avg_c"),
    )
    return comparison_df.filter("n_topic > 0 AND n_responses > 0")


def stream_cross_check_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather topic with the weather service responses by location and hour."""
    temp_dir = create_temp_folder(spark, "cross-check")
    feeds = get_stored_topic(data_dir, "weather_topic"), table_path(
        data_dir, "weather_responses"
    )
    await_queries(
        start_compared_feeds(
            spark, *feeds, f"{temp_dir}/out", f"{temp_dir}/checkpoint", interval=None
        )
    )
    return read_feed_comparison(spark, f"{temp_dir}/out")
