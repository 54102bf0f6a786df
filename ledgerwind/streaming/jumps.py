"""Alerts for implausible temperature jumps between consecutive readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.functions.dates import period_number
from ledgerwind.operators.series import consecutive_pairs
from ledgerwind.readings import complete_readings
from ledgerwind.sources.topics import Topic, get_stored_topic
from ledgerwind.streaming.runner import (
    BATCH_COLUMN,
    DEFAULT_TRIGGER_INTERVAL,
    start_stateful_stream,
    await_queries,
)
from ledgerwind.workspace import materialize, create_temp_folder

ALERT_SCHEMA = "message_id bigint, location string, event_time timestamp, temp_c double, previous_temp_c double"

_ID_BITS_PER_SLICE = 18


@dataclass(frozen=True)
class JumpRule:
    """Jump thresholds: a change of more than `degrees` between consecutive readings at most `within_seconds` apart."""

    degrees: float = 5.0
    within_seconds: int = 600
    lateness_seconds: int = 600


def detect_jumps(readings_df: DataFrame, rule: JumpRule = JumpRule()) -> DataFrame:
    """Return readings that match `rule`, with `previous_temp_c`. Event time and message ID determine the sequence."""
    is_recent = (
        F.unix_seconds("row.event_time") - F.unix_seconds("previous.event_time")
        <= rule.within_seconds
    )
    exceeds_threshold = (
        F.abs(F.col("row.temp_c") - F.col("previous.temp_c")) > rule.degrees
    )
    # A burst of duplicate readings shares one timestamp, so also bucket by message ID to avoid skew.
    sub_bucket = F.struct(
        "event_time", F.shiftright("message_id", _ID_BITS_PER_SLICE).alias("ids")
    )
    return (
        consecutive_pairs(
            readings_df,
            ["location"],
            [period_number("event_time", 3600), sub_bucket],
            _build_sort_key(),
        )
        .filter(is_recent & exceeds_threshold)
        .selectExpr(
            "row.message_id",
            "location",
            "row.event_time",
            "row.temp_c",
            "previous.temp_c AS previous_temp_c",
        )
    )


def start_jump_alerts(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    rule: JumpRule = JumpRule(),
) -> StreamingQuery:
    """Append an alert to `path` for each jump once the watermark reaches it.

    The watermark trails the maximum event time by `rule.lateness_seconds`. Readings at or before it are
    finalized, and late arrivals are dropped. Each micro-batch runs batch detection on the newly finalized
    readings. State holds only the pending readings and the latest finalized reading per location.
    High-volume locations are split across multiple tasks.
    """

    def is_behind_watermark(df: DataFrame) -> Column:
        max_time = df.agg(F.max(F.unix_seconds("event_time"))).first()[0]
        return (
            F.lit(False)
            if max_time is None
            else F.unix_seconds("event_time") <= max_time - rule.lateness_seconds
        )

    def process_batch(
        batch_df: DataFrame, state_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        on_time_df = (
            batch_df
            if state_df is None
            else batch_df.filter(~is_behind_watermark(state_df)).unionByName(state_df)
        )
        readings_df = materialize(on_time_df, "readings")
        is_finalized = is_behind_watermark(readings_df)
        finalized_df = readings_df.filter(is_finalized)
        latest_df = (
            finalized_df.groupBy("location")
            .agg(F.max(_build_sort_key()).alias("last"))
            .select("location", "last.*")
        )
        return detect_jumps(finalized_df, rule), readings_df.filter(
            ~is_finalized
        ).unionByName(latest_df)

    return start_stateful_stream(
        complete_readings(topic.stream(spark)).drop("broker_ts"),
        process_batch,
        path,
        checkpoint,
        interval,
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alerts written by `start_jump_alerts`."""
    return spark.read.schema(ALERT_SCHEMA).parquet(path).drop(BATCH_COLUMN)


def _build_sort_key() -> Column:
    return F.struct("event_time", "message_id", "temp_c")


def stream_temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather topic readings that differ from the previous reading by more than five degrees."""
    temp_dir = create_temp_folder(spark, "jumps")
    topic = get_stored_topic(data_dir, "weather_topic")
    await_queries(
        start_jump_alerts(
            spark, topic, f"{temp_dir}/out", f"{temp_dir}/checkpoint", interval=None
        )
    )
    return read_alerts(spark, f"{temp_dir}/out")
