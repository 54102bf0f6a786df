"""Parse temperature readings (`location`, `event_time`, `temp_c`) from messages and weather service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import parse_epoch_seconds
from ledgerwind.functions.numbers import PLAIN_DECIMAL, SCIENTIFIC, matches
from ledgerwind.functions.payloads import encode_json_object, parse_json_object
from ledgerwind.operators.reshape import with_column_no_pushdown
from ledgerwind.sources.files import repartition_single_file, stream_parquet

# Time zone that defines calendar days in the temperature reports.
LOCAL_ZONE = "Asia/Kolkata"

RESPONSE_SCHEMA = "response_id bigint, location_name string, fetched_at timestamp, response_body string"

_MESSAGE_JSON_SCHEMA = "location string, temp_c double, timestamp_s string"
_RESPONSE_BODY_SCHEMA = (
    "current_observation struct<condition struct<temperature variant>>"
)


def readings_in_messages(messages: DataFrame) -> DataFrame:
    """Parse JSON object messages with a valid event time into readings, keeping the message ID and broker timestamp.

    The location is nullable. The temperature is null unless it is a JSON number.
    """
    event_time = parse_epoch_seconds(F.col("body.timestamp_s")).alias("event_time")
    return (
        with_column_no_pushdown(
            messages, "body", parse_json_object(F.col("payload"), _MESSAGE_JSON_SCHEMA)
        )
        .select("message_id", "broker_ts", "body.location", event_time, "body.temp_c")
        .filter(F.col("event_time").isNotNull())
    )


def complete_readings(messages: DataFrame) -> DataFrame:
    """Return the `readings_in_messages` rows with a non-null location and temperature."""
    return readings_in_messages(messages).filter(
        F.col("location").isNotNull() & F.col("temp_c").isNotNull()
    )


def read_landed_responses(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Read the raw weather service responses at `path` as a batch or streaming DataFrame."""
    if as_stream:
        responses = stream_parquet(spark, path, RESPONSE_SCHEMA)
    else:
        responses = spark.read.schema(RESPONSE_SCHEMA).parquet(path)
    return repartition_single_file(responses, path, "response_id")


def parse_response_readings(responses: DataFrame) -> DataFrame:
    """Parse a reading from each response whose current temperature is a JSON number or a quoted plain decimal."""
    body = parse_json_object(F.col("response_body"), _RESPONSE_BODY_SCHEMA)
    temperature_json = F.to_json(
        body["current_observation"]["condition"]["temperature"]
    )
    return (
        with_column_no_pushdown(responses, "written", temperature_json)
        .filter(matches(F.col("written"), f'{SCIENTIFIC}|"{PLAIN_DECIMAL}"'))
        .select(
            F.col("location_name").alias("location"),
            F.col("fetched_at").alias("event_time"),
            F.btrim("written", F.lit('"')).cast("double").alias("temp_c"),
        )
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a JSON `payload`, with the event time as a string of whole epoch seconds."""
    epoch_seconds = F.unix_seconds("event_time").cast("string").alias("timestamp_s")
    return readings.select(
        encode_json_object(F.struct("location", "temp_c", epoch_seconds)).alias(
            "payload"
        )
    )
