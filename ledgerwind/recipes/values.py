"""Parsing recipes: CSV lines, dates, numbers and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import (
    DateRepair,
    extract_calendar_parts,
    parse_date,
    parse_epoch_seconds,
)
from ledgerwind.functions.numbers import parse_digits, parse_float, parse_money
from ledgerwind.functions.payloads import encode_json_object, parse_json_object
from ledgerwind.ingest.decode import (
    REASON,
    decode_lines,
    fill_empty_text,
    filter_record_lines,
    parse_well_formed_lines,
)
from ledgerwind.layouts import LAYOUTS, RESEARCH_MESSAGE
from ledgerwind.operators.reshape import (
    flatten_struct,
    union_aligned,
    with_column_no_pushdown,
)
from ledgerwind.payments import AMOUNT, PAID_ON, PROGRAM_YEAR, select_fields
from ledgerwind.readings import LOCAL_ZONE
from ledgerwind.sources.datasets import read_general
from ledgerwind.sources.landing import read_landed
from ledgerwind.sources.topics import get_stored_topic
from ledgerwind.streaming.codec import WELL_FORMED_COLUMN, as_lines, decode_records


def _read_general_fields(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    lines = read_landed(spark, data_dir, "general")
    return union_aligned(
        select_fields(
            parse_well_formed_lines(lines.filter(F.col("layout") == version), layout),
            "line_id",
            *columns,
        )
        for version, layout in LAYOUTS["general"].items()
    )


def _read_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_lines(get_stored_topic(data_dir, "research_csv_topic").read(spark))


def lines_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the general payment record lines. A line that only mentions a field name is not treated as a header."""
    return filter_record_lines(
        read_landed(spark, data_dir, "general"), LAYOUTS["general"]["v2"]
    )


def typed_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the CSV topic with the v2 research layout, keeping invalid lines with their reject reason."""
    layout = LAYOUTS["research"]["v2"]
    decoded = decode_lines(
        filter_record_lines(_read_csv_messages(spark, data_dir), layout), layout
    )
    return select_fields(
        decoded,
        "message_id",
        "record_id",
        PROGRAM_YEAR,
        "amount",
        "paid_on",
        "payer",
        "study",
        REASON,
    )


def empty_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill empty text fields with '' so they work as grouping and join keys. Empty amounts stay null."""
    text_columns = ["hospital_id", "specialty", "state"]
    fields = _read_general_fields(spark, data_dir, *text_columns, "amount")
    return fill_empty_text(fields, text_columns).withColumn(
        "amount", parse_money(F.col("amount"))
    )


def dates_in_two_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse general payment dates as month/day/year or day-month-year, returning null if neither matches."""
    raw_date = F.col(PAID_ON)
    return _read_general_fields(spark, data_dir, PAID_ON).select(
        "line_id", raw_date.alias("written"), parse_date(raw_date).alias("paid_on")
    )


def repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse general payment dates with the ingestion rules, replacing implausible years."""
    raw_date, repair = F.col(PAID_ON), DateRepair()
    return _read_general_fields(spark, data_dir, PAID_ON).select(
        "line_id",
        raw_date.alias("written"),
        repair.parse(raw_date).alias("paid_on"),
        repair.outcome(raw_date).alias("outcome"),
    )


def numbers_from_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the record ID (long), program year (int) and amount (float) from each binary CSV payload."""
    return parse_well_formed_lines(
        _read_csv_messages(spark, data_dir), RESEARCH_MESSAGE
    ).select(
        "message_id",
        parse_digits(F.col("record_id"), "bigint").alias("record_id"),
        parse_digits(F.col(PROGRAM_YEAR), "int").alias(PROGRAM_YEAR),
        parse_float(F.col(AMOUNT)).alias("amount"),
    )


def local_broker_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the local year, month, day, hour and minute from each weather message's broker timestamp."""
    parts = extract_calendar_parts(
        "broker_ts", ("year", "month", "day", "hour", "minute"), LOCAL_ZONE
    )
    return (
        get_stored_topic(data_dir, "weather_topic")
        .read(spark)
        .select("message_id", "broker_ts")
        .withColumns(parts)
    )


def weather_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weather message's JSON payload and flatten its fields into top-level columns."""
    body = parse_json_object(
        F.col("payload"), "location string, temp_c double, timestamp_s string"
    )
    parsed = with_column_no_pushdown(
        get_stored_topic(data_dir, "weather_topic").read(spark), "body", body
    )
    return flatten_struct(parsed.select("message_id", "body"), "body")


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each weather message's epoch-seconds string to a timestamp."""
    event_time = parse_epoch_seconds(F.col("timestamp_s")).alias("event_time")
    return weather_members(spark, data_dir).select(
        "message_id", "timestamp_s", event_time
    )


def payments_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each general payment's main columns as a JSON object, omitting null fields."""
    payments = select_fields(
        read_general(spark, data_dir),
        "record_id",
        PROGRAM_YEAR,
        "payer",
        "amount",
        "paid_on",
    )
    return payments.select(encode_json_object(F.struct("*")).alias("payload"))


def typed_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode selected fields from each JSON research message. Malformed messages yield nulls."""
    messages = get_stored_topic(data_dir, "research_json_topic").read(spark)
    records = decode_records(
        messages, columns=["record_id", "payer_name", AMOUNT, PAID_ON]
    )
    return select_fields(
        records,
        "message_id",
        WELL_FORMED_COLUMN,
        "record_id",
        "payer",
        "amount",
        "paid_on",
    )
