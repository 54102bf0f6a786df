"""Batch reports over stored temperature readings. Unlike the streaming jobs, they include all late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import to_local_date, period_number
from ledgerwind.functions.numbers import percentage
from ledgerwind.operators.aggregates import mean_by
from ledgerwind.operators.series import fill_gaps
from ledgerwind.readings import LOCAL_ZONE, complete_readings, readings_in_messages
from ledgerwind.sources.topics import get_stored_topic

HOUR_SECONDS = 3600
ALLOWED_LATENESS_MINUTES = (0, 10, 60, 360, 1440)


def hourly_means(readings: DataFrame) -> DataFrame:
    """Average `temp_c` by location and `hour` (hours since the Unix epoch)."""
    return mean_by(
        readings,
        ["location", period_number("event_time", HOUR_SECONDS).alias("hour")],
        "temp_c",
        "temp_c",
    )


def daily_summary(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute counts and mean, min and max temperature per location and calendar day in time zone `zone`."""
    return readings.groupBy(
        "location", to_local_date("event_time", zone).alias("local_date")
    ).agg(
        F.count("*").alias("n_readings"),
        F.count("temp_c").alias("n_temps"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
    )


def regular_hours(readings: DataFrame, longest_gap: int = 6) -> DataFrame:
    """Resample to hourly means per location, linearly interpolating gaps of up to `longest_gap` hours."""
    series = fill_gaps(
        hourly_means(readings), ["location"], "hour", "temp_c", longest_gap
    )
    start_time = F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("start_time")
    return series.select("location", start_time, "temp_c", "filled")


def lateness(
    readings: DataFrame, allowances: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count readings that arrive after their hourly window closes, per location and allowed lateness in minutes.

    Uses the broker timestamp as a proxy for stream time to estimate what the hourly streaming average would drop.
    """
    window_end = (period_number("event_time", HOUR_SECONDS) + 1) * HOUR_SECONDS
    seconds_late = F.unix_seconds("broker_ts") - window_end
    missed_counts = (
        F.struct(
            F.lit(minutes).alias("allowed_minutes"),
            F.count_if(seconds_late >= 60 * minutes).alias("n_missed"),
        )
        for minutes in allowances
    )
    counts = readings.groupBy("location").agg(
        F.count("*").alias("n_readings"), F.array(*missed_counts).alias("missed")
    )
    missed_pct = percentage(F.col("n_missed"), F.col("n_readings"))
    return counts.select("location", F.inline("missed"), "n_readings").withColumn(
        "missed_pct", missed_pct
    )


def clock_errors(
    readings: DataFrame, tolerance_seconds: int = 60, reset_days: int = 365
) -> DataFrame:
    """Find locations with producer clock skew, measured against the broker timestamp.

    A reading is ahead if its event time is more than `tolerance_seconds` after its arrival. This advances
    the watermark and closes windows early for every location. A reading more than `reset_days` days
    old on arrival indicates a clock reset and is dropped by the streaming jobs.
    """
    skew_seconds = F.unix_seconds("event_time") - F.unix_seconds("broker_ts")
    is_ahead = skew_seconds > tolerance_seconds
    is_reset = skew_seconds < -reset_days * 24 * HOUR_SECONDS
    error_ts = F.when(is_ahead | is_reset, F.col("broker_ts"))
    location_stats = readings.groupBy("location").agg(
        F.count("*").alias("n_readings"),
        F.count_if(is_ahead).alias("n_ahead"),
        F.count_if(is_reset).alias("n_reset"),
        F.max(F.when(is_ahead, skew_seconds)).alias("most_seconds_ahead"),
        F.min(error_ts).alias("first_seen"),
        F.max(error_ts).alias("last_seen"),
    )
    return location_stats.filter(F.col("first_seen").isNotNull())


def daily_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature statistics per location from the entire stored weather topic."""
    return daily_summary(
        readings_in_messages(get_stored_topic(data_dir, "weather_topic").read(spark))
    )


def hourly_temperature_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly temperature series per location, interpolating gaps of up to six hours."""
    return regular_hours(
        complete_readings(get_stored_topic(data_dir, "weather_topic").read(spark))
    )


def reading_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage of readings the hourly stream would drop, per location and lateness threshold."""
    return lateness(
        readings_in_messages(get_stored_topic(data_dir, "weather_topic").read(spark))
    )


def feeder_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations in the weather topic whose producer clocks run ahead or were reset."""
    return clock_errors(
        readings_in_messages(get_stored_topic(data_dir, "weather_topic").read(spark))
    )
