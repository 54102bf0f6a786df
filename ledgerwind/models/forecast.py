"""Forecast each location's mean temperature one hour ahead."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwind.functions.dates import period_number
from ledgerwind.plans.temperatures import HOUR_SECONDS
from ledgerwind.readings import complete_readings
from ledgerwind.sources.topics import get_stored_topic
from ledgerwind.workspace import materialize

FEATURES = ("cycle_sin", "cycle_cos", "late_lead", "spike_pull")

# Shrinks the weights towards zero, which matters only when there are few training examples.
_RIDGE_PENALTY = 0.05
_RECENCY_SECONDS = 600


def build_hourly_features(readings: DataFrame) -> DataFrame:
    """Return the mean `actual_c` per location and `hour`, with `previous_c` and `FEATURES` from the previous hour.

    Lagged columns are null if the previous hour has no readings. No feature uses the target hour's readings.

    - `cycle_sin`, `cycle_cos`: change in cyclical time of day from the previous readings to the target hour's midpoint.
    - `late_lead`: the previous hour's recency-weighted mean minus its mean.
    - `spike_pull`: the previous hour's trimmed mean (excluding its minimum and maximum) minus its mean.
    """
    epoch_seconds = F.unix_seconds("event_time")
    temp = F.col("temp_c")
    n = F.count("*")
    recency_weight = F.exp(
        F.pmod(epoch_seconds, F.lit(HOUR_SECONDS)) / _RECENCY_SECONDS
    )
    hourly_df = readings.groupBy(
        "location", period_number("event_time", HOUR_SECONDS).alias("hour")
    ).agg(
        F.struct(
            F.avg(temp).alias("mean"),
            F.avg(F.sin(_day_angle(epoch_seconds))).alias("sin"),
            F.avg(F.cos(_day_angle(epoch_seconds))).alias("cos"),
            (F.sum(temp * recency_weight) / F.sum(recency_weight)).alias("late"),
            F.when(n > 2, (F.sum(temp) - F.min(temp) - F.max(temp)) / (n - 2))
            .otherwise(F.avg(temp))
            .alias("trimmed"),
        ).alias("this")
    )
    location_window = Window.partitionBy("location").orderBy("hour")
    previous_stats = F.when(
        F.lag("hour").over(location_window) == F.col("hour") - 1,
        F.lag("this").over(location_window),
    )
    midpoint_angle = _day_angle((F.col("hour") + 0.5) * HOUR_SECONDS)
    return hourly_df.withColumn("before", previous_stats).select(
        "location",
        "hour",
        F.col("this.mean").alias("actual_c"),
        F.col("before.mean").alias("previous_c"),
        (F.sin(midpoint_angle) - F.col("before.sin")).alias("cycle_sin"),
        (F.cos(midpoint_angle) - F.col("before.cos")).alias("cycle_cos"),
        F.expr("before.late - before.mean AS late_lead"),
        F.expr("before.trimmed - before.mean AS spike_pull"),
    )


def fit_hourly_change(training_df: DataFrame) -> Column:
    """Fit a ridge regression on `build_hourly_features` rows and return the predicted hourly change (zero if no rows)."""
    terms = [*map(F.col, FEATURES), F.expr("actual_c - previous_c")]
    cross_products = (
        F.coalesce(F.sum(F.col(name) * term), F.lit(0.0))
        for name in FEATURES
        for term in terms
    )
    normal_equations = np.reshape(
        training_df.select(F.array(*cross_products)).first()[0],
        (len(FEATURES), len(terms)),
    )
    weights = np.linalg.solve(
        normal_equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)),
        normal_equations[:, -1],
    )
    return sum(F.col(name) * float(weight) for name, weight in zip(FEATURES, weights))


def backtest(readings: DataFrame, test_hours: int = 24) -> DataFrame:
    """Forecast the last `test_hours` hours with one model for all locations, trained on the preceding hours."""
    hourly_df = materialize(build_hourly_features(readings), "hours")
    last_hour = hourly_df.agg(F.max("hour")).first()[0] or 0
    examples_df = hourly_df.filter(F.col("previous_c").isNotNull())
    is_test = F.col("hour") > last_hour - test_hours
    return examples_df.filter(is_test).select(
        "location",
        F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("start_time"),
        "actual_c",
        "previous_c",
        (F.col("previous_c") + fit_hourly_change(examples_df.filter(~is_test))).alias(
            "forecast_c"
        ),
    )


def _day_angle(epoch_seconds: Column) -> Column:
    return epoch_seconds * (2 * math.pi / (24 * HOUR_SECONDS))


def forecast_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour-ahead forecasts and actual temperatures for the last day of the weather topic."""
    return backtest(
        complete_readings(get_stored_topic(data_dir, "weather_topic").read(spark))
    )
