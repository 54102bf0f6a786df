"""DuckDB SQL reference queries for the output of the temperature streams once they have caught up."""

from ledgerwind.readings_sql import (
    COMPLETE_READINGS,
    LOCAL_DAY,
    MESSAGE_READINGS,
    RESPONSE_READINGS,
)


def _finalized_hours_sql(readings: str, watermark_source: str) -> str:
    return f"""
    SELECT location, year(local_day)::INT AS year, month(local_day)::INT AS month, day(local_day)::INT AS day,
           to_timestamp(start_s) AS start_time, to_timestamp(start_s + 3600) AS end_time, avg(temp_c) AS avg_temp_c
    FROM (SELECT *, {LOCAL_DAY} AS local_day, s // 3600 * 3600 AS start_s FROM {readings})
    WHERE start_s + 3600 + 600 <= (SELECT max(s) FROM {watermark_source}) GROUP BY ALL"""


OBSERVATIONS = (
    f"SELECT location, temp_c, s::VARCHAR AS timestamp_s FROM {RESPONSE_READINGS}"
)

HOURLY_AVERAGES = _finalized_hours_sql(MESSAGE_READINGS, MESSAGE_READINGS)

HOURLY_RESPONSE_AVERAGES = _finalized_hours_sql(RESPONSE_READINGS, RESPONSE_READINGS)

READINGS_WITHIN_WATERMARK = f"""(
    WITH delivered AS (SELECT *, epoch_ms(broker_ts) // 86400000 AS delivery FROM {MESSAGE_READINGS}),
    progress AS (
        SELECT delivery, max(max(s)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM delivered GROUP BY delivery
    )
    SELECT * FROM delivered JOIN progress USING (delivery)
    WHERE seen IS NULL OR s // 3600 * 3600 + 3600 + 600 > seen)"""

HOURLY_AVERAGES_DAILY_REPLAY = _finalized_hours_sql(
    READINGS_WITHIN_WATERMARK, MESSAGE_READINGS
)

SLIDING_WINDOW_STATS = f"""
WITH readings AS {COMPLETE_READINGS}
SELECT location, to_timestamp(start_s) AS start_time, to_timestamp(start_s + 3600) AS end_time, count(*) AS n_readings,
       avg(temp_c) AS avg_temp_c, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM (SELECT *, (s // 600 - unnest(range(6))) * 600 AS start_s FROM readings)
WHERE start_s + 3600 + 600 <= (SELECT max(s) FROM readings) GROUP BY ALL
"""

FEED_SESSIONS = f"""
WITH seconds AS (SELECT location, s, count(*) AS n FROM {COMPLETE_READINGS} GROUP BY ALL),
breaks AS (SELECT *, coalesce(s - lag(s) OVER (PARTITION BY location ORDER BY s) > 600, true) AS opens FROM seconds),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY location ORDER BY s) AS run FROM breaks)
SELECT location, to_timestamp(min(s)) AS first_time, to_timestamp(max(s)) AS last_time, sum(n)::BIGINT AS n_readings
FROM runs GROUP BY location, run HAVING max(s) + 1200 <= (SELECT max(s) FROM seconds)
"""


def _hourly_stats_sql(readings: str) -> str:
    return f"""(
    SELECT location, start_s, count(*) AS n, avg(temp_c) AS mean
    FROM (SELECT *, s // 3600 * 3600 AS start_s FROM {readings})
    WHERE start_s + 3600 + 600 <= (SELECT max(s) FROM {readings}) GROUP BY location, start_s)"""


FEED_COMPARISON = f"""
SELECT location, to_timestamp(start_s) AS start_time, t.n AS n_topic, r.n AS n_responses,
       t.mean AS topic_avg_c, r.mean AS response_avg_c
FROM {_hourly_stats_sql(COMPLETE_READINGS)} t JOIN {_hourly_stats_sql(RESPONSE_READINGS)} r USING (location, start_s)
"""
