"""DuckDB SQL equivalents of the temperature reports."""

from ledgerwind.readings_sql import COMPLETE_READINGS, LOCAL_DAY, MESSAGE_READINGS

DAILY_SUMMARY = f"""
SELECT location, {LOCAL_DAY} AS local_date, count(*) AS n_readings, count(temp_c) AS n_temps,
       avg(temp_c) AS avg_temp_c, min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c
FROM {MESSAGE_READINGS} GROUP BY ALL
"""

RESAMPLED_HOURS = f"""
WITH hours AS (SELECT location, s // 3600 AS h, avg(temp_c) AS mean FROM {COMPLETE_READINGS} GROUP BY ALL),
gaps AS (
    SELECT *, lead(h) OVER in_order - h AS span, lead(mean) OVER in_order - mean AS rise
    FROM hours WINDOW in_order AS (PARTITION BY location ORDER BY h)
)
SELECT location, to_timestamp(h * 3600) AS start_time, mean AS temp_c, false AS filled FROM hours
UNION ALL
SELECT location, to_timestamp((h + step) * 3600), mean + rise * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps WHERE span <= 7)
"""

LATENESS = f"""
SELECT *, 100 * n_missed / n_readings AS missed_pct FROM (
    SELECT location, allowed_minutes,
           count(*) FILTER (epoch_ms(broker_ts) // 1000 >= s // 3600 * 3600 + 3600 + 60 * allowed_minutes) AS n_missed,
           count(*) AS n_readings
    FROM (SELECT *, unnest([0, 10, 60, 360, 1440]) AS allowed_minutes FROM {MESSAGE_READINGS})
    GROUP BY location, allowed_minutes)
"""

CLOCK_ERRORS = f"""
SELECT location, count(*) AS n_readings, count(*) FILTER (ahead > 60) AS n_ahead,
       count(*) FILTER (ahead < -365 * 86400) AS n_reset, max(ahead) FILTER (ahead > 60) AS most_seconds_ahead,
       min(broker_ts) FILTER (wrong) AS first_seen, max(broker_ts) FILTER (wrong) AS last_seen
FROM (SELECT *, s - epoch_ms(broker_ts) // 1000 AS ahead, ahead NOT BETWEEN -365 * 86400 AND 60 AS wrong
      FROM {MESSAGE_READINGS})
GROUP BY location HAVING bool_or(wrong)
"""
