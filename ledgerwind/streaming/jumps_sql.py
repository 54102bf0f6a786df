"""DuckDB SQL for the temperature jump alerts."""

from ledgerwind.readings_sql import COMPLETE_READINGS

JUMPS = f"""
WITH linked AS (
    SELECT *, lag(s) OVER in_order AS previous_s, lag(temp_c) OVER in_order AS previous_temp_c
    FROM {COMPLETE_READINGS} WINDOW in_order AS (PARTITION BY location ORDER BY s, message_id)
)
SELECT message_id, location, to_timestamp(s) AS event_time, temp_c, previous_temp_c FROM linked
WHERE s - previous_s <= 600 AND abs(temp_c - previous_temp_c) > 5 AND s + 600 <= (SELECT max(s) FROM linked)
"""
