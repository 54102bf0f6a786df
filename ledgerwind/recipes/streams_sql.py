"""DuckDB reference queries for the streaming recipes."""

from ledgerwind.readings_sql import LOCAL_DAY, MESSAGE_READINGS
from ledgerwind.sources.datasets_sql import RESEARCH
from ledgerwind.streaming.codec_sql import CSV_MESSAGES
from ledgerwind.streaming.weather_sql import READINGS_WITHIN_WATERMARK

WEATHER_MESSAGES = (
    "SELECT message_id, broker_ts, decode(payload) AS line_text FROM weather_topic"
)

CSV_TOPIC_LINES = (
    "SELECT message_id, broker_ts, decode(payload) AS line_text FROM research_csv_topic"
)

PUBLISHED_RECORDS = f"""
SELECT NULL::VARCHAR AS message_key, record_id::VARCHAR AS record_id, payer, amount, paid_on
FROM {RESEARCH} WHERE layout = 'v2'
"""

LINES_BY_MINUTE = f"""
SELECT message_id, broker_ts, line_text, year(utc)::INT AS year, month(utc)::INT AS month, day(utc)::INT AS day,
       hour(utc)::INT AS hour, minute(utc)::INT AS minute
FROM (SELECT *, broker_ts AT TIME ZONE 'UTC' AS utc FROM ({CSV_TOPIC_LINES}))
"""

READINGS_BY_DAY = f"""
SELECT message_id, broker_ts, location, to_timestamp(s) AS event_time, temp_c,
       year({LOCAL_DAY})::INT AS year, month({LOCAL_DAY})::INT AS month, day({LOCAL_DAY})::INT AS day
FROM {MESSAGE_READINGS}
"""

LOADED_MESSAGES = f"""
SELECT id AS record_id, year AS program_year, payer_name AS payer, amount, paid_on
FROM {CSV_MESSAGES} WHERE NOT skipped AND reason IS NULL
"""

HOURLY_TRAFFIC = """
SELECT to_timestamp(start_s) AS start_time, to_timestamp(start_s + 3600) AS end_time, count(*) AS n_messages,
       sum(octet_length(payload))::BIGINT AS n_bytes
FROM (SELECT *, epoch_ms(broker_ts) // 3600000 * 3600 AS start_s FROM weather_topic)
WHERE start_s + 3600 + 600 <= (SELECT max(epoch_ms(broker_ts)) // 1000 FROM weather_topic) GROUP BY start_s
"""

ON_TIME_READINGS = f"""
SELECT to_timestamp(start_s) AS start_time, count(*) AS n_readings
FROM (SELECT s // 3600 * 3600 AS start_s FROM {READINGS_WITHIN_WATERMARK})
WHERE start_s + 3600 + 600 <= (SELECT max(s) FROM {MESSAGE_READINGS}) GROUP BY start_s
"""
