"""DuckDB reference queries for the parsing recipes."""

from ledgerwind.ingest.decode_sql import GENERAL_LINES
from ledgerwind.sources.datasets_sql import GENERAL
from ledgerwind.streaming.codec_sql import (
    CSV_MESSAGES,
    JSON_MESSAGES,
    NUMBER_TYPES,
    json_object_sql,
)

LINES_WITHOUT_HEADERS = (
    f"SELECT line_id, source_file, layout, line_text FROM {GENERAL_LINES}"
)

TYPED_CSV_MESSAGES = f"""
SELECT message_id, id AS record_id, year AS program_year, amount, paid_on, coalesce(payer_name, '') AS payer,
       coalesce(name_of_study, '') AS study, reason AS reject_reason
FROM {CSV_MESSAGES} WHERE NOT skipped
"""

EMPTY_FIELDS = f"""
SELECT line_id, teaching_hospital_id AS hospital_id, physician_specialty AS specialty, recipient_state AS state, amount
FROM {GENERAL_LINES} WHERE NOT miscounted
"""

DATES_IN_TWO_FORMATS = f"""
SELECT line_id, nullif(date_of_payment, '') AS written, real_day AS paid_on FROM {GENERAL_LINES} WHERE NOT miscounted
"""

REPAIRED_DATES = f"""
SELECT line_id, nullif(date_of_payment, '') AS written, paid_on, date_outcome AS outcome
FROM {GENERAL_LINES} WHERE NOT miscounted
"""

NUMBERS_FROM_BYTES = f"""
SELECT message_id, id AS record_id, year AS program_year, float_amount AS amount
FROM {CSV_MESSAGES} WHERE NOT skipped AND NOT miscounted
"""

LOCAL_BROKER_TIMES = """
SELECT message_id, broker_ts, year(clock)::INT AS year, month(clock)::INT AS month, day(clock)::INT AS day,
       hour(clock)::INT AS hour, minute(clock)::INT AS minute
FROM (SELECT *, broker_ts AT TIME ZONE 'Asia/Kolkata' AS clock FROM weather_topic)
"""

WEATHER_JSON_FIELDS = f"""
SELECT message_id, body ->> 'location' AS location,
       CASE WHEN json_type(body, '$.temp_c') IN {NUMBER_TYPES} THEN (body ->> 'temp_c')::DOUBLE END AS temp_c,
       body ->> 'timestamp_s' AS timestamp_s
FROM (SELECT message_id, {json_object_sql('decode(payload)')} AS body FROM weather_topic)
"""

EVENT_TIMES = f"""
SELECT message_id, timestamp_s,
       CASE WHEN regexp_full_match(timestamp_s, '[0-9]{{1,10}}')
            THEN to_timestamp(timestamp_s::BIGINT) END AS event_time
FROM ({WEATHER_JSON_FIELDS})
"""

PAYMENTS_AS_JSON = f"""
SELECT '{{' || concat_ws(',', '"record_id":' || record_id, '"program_year":' || program_year,
                         CASE WHEN payer IS NOT NULL THEN '"payer":' || to_json(payer) END, '"amount":' || amount,
                         strftime(paid_on AT TIME ZONE 'UTC', '"paid_on":"%Y-%m-%dT%H:%M:%S.%gZ"')) || '}}' AS payload
FROM {GENERAL}
"""

TYPED_JSON_MESSAGES = f"SELECT message_id, well_formed, record_id, payer, amount, paid_on FROM {JSON_MESSAGES}"
