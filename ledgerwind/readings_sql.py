"""DuckDB SQL for parsing temperature readings into `location`, `temp_c` and `s` (epoch seconds)."""

from ledgerwind.ingest.decode_sql import PLAIN_DECIMAL
from ledgerwind.streaming.codec_sql import NUMBER_TYPES, json_object_sql

LOCAL_DAY = "CAST(to_timestamp(s) AT TIME ZONE 'Asia/Kolkata' AS DATE)"

MESSAGE_READINGS = f"""(
    SELECT message_id, broker_ts, body ->> 'location' AS location,
           CASE WHEN json_type(body, '$.temp_c') IN {NUMBER_TYPES} THEN (body ->> 'temp_c')::DOUBLE END AS temp_c,
           TRY_CAST(body ->> 'timestamp_s' AS BIGINT) AS s
    FROM (SELECT *, {json_object_sql('decode(payload)')} AS body FROM weather_topic)
    WHERE regexp_full_match(body ->> 'timestamp_s', '[0-9]{{1,10}}'))"""

COMPLETE_READINGS = f"(SELECT * FROM {MESSAGE_READINGS} WHERE location IS NOT NULL AND temp_c IS NOT NULL)"

RESPONSE_READINGS = f"""(
    SELECT location_name AS location, TRY_CAST(member ->> '$' AS DOUBLE) AS temp_c, epoch_us(fetched_at) // 1000000 AS s
    FROM (SELECT *, json_extract({json_object_sql('response_body')}, '$.current_observation.condition.temperature') AS member
          FROM weather_responses)
    WHERE json_type(member) IN {NUMBER_TYPES}
       OR json_type(member) = 'VARCHAR' AND regexp_full_match(member ->> '$', '{PLAIN_DECIMAL}'))"""
