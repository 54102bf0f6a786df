"""DuckDB SQL for research funding after backfilling the archived messages."""

from ledgerwind.ingest.decode_sql import digits_sql
from ledgerwind.sources.datasets_sql import RESEARCH
from ledgerwind.streaming.codec_sql import JSON_MESSAGES, json_object_sql

STORED_AND_ADDED_FUNDING = f"""
WITH versions AS (
    SELECT {digits_sql("record_id", "BIGINT")} AS id, payment_publication_date AS day, amount,
           {json_object_sql("decode(payload)")} ->> 'Physician_Specialty' AS specialty,
           {digits_sql("program_year", "INT")} AS year
    FROM {JSON_MESSAGES} WHERE id IS NOT NULL AND day <> ''
    QUALIFY message_id = min(message_id) OVER (PARTITION BY id, day)
), payments AS (
    SELECT specialty, program_year, amount, false AS added FROM {RESEARCH}
    UNION ALL
    SELECT specialty, year, amount, true FROM versions
    WHERE NOT EXISTS (FROM {RESEARCH} WHERE record_id = id AND payment_publication_date = day)
)
SELECT specialty, program_year, count(*) FILTER (NOT added) AS n_stored, count(*) FILTER (added) AS n_added,
       sum(amount)::DOUBLE AS total
FROM payments GROUP BY ALL
"""
