"""DuckDB SQL reference queries for each stage of the payment record pipeline."""

from ledgerwind.ingest.decode_sql import RESEARCH_LINES
from ledgerwind.streaming.codec_sql import CSV_MESSAGES, JSON_MESSAGES

PUBLISHED_LINES = "SELECT NULL::VARCHAR AS message_key, line_text AS payload FROM research_lines WHERE layout = 'v2'"

TYPED_MESSAGES = f"""
SELECT record_id, program_year, payer_name AS payer, name_of_study AS study, amount,
       strftime(paid_on AT TIME ZONE 'UTC', '%Y-%m-%dT00:00:00.000Z') AS paid_on,
       174 + (amount IS NOT NULL)::INT + (paid_on IS NOT NULL)::INT AS n_members
FROM {CSV_MESSAGES} WHERE NOT skipped AND message_reason IS NULL
"""

ARCHIVED_MESSAGES = f"""
SELECT broker_ts, year(utc)::INT AS year, month(utc)::INT AS month, day(utc)::INT AS day, hour(utc)::INT AS hour,
       minute(utc)::INT AS minute, record_id, program_year, payer, amount, paid_on
FROM {JSON_MESSAGES}
"""

ARCHIVED_LINES = f"""
SELECT record_id, program_year, payer_name AS payer, name_of_study AS study, context_of_research, amount, paid_on
FROM {RESEARCH_LINES} WHERE layout = 'v2' AND message_reason IS NULL
"""
