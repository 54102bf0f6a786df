"""DuckDB SQL reference queries for the tables maintained by the research streams."""

from ledgerwind.sources.datasets_sql import RESEARCH, published_sql
from ledgerwind.streaming.codec_sql import CSV_MESSAGES, JSON_MESSAGES

PAYER_TOTALS = f"""
SELECT payer, program_year, count(*) AS n_messages, sum(amount)::DOUBLE AS total
FROM {JSON_MESSAGES} WHERE well_formed GROUP BY ALL
"""

TOPIC_HEALTH = f"""
SELECT to_timestamp(epoch_ms(broker_ts) // 60000 * 60) AS minute_start,
       count(*) FILTER (skipped) AS n_skipped,
       count(*) FILTER (NOT skipped AND message_reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (NOT skipped AND message_reason IS NULL) AS n_accepted,
       count(*) FILTER (NOT skipped AND message_reason IS NULL AND date_outcome = 'replaced') AS n_repaired
FROM {CSV_MESSAGES} GROUP BY ALL
"""

LATEST_RECORDS = f"""
SELECT record_id, message_id, {published_sql()} AS published, change_type, payer, amount
FROM {JSON_MESSAGES} WHERE record_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY published DESC NULLS LAST, broker_ts DESC, message_id DESC) = 1
"""

DEDUPLICATED_MESSAGES = f"""
SELECT DISTINCT ON (payload) record_id, payment_publication_date AS published, payer, amount
FROM {JSON_MESSAGES} WHERE well_formed
"""

HISTORY_FLAGS = f"""
SELECT message_id, record_id, payer_id, amount, stored_max,
       if(stored_max IS NULL, 'no_history', 'above_history') AS reason
FROM {JSON_MESSAGES}
LEFT JOIN (SELECT payer_id, max(amount) AS stored_max FROM {RESEARCH} GROUP BY ALL) USING (payer_id)
WHERE payer_id <> '' AND amount IS NOT NULL AND (stored_max IS NULL OR amount > stored_max)
"""
