"""DuckDB SQL for the control totals of compacted and reloaded datasets."""

from ledgerwind.ingest.decode_sql import GENERAL_LINES
from ledgerwind.sources.datasets_sql import RESEARCH
from ledgerwind.streaming.records_sql import ARCHIVED_MESSAGES

# The file count is omitted because it cannot be derived from the rows.
RESEARCH_YEARS = f"""
SELECT program_year, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       count(product_indicator) AS n_v1_indicators, count(related_product_indicator) AS n_v2_indicators,
       sum(amount)::DOUBLE AS total
FROM {RESEARCH} GROUP BY ALL
"""

ARCHIVE_HOURS = f"""
SELECT year, month, day, hour, count(*) AS n_rows, count(DISTINCT minute) AS n_minutes,
       count(DISTINCT record_id) AS n_records, sum(amount)::DOUBLE AS total
FROM ({ARCHIVED_MESSAGES}) GROUP BY ALL
"""

YEARS_AFTER_RELOAD = f"""
WITH delivery AS (
    SELECT id AS record_id, year AS program_year, amount FROM {GENERAL_LINES}
    WHERE layout = 'v2' AND reason IS NULL AND year = 2017
), kept AS (
    SELECT record_id, program_year, total_amount_of_payment_usdollars FROM general_v2
    WHERE program_year IS DISTINCT FROM 2017 OR NOT EXISTS (SELECT 1 FROM delivery)
)
SELECT program_year, count(*) AS n_rows, count(DISTINCT record_id) AS n_records, sum(amount)::DOUBLE AS total
FROM (SELECT * FROM delivery UNION ALL SELECT * FROM kept) GROUP BY ALL
"""
