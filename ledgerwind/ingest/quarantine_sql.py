"""DuckDB SQL for the outcome of reprocessing quarantined lines."""

from ledgerwind.ingest.decode_sql import ALL_LINES, typed_sql

_REPAIRED = rf"""(
    SELECT dataset, line_id, reason AS reason_before, miscounted, record_id,
           if(starts_with(program_year, 'FY'), program_year[3:], program_year) AS program_year,
           regexp_extract(total_amount_of_payment_usdollars, '(?s)^\$?(.*?)( USD)?$', 1)
               AS total_amount_of_payment_usdollars,
           CASE WHEN regexp_full_match(date_of_payment, '[0-9]+\.[0-9]+\.[0-9]+')
                    THEN replace(date_of_payment, '.', '-')
                WHEN month_no IS NOT NULL THEN regexp_replace(date_of_payment, '[A-Za-z]+', month_no::VARCHAR)
                ELSE date_of_payment END AS date_of_payment
    FROM (SELECT *, list_position(string_split('Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec', ' '),
                                  regexp_extract(date_of_payment, '^[0-9]+-(...)-[0-9]+$', 1)) AS month_no
          FROM {ALL_LINES} WHERE reason IS NOT NULL))"""

REPROCESSED_LINES = f"""
SELECT dataset, line_id, reason_before, reason AS reason_after, if(reason IS NULL, id, NULL) AS record_id,
       if(reason IS NULL, year, NULL) AS program_year, if(reason IS NULL, amount, NULL) AS amount,
       if(reason IS NULL, paid_on, NULL) AS paid_on
FROM {typed_sql(_REPAIRED)}
"""
