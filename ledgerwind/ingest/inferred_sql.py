"""DuckDB SQL equivalent of the CSV conversion with schema inference."""

from ledgerwind.ingest.decode_sql import GENERAL_LINES, money_sql

CONVERTED_GENERAL = f"""
SELECT id AS record_id, nullif(payer_name, '') AS payer, nullif(physician_specialty, '') AS specialty,
       {money_sql('total_amount_of_payment_usdollars')} AS amount, real_day AS paid_on
FROM {GENERAL_LINES} WHERE layout = 'v2'
"""
