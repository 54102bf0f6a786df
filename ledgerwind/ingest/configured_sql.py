"""DuckDB SQL equivalents of the config-driven loads."""

from ledgerwind.ingest.decode_sql import GENERAL_LINES, RESEARCH_LINES, digits_sql

LOADED_GENERAL = f"""
SELECT id AS record_id, year AS program_year, amount, paid_on, payer_name AS payer,
       physician_specialty AS specialty, contextual_information, product_indicator, related_product_indicator
FROM {GENERAL_LINES} WHERE reason IS NULL
"""

LOADED_RESEARCH = f"""
SELECT id AS record_id, year AS program_year, amount, paid_on, payer_name AS payer,
       teaching_hospital_name AS hospital_name, principal_investigator_1_specialty AS pi1,
       principal_investigator_5_specialty AS pi5, name_of_study AS study, context_of_research,
       product_indicator, related_product_indicator
FROM {RESEARCH_LINES} WHERE reason IS NULL
"""

LENIENTLY_LOADED_GENERAL = f"""
WITH lines AS {GENERAL_LINES}
SELECT id AS record_id, {digits_sql('payer_id', 'BIGINT')} AS payer_id, year AS program_year,
       {digits_sql('number_of_payments', 'INT')} AS payment_count, amount, paid_on, nullif(payer_name, '') AS payer
FROM lines WHERE NOT miscounted
UNION ALL BY NAME
SELECT line_text AS corrupt_line FROM lines WHERE miscounted
"""

RESEARCH_WITH_FLOAT_AMOUNTS = f"""
SELECT record_id, program_year, float_amount AS amount, paid_on, payer_name AS payer, name_of_study AS study
FROM {RESEARCH_LINES}
WHERE NOT miscounted AND (total_amount_of_payment_usdollars = '' OR float_amount IS NOT NULL)
  AND date_outcome NOT IN ('unreadable', 'impossible')
"""


def _loaded_totals_sql(lines_sql: str) -> str:
    return f"""(SELECT physician_specialty AS specialty, year, sum(amount) AS amount
                FROM {lines_sql} WHERE reason IS NULL GROUP BY ALL)"""


LOADED_COMBINED_FUNDING = f"""
SELECT specialty, year AS program_year, (g.amount + r.amount)::DOUBLE AS total
FROM {_loaded_totals_sql(GENERAL_LINES)} g JOIN {_loaded_totals_sql(RESEARCH_LINES)} r USING (specialty, year)
"""
