"""DuckDB reference queries for the table recipes."""

from ledgerwind.plans.funding_sql import YEAR_TOTALS
from ledgerwind.readings_sql import MESSAGE_READINGS
from ledgerwind.sources.datasets_sql import GENERAL, RESEARCH

PAYMENT_EXTRACT = f"""
SELECT record_id, payer, amount, paid_day AS paid_on, year(paid_day) = program_year AS in_program_year FROM {GENERAL}
"""

PAYMENTS_OF_ONE_YEAR = f"SELECT record_id, payer, specialty, amount FROM {GENERAL} WHERE program_year = 2015"

PHYSICIANS_OVER_THRESHOLD = f"""
SELECT physician_id, program_year, sum(amount)::DOUBLE AS total FROM {GENERAL}
GROUP BY physician_id, program_year HAVING sum(amount) >= 10000
"""

MONTHLY_FUNDING_WITH_TOTALS = f"""
SELECT payer, hospital_id, month, sum(amount)::DOUBLE AS month_total,
       (sum(sum(amount)) OVER (PARTITION BY payer, hospital_id))::DOUBLE AS total
FROM (SELECT *, month(paid_day)::INT AS month FROM {GENERAL})
WHERE payer IS NOT NULL AND hospital_id IS NOT NULL GROUP BY payer, hospital_id, month
"""

_GENERAL_RESEARCH_JOIN = f"""
(SELECT payer_id, program_year, sum(amount) AS general FROM {GENERAL} GROUP BY ALL)
JOIN (SELECT payer_id, program_year, sum(amount) AS research FROM {RESEARCH} GROUP BY ALL)
USING (payer_id, program_year)
"""

GENERAL_AND_RESEARCH_TOTALS = f"""
SELECT payer_id, program_year, general::DOUBLE AS general_total, research::DOUBLE AS research_total FROM {_GENERAL_RESEARCH_JOIN}
"""

RESEARCH_SHARE = f"""
SELECT payer_id, program_year, (general + research)::DOUBLE AS total,
       100 * research::DOUBLE / nullif(general + research, 0)::DOUBLE AS research_pct
FROM {_GENERAL_RESEARCH_JOIN}
"""

_YEAR_TABLES = " ".join(
    f"""FULL JOIN (SELECT specialty, sum(amount)::DOUBLE AS total_{year} FROM research
                   WHERE program_year = {year} GROUP BY ALL) USING (specialty)"""
    for year in range(2013, 2018)
)

YEARLY_TOTALS_JOINED = f"""
WITH research AS {RESEARCH}
SELECT * FROM (SELECT specialty, sum(amount)::DOUBLE AS total_all_years FROM research GROUP BY ALL) {_YEAR_TABLES}
"""

FUNDING_BY_NATURE = f"""
SELECT nature, form_of_payment_or_transfer_of_value AS form, program_year, sum(amount)::DOUBLE AS total
FROM {GENERAL} GROUP BY ALL
"""

FUNDING_BY_MONTH = f"""
SELECT payer_id, month(paid_day)::INT AS month, sum(amount)::DOUBLE AS total FROM {GENERAL} GROUP BY ALL
"""

MEAN_TEMPERATURES = (
    f"SELECT location, avg(temp_c) AS avg_temp_c FROM {MESSAGE_READINGS} GROUP BY ALL"
)

YEARLY_SHARES_OF_STATE = f"""
SELECT *, 100 * period_total / nullif(total, 0) AS share_pct
FROM (SELECT state, program_year, sum(amount)::DOUBLE AS period_total,
             (sum(sum(amount)) OVER (PARTITION BY state))::DOUBLE AS total
      FROM {GENERAL} GROUP BY state, program_year)
"""

PAYER_YEARS_PIVOTED = f"""
SELECT payer_id, sum(amount)::DOUBLE AS total_all_years, {YEAR_TOTALS} FROM {GENERAL} GROUP BY ALL
"""

BEST_FUNDED_HOSPITALS = f"""
SELECT hospital_name, sum(amount)::DOUBLE AS total FROM {RESEARCH} GROUP BY ALL
ORDER BY sum(amount) DESC NULLS LAST, hospital_name NULLS FIRST LIMIT 20
"""

ALL_PAYMENTS = f"""
SELECT record_id, amount, nature, study, product_indicator, related_product_indicator
FROM (SELECT * FROM {GENERAL} UNION ALL BY NAME SELECT * FROM {RESEARCH})
"""
