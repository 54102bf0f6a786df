"""The funding reports in DuckDB SQL."""

from ledgerwind.sources.datasets_sql import GENERAL, RESEARCH

PAYER_SPECIALTY_FUNDING = (
    f"SELECT payer, specialty, sum(amount)::DOUBLE AS total FROM {GENERAL} GROUP BY ALL"
)

PAYER_SPECIALTY_FUNDING_YEAR = f"""
SELECT payer, specialty, sum(amount)::DOUBLE AS total FROM {GENERAL} WHERE program_year = 2015 GROUP BY ALL
"""

PAYER_HOSPITAL_FUNDING = f"""
SELECT payer, hospital_name, program_year, sum(amount)::DOUBLE AS total FROM {GENERAL} GROUP BY ALL
"""

PAYER_HOSPITAL_FUNDING_YEAR = (
    f"SELECT * FROM ({PAYER_HOSPITAL_FUNDING}) WHERE program_year = 2015"
)

TOP_SPECIALTY_STATE = f"""
SELECT specialty, state, sum(amount)::DOUBLE AS total FROM {GENERAL} GROUP BY ALL
ORDER BY sum(amount) DESC NULLS LAST, specialty NULLS FIRST, state NULLS FIRST LIMIT 20
"""

TOP_SPECIALTY_STATE_YEAR = f"""
SELECT specialty, state, sum(amount)::DOUBLE AS total FROM {GENERAL} WHERE program_year = 2015 GROUP BY ALL
ORDER BY sum(amount) DESC NULLS LAST, specialty NULLS FIRST, state NULLS FIRST LIMIT 20
"""

CONCENTRATED_HOSPITAL_FUNDING = f"""
WITH months AS (SELECT payer, hospital_id, month(paid_day), sum(amount) AS part FROM {GENERAL} GROUP BY ALL),
pairs AS (SELECT payer, hospital_id, sum(amount) AS whole FROM {GENERAL} GROUP BY ALL)
SELECT payer, hospital_id, 100 * part::DOUBLE / whole::DOUBLE AS funding_percentage
FROM months JOIN pairs USING (payer, hospital_id)
WHERE (whole > 0 AND 10 * part >= 9 * whole) OR (whole < 0 AND 10 * part <= 9 * whole)
"""

COMBINED_SPECIALTY_FUNDING = f"""
SELECT specialty, program_year, (g.amount + r.amount)::DOUBLE AS total
FROM (SELECT specialty, program_year, sum(amount) AS amount FROM {GENERAL} GROUP BY ALL) g
JOIN (SELECT specialty, program_year, sum(amount) AS amount FROM {RESEARCH} GROUP BY ALL) r
USING (specialty, program_year)
"""

RESEARCH_TEAM_FUNDING = f"""
SELECT hospital_name, pi1, pi2, pi3, pi4, pi5, sum(amount)::DOUBLE AS total FROM {RESEARCH} GROUP BY ALL
"""

YEAR_TOTALS = ", ".join(
    f"(sum(amount) FILTER (program_year = {year}))::DOUBLE AS total_{year}"
    for year in range(2013, 2018)
)

RESEARCH_SPECIALTY_BY_YEAR = f"""
SELECT specialty, sum(amount)::DOUBLE AS total_all_years, {YEAR_TOTALS} FROM {RESEARCH} GROUP BY ALL
"""

MONTHLY_SHARE_OF_YEAR = f"""
WITH months AS (
    SELECT payer, year(paid_day)::INT AS year, month(paid_day)::INT AS month, sum(amount) AS part
    FROM {GENERAL} WHERE payer IS NOT NULL AND paid_on IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
), years AS (SELECT payer, year, sum(part) AS whole FROM months GROUP BY ALL)
SELECT payer, year, month, part::DOUBLE AS month_total, whole::DOUBLE AS year_total,
       100 * part::DOUBLE / nullif(whole, 0)::DOUBLE AS share_pct
FROM months JOIN years USING (payer, year)
"""


def _hospital_totals(table: str) -> str:
    return f"""(SELECT teaching_hospital_id AS hospital_id,
        sum(total_amount_of_payment_usdollars)::DOUBLE AS {table}_total FROM {table} GROUP BY ALL)"""


HOSPITAL_FUNDING_OUTER = f"""
SELECT hospital_id, general_v1_total, general_v2_total, research_v1_total, research_v2_total
FROM {_hospital_totals('general_v1')}
FULL JOIN {_hospital_totals('general_v2')} USING (hospital_id)
FULL JOIN {_hospital_totals('research_v1')} USING (hospital_id)
FULL JOIN {_hospital_totals('research_v2')} USING (hospital_id)
"""
