"""DuckDB SQL equivalents of the physician reports."""

from ledgerwind.sources.datasets_sql import GENERAL, RESEARCH

PHYSICIAN_DIRECTORY = f"""
SELECT physician_id, physician_first_name AS first_name, physician_last_name AS last_name, specialty,
       recipient_city AS city, state,
       count(DISTINCT (coalesce(physician_first_name, ''), coalesce(physician_last_name, '')))
           OVER (PARTITION BY physician_id) AS n_names
FROM {GENERAL} WHERE physician_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY physician_id
    ORDER BY paid_on DESC NULLS LAST, record_id DESC, published DESC NULLS LAST,
             payment_publication_date DESC, layout DESC) = 1
"""

FUNDING_PROFILES = f"""
WITH roles AS (
    SELECT 'general' AS role, physician_id, payer_id, program_year, amount FROM {GENERAL}
    UNION ALL SELECT 'research', physician_id, payer_id, program_year, amount FROM {RESEARCH}
    UNION ALL SELECT 'investigator', unnest(investigators), payer_id, program_year, amount FROM {RESEARCH}
)
SELECT physician_id,
       coalesce(sum(amount) FILTER (role = 'general'), 0)::DOUBLE AS general_total,
       coalesce(sum(amount) FILTER (role = 'research'), 0)::DOUBLE AS research_total,
       coalesce(sum(amount) FILTER (role = 'investigator'), 0)::DOUBLE AS investigator_total,
       count(DISTINCT nullif(payer_id, '')) AS n_payers,
       min(program_year) AS first_year, max(program_year) AS last_year
FROM roles WHERE physician_id <> '' GROUP BY physician_id
"""

BEST_PAID_PHYSICIANS = f"""
SELECT payer_id, (row_number() OVER (PARTITION BY payer_id ORDER BY sum(amount) DESC, physician_id))::INT AS place,
       physician_id, sum(amount)::DOUBLE AS total
FROM {GENERAL} WHERE payer_id <> '' AND physician_id <> '' AND amount IS NOT NULL
GROUP BY payer_id, physician_id QUALIFY place <= 20
"""

TRAILING_FUNDING = f"""
WITH daily AS (
    SELECT physician_id, paid_day, sum(amount) AS amount, count(*) AS n FROM {GENERAL}
    WHERE physician_id <> '' AND paid_on IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT physician_id, paid_day AS paid_on, amount::DOUBLE AS day_total,
       (sum(amount) OVER past_year)::DOUBLE AS trailing_total, (sum(n) OVER past_year)::BIGINT AS trailing_payments
FROM daily
WINDOW past_year AS (PARTITION BY physician_id ORDER BY paid_day RANGE INTERVAL 364 DAYS PRECEDING)
"""

SPECIALTY_ROLLUP = f"""
SELECT program_year, (2 - grouping(branch) - grouping(field))::INT AS depth, branch, field, count(*) AS n_payments,
       count(DISTINCT nullif(physician_id, '')) AS n_physicians, sum(amount)::DOUBLE AS total
FROM (SELECT *, split_part(specialty, '|', 1) AS branch, split_part(specialty, '|', 2) AS field
      FROM {GENERAL} WHERE specialty <> '')
GROUP BY program_year, ROLLUP (branch, field)
"""
