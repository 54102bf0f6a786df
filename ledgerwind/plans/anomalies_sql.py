"""The payment anomaly detection queries in DuckDB SQL."""

from ledgerwind.sources.datasets_sql import GENERAL

_KNOWN_PARTIES = "payer_id <> '' AND (physician_id <> '' OR hospital_id <> '') AND paid_on IS NOT NULL"

DOUBLE_REPORTS = f"""
SELECT payer_id, coalesce(physician_id, '') AS physician_id, coalesce(hospital_id, '') AS hospital_id, paid_on, amount,
       coalesce(nature, '') AS nature, count(DISTINCT record_id) AS n_records, min(record_id) AS first_record_id
FROM {GENERAL} WHERE {_KNOWN_PARTIES} AND amount IS NOT NULL
GROUP BY ALL HAVING n_records >= 2
"""

REVERSALS = f"""
WITH latest AS (
    SELECT * FROM {GENERAL}
    QUALIFY row_number() OVER (
        PARTITION BY layout, record_id ORDER BY published DESC NULLS LAST, payment_publication_date DESC) = 1
), usable AS (
    SELECT layout, record_id, amount, paid_on, paid_day,
           [payer_id, coalesce(physician_id, ''), coalesce(hospital_id, '')] AS parties
    FROM latest WHERE {_KNOWN_PARTIES}
)
SELECT r.layout, r.record_id, r.amount, o.record_id AS original_record_id,
       (r.paid_day - o.paid_day)::INT AS days_between
FROM usable r LEFT JOIN usable o ON o.parties = r.parties AND o.amount = -r.amount AND o.paid_on <= r.paid_on
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.layout, r.record_id ORDER BY o.paid_on DESC, o.record_id DESC) = 1
"""

OUTLIERS = f"""
WITH positive AS (SELECT record_id, nature, program_year, amount FROM {GENERAL} WHERE amount > 0),
quartiles AS (
    SELECT nature, program_year, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM positive GROUP BY nature, program_year
)
SELECT p.*, q1, q3
FROM positive p JOIN quartiles q
  ON p.nature IS NOT DISTINCT FROM q.nature AND p.program_year IS NOT DISTINCT FROM q.program_year
WHERE amount > q3 + 3 * (q3 - q1)::DECIMAL(28, 2)
"""
