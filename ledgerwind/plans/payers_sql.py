"""The payer reports in DuckDB SQL."""

from ledgerwind.sources.datasets_sql import GENERAL

YEAR_OVER_YEAR = f"""
WITH payments AS (
    SELECT payer_id, program_year, physician_id, amount FROM {GENERAL}
    WHERE payer_id <> '' AND program_year IS NOT NULL
), years AS (
    SELECT payer_id, program_year, sum(amount) AS amount, count(DISTINCT nullif(physician_id, '')) AS n_physicians
    FROM payments GROUP BY ALL
), retained AS (
    SELECT payer_id, program_year, count(DISTINCT physician_id) AS n FROM payments this
    WHERE physician_id <> '' AND EXISTS (
        SELECT 1 FROM payments prior WHERE prior.payer_id = this.payer_id AND prior.physician_id = this.physician_id
                                       AND prior.program_year = this.program_year - 1)
    GROUP BY ALL
)
SELECT this.payer_id, this.program_year, this.amount::DOUBLE AS total, prior.amount::DOUBLE AS prior_total,
       100 * (this.amount - prior.amount)::DOUBLE / nullif(abs(prior.amount), 0)::DOUBLE AS growth_pct,
       this.n_physicians, coalesce(retained.n, 0) AS n_retained
FROM years this
LEFT JOIN retained USING (payer_id, program_year)
LEFT JOIN years prior ON prior.payer_id = this.payer_id AND prior.program_year = this.program_year - 1
"""

CONCENTRATION = f"""
WITH payers AS (
    SELECT specialty, program_year, payer_id, sum(amount) AS paid,
           sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY specialty, program_year))::DOUBLE AS share
    FROM {GENERAL} WHERE specialty <> '' AND payer_id <> '' AND amount > 0
    GROUP BY specialty, program_year, payer_id
)
SELECT specialty, program_year, sum(paid)::DOUBLE AS total, count(*) AS n_payers, sum(share * share) AS concentration,
       first(payer_id ORDER BY paid DESC, payer_id) AS top_payer_id, max(share) AS top_share
FROM payers GROUP BY ALL
"""

FAMILIES = f"""
WITH RECURSIVE payments AS (SELECT payer_id, payer, submitter_name, amount FROM {GENERAL} WHERE payer_id <> ''),
names AS (
    SELECT DISTINCT payer_id, regexp_replace(lower(unnest([payer, submitter_name])), '[ ,.]', '', 'g') AS name
    FROM payments
), links AS (SELECT DISTINCT a.payer_id AS a, b.payer_id AS b FROM names a JOIN names b USING (name) WHERE name <> ''),
reachable(payer_id, origin) AS (
    SELECT DISTINCT payer_id, payer_id FROM payments
    UNION SELECT b, origin FROM reachable JOIN links ON a = payer_id WHERE origin < b
), members AS (SELECT payer_id, min(origin) AS family_id FROM reachable GROUP BY ALL),
totals AS (
    SELECT family_id, count(DISTINCT payer_id) AS family_size, sum(amount)::DOUBLE AS family_total
    FROM payments JOIN members USING (payer_id) GROUP BY ALL
)
SELECT payer_id, family_id, family_size, family_total FROM members JOIN totals USING (family_id)
"""

SHARED_PHYSICIANS = f"""
WITH members AS (
    SELECT payer_id, physician_id, count(*) OVER (PARTITION BY payer_id) AS size
    FROM (SELECT DISTINCT payer_id, physician_id FROM {GENERAL} WHERE payer_id <> '' AND physician_id <> '')
)
SELECT a.payer_id AS payer_a, b.payer_id AS payer_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.physician_id = b.physician_id AND a.payer_id < b.payer_id
GROUP BY a.payer_id, b.payer_id, a.size, b.size HAVING 50 * count(*) >= a.size + b.size - count(*)
"""
