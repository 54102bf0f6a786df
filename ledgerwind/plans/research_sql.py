"""DuckDB SQL equivalents of the research reports."""

from ledgerwind.sources.datasets_sql import GENERAL, RESEARCH

_BY_INVESTIGATOR = (
    f"(SELECT *, unnest(investigators) AS investigator_id FROM {RESEARCH})"
)

_TEAMMATES = f"(SELECT DISTINCT investigator_id AS a, unnest(investigators) AS b FROM {_BY_INVESTIGATOR})"

INVESTIGATOR_FUNDING = f"""
SELECT investigator_id, program_year, count(*) AS n_payments, count(DISTINCT nullif(study, '')) AS n_studies,
       sum(amount)::DOUBLE AS total, fsum(amount::DOUBLE / len(investigators)) AS allocated
FROM {_BY_INVESTIGATOR} WHERE amount IS NOT NULL GROUP BY ALL
"""

STUDY_SUMMARIES = f"""
SELECT payer_id, study, count(*) AS n_payments, sum(amount)::DOUBLE AS total,
       min(paid_day) AS first_paid_on, max(paid_day) AS last_paid_on,
       count(DISTINCT nullif(hospital_id, '')) AS n_hospitals,
       len(list_distinct(flatten(list(investigators)))) AS n_investigators
FROM {RESEARCH} WHERE payer_id <> '' AND study <> '' GROUP BY payer_id, study
"""

SPONSOR_PAYMENTS = f"""
WITH engagements AS (
    SELECT payer_id, investigator_id, min(paid_day) AS research_from, max(paid_day) AS research_to,
           sum(amount)::DOUBLE AS research_total
    FROM {_BY_INVESTIGATOR} WHERE payer_id <> '' AND paid_on IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT e.*, count(*) AS n_general, sum(amount)::DOUBLE AS general_total
FROM engagements e JOIN {GENERAL} g ON g.payer_id = e.payer_id AND physician_id = investigator_id
WHERE amount IS NOT NULL AND paid_day BETWEEN research_from - 365 AND research_to
GROUP BY ALL
"""

NETWORKS = f"""
WITH RECURSIVE links AS {_TEAMMATES},
reachable(investigator_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT b, origin FROM reachable JOIN links ON a = investigator_id WHERE origin < b
)
SELECT investigator_id, min(origin) AS network_id, count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reachable GROUP BY investigator_id
"""

INFLUENCE = f"""
WITH RECURSIVE links AS (SELECT * FROM {_TEAMMATES} WHERE a <> b),
nodes AS (SELECT a AS node, count(*) AS degree, count(*) OVER () AS n FROM links GROUP BY a),
ranks(step, node, degree, n, score) AS (
    SELECT 0, node, degree, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, b, count(*), n, 0.15::DOUBLE / n + 0.85 * sum(score / degree)
    FROM ranks JOIN links ON a = node WHERE step < 20 GROUP BY step, b, n
)
SELECT node AS investigator_id, degree AS n_neighbours, score FROM ranks WHERE step = 20
"""
