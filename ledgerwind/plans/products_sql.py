"""DuckDB SQL equivalents of the product reports."""

from ledgerwind.layouts import SLOTS
from ledgerwind.sources.datasets_sql import GENERAL

_SLOTS = " UNION ALL ".join(f"""
    SELECT 'v2' AS layout, record_id, program_year, {n} AS slot, product_name_{n} AS name, product_kind_{n} AS kind,
           product_category_or_therapeutic_area_{n} AS area, associated_drug_or_biological_ndc_{n} AS code
    FROM general_v2
    UNION ALL
    SELECT 'v1', record_id, program_year, {n}, name_of_drug_or_biological{n}, 'Drug or Biological', NULL,
           ndc_of_drug_or_biological{n}
    FROM general_v1
    UNION ALL
    SELECT 'v1', record_id, program_year, {n + 5}, name_of_device_or_medical_supply{n}, 'Device or Medical Supply',
           NULL, NULL
    FROM general_v1""" for n in SLOTS)

PRODUCT_SLOTS = f"""
SELECT layout, record_id, program_year, slot, name AS product_name, nullif(kind, '') AS product_kind,
       nullif(area, '') AS product_area, nullif(code, '') AS ndc
FROM ({_SLOTS}) WHERE name <> ''
"""

PRODUCT_FUNDING = f"""
SELECT product, program_year, count(*) AS n_payments, sum(amount)::DOUBLE AS total,
       fsum(amount::DOUBLE / n_products) AS allocated
FROM (SELECT unnest(products) AS product, len(products) AS n_products, program_year, amount FROM {GENERAL})
WHERE amount IS NOT NULL GROUP BY ALL
"""

BUNDLES = f"""
WITH RECURSIVE baskets AS (SELECT list_sort(products) AS basket FROM {GENERAL}),
subsets(chosen, rest) AS (
    SELECT []::VARCHAR[], basket FROM baskets
    UNION ALL
    SELECT list_append(chosen, rest[next]), rest[next + 1:]
    FROM (SELECT chosen, rest, unnest(range(1, len(rest) + 1)) AS next FROM subsets)
)
SELECT array_to_string(chosen, ' | ') AS products, len(chosen)::INT AS n_products, count(*) AS n_payments,
       count(*) / (SELECT count(*) FROM baskets) AS support
FROM subsets WHERE len(chosen) >= 2
GROUP BY chosen HAVING count(*) >= 3 AND 10000 * count(*) >= (SELECT count(*) FROM baskets)
"""
