"""DuckDB SQL equivalents of the data quality checks on raw CSV lines."""

from ledgerwind.ingest.decode_sql import ALL_LINES, SCIENTIFIC
from ledgerwind.layouts import LAYOUTS

FAILING_LINES = f"SELECT dataset, line_id, source_file, reason FROM {ALL_LINES} WHERE reason IS NOT NULL"

DATE_OUTCOMES = f"""
SELECT dataset, source_file, date_outcome AS outcome, count(*) AS n_lines, count(real_day) AS n_real_dates
FROM {ALL_LINES} WHERE NOT miscounted GROUP BY ALL
"""

_HEADERS = ", ".join(
    f"('{dataset}', '{version}', string_split('{layout.header}', ','))"
    for dataset, layouts in LAYOUTS.items()
    for version, layout in layouts.items()
)

FIELD_TYPES = f"""
WITH names AS (
    SELECT dataset, layout, unnest(range(len(fields)))::INT AS field_pos, unnest(fields) AS field_name
    FROM (VALUES {_HEADERS}) headers(dataset, layout, fields)
), cells AS (
    SELECT dataset, layout, unnest(range(len(fields)))::INT AS field_pos, unnest(fields) AS cell
    FROM {ALL_LINES} WHERE NOT miscounted
)
SELECT dataset, layout, field_pos, field_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '{SCIENTIFIC}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS n_values
FROM names LEFT JOIN (SELECT * FROM cells WHERE cell <> '') USING (dataset, layout, field_pos)
GROUP BY dataset, layout, field_pos, field_name
"""
