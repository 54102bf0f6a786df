"""DuckDB SQL for record versioning."""

from ledgerwind.layouts import LAYOUTS
from ledgerwind.sources.datasets_sql import GENERAL, STORED_AND_REFRESH

NEWEST_FIRST = "published DESC NULLS LAST, payment_publication_date DESC"

LATEST_VERSIONS = f"""
SELECT layout, record_id, published, change_type, program_year, payer, amount,
       count(DISTINCT payment_publication_date) OVER record AS n_versions, count(*) OVER record AS n_rows
FROM {GENERAL} WINDOW record AS (PARTITION BY layout, record_id)
QUALIFY row_number() OVER (PARTITION BY layout, record_id ORDER BY {NEWEST_FIRST}) = 1
"""

_HISTORY = f"""
WITH versions AS (
    SELECT * FROM {STORED_AND_REFRESH}
    QUALIFY row_number() OVER (PARTITION BY record_id, payment_publication_date ORDER BY origin = 'stored') = 1
)
SELECT record_id, (row_number() OVER in_order)::INT AS version_no, published AS valid_from,
       lead(published) OVER in_order AS valid_to, change_type, amount,
       lead(record_id) OVER in_order IS NULL AND change_type <> 'DELETED' AS is_current, program_year
FROM versions WINDOW in_order AS (PARTITION BY record_id ORDER BY published NULLS FIRST, payment_publication_date)
"""

VERSION_HISTORY = f"SELECT * EXCLUDE (program_year) FROM ({_HISTORY})"

RESTATEMENTS = f"""
WITH counted AS (
    SELECT program_year, amount, coalesce(valid_from, '-infinity'::DATE) AS begins,
           if(is_current, 'infinity'::DATE, coalesce(valid_to, '-infinity'::DATE)) AS ends
    FROM ({_HISTORY}) WHERE change_type <> 'DELETED'
), days AS (SELECT DISTINCT program_year, unnest([begins, ends]) AS day FROM counted),
states AS (
    SELECT days.program_year, day, count(begins) AS n_records, coalesce(sum(amount), 0) AS amount
    FROM days LEFT JOIN counted
      ON counted.program_year IS NOT DISTINCT FROM days.program_year AND begins <= day AND day < ends
    WHERE day < 'infinity'::DATE GROUP BY days.program_year, day
)
SELECT program_year, nullif(day, '-infinity'::DATE) AS published, n_records, amount::DOUBLE AS total,
       (amount - lag(amount, 1, 0) OVER (PARTITION BY program_year ORDER BY day))::DOUBLE AS change
FROM states
"""


def _as_text(table_alias: str, column: str) -> str:
    if column == "date_of_payment":
        return (
            f"strftime({table_alias}.{column} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"
        )
    return f"{table_alias}.{column}::VARCHAR"


_COMPARED_FIELDS = ", ".join(
    f"['{column}', {_as_text('o', column)}, {_as_text('n', column)}]"
    for column in LAYOUTS["general"]["v2"].columns
    if column not in ("change_type", "payment_publication_date")
)

FIELD_CHANGES = f"""
WITH latest AS (
    SELECT *, (coalesce(published, '-infinity'::DATE), payment_publication_date) AS version FROM {STORED_AND_REFRESH}
    QUALIFY row_number() OVER (PARTITION BY origin, record_id ORDER BY {NEWEST_FIRST}) = 1
), cells AS (
    SELECT o.record_id, unnest([{_COMPARED_FIELDS}]) AS cell FROM latest o JOIN latest n ON o.record_id = n.record_id
    WHERE o.origin = 'stored' AND n.origin = 'refresh' AND n.version > o.version AND n.change_type <> 'DELETED'
)
SELECT record_id, cell[1] AS column_name, cell[2] AS old_value, cell[3] AS new_value
FROM cells WHERE cell[2] IS DISTINCT FROM cell[3]
"""
