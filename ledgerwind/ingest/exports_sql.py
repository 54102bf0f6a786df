"""DuckDB SQL for profiling the columns of the combined general payments and exports dataset."""

from ledgerwind.ingest.decode_sql import split_sql, typed_sql
from ledgerwind.ingest.multiline_sql import records_sql
from ledgerwind.layouts import LAYOUTS, Layout

_INTEGER_TYPES = {
    "record_id": "BIGINT",
    "payer_id": "BIGINT",
    "program_year": "INT",
    "number_of_payments": "INT",
}
_VALID_INTEGERS_PREDICATE = " AND ".join(
    f"({name} = '' OR regexp_full_match({name}, '[+-]?[0-9]+') AND TRY_CAST({name} AS {sql_type}) IS NOT NULL)"
    for name, sql_type in _INTEGER_TYPES.items()
)
_HEADER_NAMES = {
    column: name
    for layout in LAYOUTS["general"].values()
    for column, name in layout.header_names.items()
}


def _values(table: str, version: str, layout: Layout) -> str:
    records = records_sql(f"(SELECT * FROM {table} WHERE layout = '{version}')", "\n")
    return f"""
    SELECT unnest({list(layout.fields)}) AS column_name, unnest(fields) AS value
    FROM {typed_sql(split_sql(records, layout))} WHERE NOT skipped AND message_reason IS NULL AND {_VALID_INTEGERS_PREDICATE}"""


_VALUES = " UNION ALL ".join(
    _values(table, *layout)
    for table in ("general_lines", "export_lines")
    for layout in LAYOUTS["general"].items()
)

APPENDED_VALUE_RANGES = f"""
SELECT column_name, count(nullif(value, '')) AS n_values,
       CASE WHEN is_integer THEN count(*) FILTER (TRY_CAST(value AS BIGINT) < 0) END AS n_negative,
       min(TRY_CAST(value AS BIGINT)) FILTER (is_integer) AS min_value,
       max(TRY_CAST(value AS BIGINT)) FILTER (is_integer) AS max_value
FROM (SELECT unnest({list(_HEADER_NAMES.values())}) AS column_name,
             unnest({[name in _INTEGER_TYPES for name in _HEADER_NAMES]}) AS is_integer)
LEFT JOIN ({_VALUES}) USING (column_name)
GROUP BY column_name, is_integer
"""
