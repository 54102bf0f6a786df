"""DuckDB SQL for recovering records split across lines."""

from ledgerwind.ingest.decode_sql import split_sql, typed_sql
from ledgerwind.ingest.multiline_sql import records_sql
from ledgerwind.layouts import LAYOUTS, Layout


def _rejoined_records_sql(dataset: str, version: str, layout: Layout) -> str:
    records = records_sql(
        f"(SELECT * FROM {dataset}_lines WHERE layout = '{version}')", " "
    )
    multiline_records = f"(SELECT * FROM {records} WHERE n_lines > 1)"
    return f"""
    SELECT '{dataset}' AS dataset, '{version}' AS layout, source_file, line_id, n_lines, id AS record_id, amount,
           reason AS reject_reason, line_text
    FROM {typed_sql(split_sql(multiline_records, layout))} WHERE NOT miscounted"""


REJOINED_RECORDS = " UNION ALL ".join(
    _rejoined_records_sql(dataset, version, layout)
    for dataset, layouts in LAYOUTS.items()
    for version, layout in layouts.items()
)
