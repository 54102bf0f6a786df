"""DuckDB SQL for the expected output of the file recipes."""

from ledgerwind.ingest.decode_sql import RESEARCH_LINES
from ledgerwind.sources.datasets_sql import GENERAL, RESEARCH

_OUTPUT_COLUMNS = "record_id, program_year, payer, amount, paid_on"


def _infer_type_sql(column: str) -> str:
    """Build SQL that infers the narrowest of int and bigint that round-trips every value, falling back to string."""
    when_clauses = " ".join(
        f"WHEN bool_and(nullif({column}, '') = coalesce(TRY_CAST({column} AS {dtype})::VARCHAR, '')) OVER () THEN '{dtype}'"
        for dtype in ("int", "bigint")
    )
    return f"CASE {when_clauses} ELSE 'string' END"


RESEARCH_FIELDS_AS_TEXT = f"""
SELECT nullif(record_id, '') AS record_id, {_infer_type_sql("record_id")} AS record_id_type,
       nullif(teaching_hospital_id, '') AS hospital_id, nullif(recipient_zip_code, '') AS zip_code,
       {_infer_type_sql("recipient_zip_code")} AS zip_code_type, nullif(name_of_study, '') AS study
FROM {RESEARCH_LINES} WHERE layout = 'v2'
"""

GENERAL_TEXT = "SELECT layout, line_text FROM general_lines"

RESEARCH_PAYMENTS = f"SELECT {_OUTPUT_COLUMNS} FROM {RESEARCH}"

MERGED_GENERAL = f"SELECT {_OUTPUT_COLUMNS}, product_indicator, related_product_indicator FROM {GENERAL}"

MERGED_RESEARCH = f"SELECT {_OUTPUT_COLUMNS}, product_indicator, related_product_indicator FROM {RESEARCH}"

NEWER_GENERAL = f"SELECT {_OUTPUT_COLUMNS} FROM {GENERAL} WHERE layout = 'v2'"

STATE_FUNDING = f"SELECT state, program_year, sum(amount)::DECIMAL(28, 2) AS total FROM {GENERAL} GROUP BY ALL"
