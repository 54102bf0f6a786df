"""DuckDB SQL for payments and totals after a refresh."""

from ledgerwind.maintenance.versions_sql import NEWEST_FIRST
from ledgerwind.sources.datasets_sql import STORED_AND_REFRESH


def _current_payments_sql(condition: str) -> str:
    return f"""
    SELECT record_id, published, change_type, program_year, payer, amount, origin
    FROM {STORED_AND_REFRESH} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {NEWEST_FIRST}, origin = 'stored') = 1
        AND change_type <> 'DELETED'"""


MERGED_PAYMENTS = _current_payments_sql("true")

TOTALS_BEFORE_AND_AFTER = f"""
SELECT payer, program_year, count(*) FILTER (NOT refreshed) AS n_before, count(*) FILTER (refreshed) AS n_after,
       coalesce(sum(amount) FILTER (NOT refreshed), 0)::DOUBLE AS total_before,
       coalesce(sum(amount) FILTER (refreshed), 0)::DOUBLE AS total_after
FROM (SELECT *, false AS refreshed FROM ({_current_payments_sql("origin = 'stored'")})
      UNION ALL SELECT *, true FROM ({MERGED_PAYMENTS}))
GROUP BY ALL
"""
