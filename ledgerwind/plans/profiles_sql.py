"""DuckDB SQL equivalent of the layout profile."""

from ledgerwind.layouts import LAYOUTS


def _profile_sql(dataset: str) -> str:
    unpivot_sql = " UNION ALL ".join(
        f"""SELECT '{version}' AS layout, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {dataset}_{version})
            UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""
        for version in LAYOUTS[dataset]
    )
    column_names_sql = " UNION ALL ".join(
        f"SELECT '{version}' AS layout, column_name FROM (DESCRIBE {dataset}_{version})"
        for version in LAYOUTS[dataset]
    )
    return f"""
    SELECT '{dataset}' AS dataset, column_name, bool_or(layout = 'v1') AS in_v1, bool_or(layout = 'v2') AS in_v2,
           (SELECT count(*) FROM {dataset}_v1) + (SELECT count(*) FROM {dataset}_v2) - count(cell) AS n_null,
           count(*) FILTER (cell = '') AS n_empty, count(*) FILTER (cell <> '') AS n_filled
    FROM ({column_names_sql}) LEFT JOIN ({unpivot_sql}) USING (layout, column_name) GROUP BY column_name"""


LAYOUT_PROFILE = " UNION ALL ".join(map(_profile_sql, LAYOUTS))
