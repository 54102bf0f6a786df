"""Decode CSV lines in DuckDB SQL, using a regular expression instead of a CSV parser."""

from ledgerwind.layouts import LAYOUTS, Layout

PLAIN_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
SCIENTIFIC = PLAIN_DECIMAL + "([eE][+-]?[0-9]+)?"

_FIELDS = """list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda f: CASE WHEN f[1] = '"' THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END)"""


def digits_sql(expr: str, integer_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS {integer_type}) END"


def money_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{PLAIN_DECIMAL}') THEN TRY_CAST({expr} AS DECIMAL(18, 2)) END"


def split_sql(lines_sql: str, layout: Layout) -> str:
    """Build a subquery adding a `fields` list, a string column per field, and `skipped` and `miscounted` flags."""
    columns = ", ".join(
        f"fields[{position}] AS {name}"
        for position, name in enumerate(layout.columns, 1)
    )
    return f"""(
    SELECT *, coalesce(line_text = '' OR fields[1] = '{layout.fields[0]}', true) AS skipped,
           len(fields) <> {len(layout.fields)} AS miscounted, {columns}
    FROM (SELECT *, {_FIELDS} AS fields FROM {lines_sql}))"""


def typed_sql(fields_sql: str) -> str:
    """Build a subquery over split lines, adding typed values and any reject reasons for messages and loads."""
    return f"""(
    SELECT *,
        CASE date_outcome WHEN 'kept' THEN written_day::TIMESTAMP
                          WHEN 'replaced' THEN TIMESTAMP '2015-01-01' END AT TIME ZONE 'UTC' AS paid_on,
        CASE WHEN regexp_full_match(date_of_payment, '[0-9]{{1,2}}[-/][0-9]{{1,2}}[-/][0-9]{{4}}') AND parts[3] > 0
             THEN written_day END AS real_day,
        CASE WHEN miscounted THEN 'field_count'
             WHEN total_amount_of_payment_usdollars <> '' AND amount IS NULL THEN 'number'
             WHEN date_outcome IN ('unreadable', 'impossible') THEN 'date' END AS message_reason,
        CASE WHEN NOT miscounted AND (record_id <> '' AND id IS NULL OR program_year <> '' AND year IS NULL)
             THEN 'number' ELSE message_reason END AS reason
    FROM (
        SELECT *, {digits_sql('record_id', 'BIGINT')} AS id, {digits_sql('program_year', 'INT')} AS year,
            replace(total_amount_of_payment_usdollars, ',', '') AS number, {money_sql('number')} AS amount,
            CASE WHEN regexp_full_match(number, '{SCIENTIFIC}') THEN TRY_CAST(number AS FLOAT) END AS float_amount,
            contains(date_of_payment, '-') AS dashed,
            list_transform(string_split(date_of_payment, if(dashed, '-', '/')), lambda p: TRY_CAST(p AS INT)) AS parts,
            TRY(make_date(parts[3], parts[if(dashed, 2, 1)], parts[if(dashed, 1, 2)])) AS written_day,
            CASE WHEN coalesce(date_of_payment, '') = '' THEN 'empty'
                 WHEN NOT regexp_full_match(date_of_payment, '[0-9]+-[0-9]+-[0-9]+|[0-9]+/[0-9]+/[0-9]+')
                     THEN 'unreadable'
                 WHEN coalesce(parts[3], 0) NOT BETWEEN 2013 AND 2017 THEN 'replaced'
                 WHEN written_day IS NULL THEN 'impossible' ELSE 'kept' END AS date_outcome
        FROM {fields_sql}))"""


def _landing_lines_sql(dataset: str) -> str:
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{dataset}' AS dataset, * FROM "
        + split_sql(
            f"(SELECT * FROM {dataset}_lines WHERE layout = '{version}')", layout
        )
        for version, layout in LAYOUTS[dataset].items()
    )
    return typed_sql(f"(SELECT * FROM ({union_sql}) WHERE NOT skipped)")


GENERAL_LINES = _landing_lines_sql("general")
RESEARCH_LINES = _landing_lines_sql("research")
ALL_LINES = (
    f"(SELECT * FROM {GENERAL_LINES} UNION ALL BY NAME SELECT * FROM {RESEARCH_LINES})"
)
