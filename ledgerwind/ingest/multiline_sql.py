"""DuckDB SQL for assembling multiline CSV records."""

_ENDS_INSIDE_QUOTES = '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*"([^"]|"")*'


def records_sql(lines_table: str, line_break: str) -> str:
    """Build a query for a landing table's closed records. Each file's quote states are reduced to a bit string."""
    return f"""(
    WITH files AS (
        SELECT source_file, layout, list(line_id ORDER BY line_id) AS ids, list(line_text ORDER BY line_id) AS texts,
               list(regexp_full_match(line_text, '{_ENDS_INSIDE_QUOTES}')::INT::VARCHAR
                    || regexp_full_match('"' || line_text, '{_ENDS_INSIDE_QUOTES}')::INT ORDER BY line_id) AS steps
        FROM {lines_table} GROUP BY source_file, layout
    ), folded AS (
        SELECT *, list_reduce(steps, lambda states, step: states || step[states[-1]::INT + 1], '0') AS states FROM files
    ), placed AS (
        SELECT source_file, layout, unnest(ids) AS line_id, unnest(texts) AS line_text,
               unnest(string_split(states[2:], '')) = '0' AS closes
        FROM folded
    ), numbered AS (
        SELECT *, count_if(closes) OVER (PARTITION BY source_file ORDER BY line_id) - closes::INT AS record_no
        FROM placed
    )
    SELECT source_file, layout, min(line_id) AS line_id, count(*)::INT AS n_lines,
           string_agg(line_text, '{line_break}' ORDER BY line_id) AS line_text
    FROM numbered GROUP BY source_file, layout, record_no HAVING bool_or(closes))"""
