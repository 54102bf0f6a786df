"""Parse CSV lines into typed rows for both batch and streaming loads.

Each transformation takes a DataFrame with a `line_text` column and preserves its other columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.functions.dates import DateRepair
from ledgerwind.functions.numbers import parse_digits, parse_float, parse_money
from ledgerwind.functions.text import quoted
from ledgerwind.layouts import SQL_TYPES, FieldType, Layout
from ledgerwind.sources.files import CSV_DIALECT, LINE

CORRUPT_LINE = "corrupt_line"
REASON = "reject_reason"

# Spark's CSV parser fails the job on a line with over 20,480 fields. Lines within this size cannot have that many.
_SAFE_LINE_BYTES = 20_000
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+)?[^,]*+'


def is_empty_or_header(layout: Layout, has_headers: bool = True) -> Column:
    """Return whether a line is null, empty or a header. A header starts with the layout's first field name."""
    line = F.col(LINE)
    is_empty = line.isNull() | (line == "")
    first_field = layout.fields[0]
    return (
        is_empty | F.substring_index(line, ",", 1).isin(first_field, f'"{first_field}"')
        if has_headers
        else is_empty
    )


def filter_record_lines(
    lines_df: DataFrame, layout: Layout, has_headers: bool = True
) -> DataFrame:
    """Drop empty lines and headers, wherever they occur in the input."""
    return lines_df.filter(~is_empty_or_header(layout, has_headers))


def split_fields(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each line into string `columns`, using null for empty or missing fields. Extra fields are ignored.

    `corrupt_line` holds the raw line if it has the wrong number of fields, and is null otherwise.
    """
    schema = ", ".join(f"{quoted(name)} string" for name in (*columns, CORRUPT_LINE))
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": CORRUPT_LINE}
    line = F.col(LINE)
    last_field = F.col(quoted(columns[-1]))
    # Keep at most one extra field, which is enough to detect a field count mismatch.
    truncated_line = F.regexp_extract(
        line, rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{len(columns)}}}+", 0
    )
    safe_line = F.when(
        F.octet_length(line) > _SAFE_LINE_BYTES, truncated_line
    ).otherwise(line)
    parsed = F.from_csv(safe_line, schema, options)
    # Use a generator so that each line is parsed once: Spark cannot inline the parser into downstream filters.
    return lines_df.select("*", F.inline_outer(F.array(parsed))).withColumns(
        {
            CORRUPT_LINE: F.when(F.col(CORRUPT_LINE).isNotNull(), line),
            # The parser returns an opening quote at the very end of a line as the last field's value.
            columns[-1]: F.when((last_field != '"') | ~line.endswith(',"'), last_field),
        }
    )


def parse_well_formed_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Split lines into string fields, dropping empty lines, headers and lines with the wrong field count."""
    return split_fields(filter_record_lines(lines_df, layout), layout.columns).filter(
        F.col(CORRUPT_LINE).isNull()
    )


def reject_reason(layout: Layout, date_repair: DateRepair = DateRepair()) -> Column:
    """Return a split line's first failed check ("field_count", "number" or "date"), or null if it is valid."""
    return _build_reject_reason(layout, _parse_typed_columns(layout, date_repair))


def decode_lines(
    lines_df: DataFrame,
    layout: Layout,
    date_repair: DateRepair = DateRepair(),
    empty_as: str | None = "",
    signed: bool = False,
) -> DataFrame:
    """Add one typed column per field of `layout`, under its stored name, and `reject_reason`.

    Empty or invalid typed fields become null; empty string fields become `empty_as`. Integers must
    contain only digits, with an optional leading sign if `signed`.
    """
    return cast_fields(
        split_fields(lines_df, layout.columns), layout, date_repair, empty_as, signed
    )


def cast_fields(
    fields_df: DataFrame,
    layout: Layout,
    date_repair: DateRepair = DateRepair(),
    empty_as: str | None = "",
    signed: bool = False,
) -> DataFrame:
    """Cast already split fields to their layout types and add `reject_reason`. See `decode_lines`."""
    parsed_columns = _parse_typed_columns(layout, date_repair, signed)
    decoded_df = fields_df.withColumns(
        {**parsed_columns, REASON: _build_reject_reason(layout, parsed_columns)}
    )
    return fill_empty_text(
        decoded_df,
        [name for name in layout.columns if name not in parsed_columns],
        empty_as,
    )


def fill_empty_text(
    fields_df: DataFrame, columns: Sequence[str], empty_as: str | None = ""
) -> DataFrame:
    """Fill nulls in the string `columns` with `empty_as` so that they work as grouping and join keys."""
    return (
        fields_df
        if empty_as is None or not columns
        else fields_df.fillna(empty_as, list(columns))
    )


def _build_reject_reason(
    layout: Layout, parsed_columns: Mapping[str, Column]
) -> Column:
    parse_failed = {"number": F.lit(False), "date": F.lit(False)}
    for name, kind in layout.typed_columns.items():
        parse_failed["date" if kind is FieldType.DATETIME else "number"] |= (
            F.col(name).isNotNull() & parsed_columns[name].isNull()
        )
    reason = F.when(F.col(CORRUPT_LINE).isNotNull(), "field_count")
    return reason.when(parse_failed["number"], "number").when(
        parse_failed["date"], "date"
    )


def _parse_typed_columns(
    layout: Layout, date_repair: DateRepair, signed: bool = False
) -> dict[str, Column]:
    return {
        name: _parse_field(F.col(name), kind, date_repair, signed)
        for name, kind in layout.typed_columns.items()
    }


def _parse_field(
    column: Column, kind: FieldType, date_repair: DateRepair, signed: bool
) -> Column:
    match kind:
        case FieldType.INT | FieldType.LONG:
            return parse_digits(column, SQL_TYPES[kind], signed=signed)
        case FieldType.FLOAT:
            return parse_float(column)
        case FieldType.MONEY:
            return parse_money(column)
        case FieldType.DATETIME:
            return date_repair.parse(column)
