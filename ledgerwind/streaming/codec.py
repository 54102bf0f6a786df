"""Payment message serialization: CSV lines to typed JSON, and JSON to typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import parse_iso_instant
from ledgerwind.functions.payloads import (
    encode_json_object,
    parse_json_number,
    parse_json_object,
)
from ledgerwind.functions.text import quoted
from ledgerwind.layouts import (
    MESSAGE_FIELD_TYPES,
    RESEARCH_MESSAGE,
    SQL_TYPES,
    FieldType,
    Layout,
)
from ledgerwind.operators.reshape import with_column_no_pushdown
from ledgerwind.sources import storage
from ledgerwind.sources.files import LINE

WELL_FORMED_COLUMN = "well_formed"


def read_header_file(spark: SparkSession, path: str) -> Layout:
    """Build a message layout from a CSV header file, with typed amount and date fields."""
    return Layout.from_header(storage.read_text(spark, path), MESSAGE_FIELD_TYPES)


def as_lines(messages: DataFrame) -> DataFrame:
    """Cast each message payload to the string column `line_text`."""
    return messages.select(
        "message_id", "broker_ts", F.col("payload").cast("string").alias(LINE)
    )


def encode_records(
    records_df: DataFrame, layout: Layout = RESEARCH_MESSAGE
) -> DataFrame:
    """Serialize each record to a JSON `payload` keyed by the layout's field names, omitting nulls."""
    return records_df.select(record_payload(layout).alias("payload"))


def record_payload(layout: Layout) -> Column:
    column_types = layout.typed_columns
    fields_sql = ", ".join(
        f"CAST({quoted(column)} AS {SQL_TYPES.get(column_types.get(column), 'string')}) AS {quoted(name)}"
        for column, name in zip(layout.columns, layout.fields)
    )
    return encode_json_object(F.expr(f"struct({fields_sql})"))


def decode_records(
    messages: DataFrame,
    layout: Layout = RESEARCH_MESSAGE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace each JSON `payload` with the layout's typed columns (or only `columns`) and a `well_formed` flag.

    Missing or unparseable fields are null. If the payload is not a single JSON object, all fields are null.
    """
    fields = {
        column: name
        for column, name in zip(layout.columns, layout.fields)
        if columns is None or column in columns
    }
    column_types = {
        column: field_type
        for column, field_type in layout.typed_columns.items()
        if column in fields
    }
    schema_ddl = ", ".join(
        f"{quoted(name)} {'string' if column_types.get(column) in (None, FieldType.DATETIME) else 'variant'}"
        for column, name in fields.items()
    )
    return (
        with_column_no_pushdown(
            messages, "_record", parse_json_object(F.col("payload"), schema_ddl)
        )
        .selectExpr(
            *(quoted(name) for name in messages.columns if name != "payload"),
            *(
                f"_record.{quoted(name)} AS {quoted(column)}"
                for column, name in fields.items()
            ),
            f"_record IS NOT NULL AS {WELL_FORMED_COLUMN}",
        )
        .withColumns(
            {
                column: _cast_field(F.col(column), field_type)
                for column, field_type in column_types.items()
            }
        )
    )


def decode_well_formed_records(
    messages: DataFrame,
    layout: Layout = RESEARCH_MESSAGE,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `decode_records` and drop messages whose payload is not a single JSON object."""
    return (
        decode_records(messages, layout, columns)
        .filter(WELL_FORMED_COLUMN)
        .drop(WELL_FORMED_COLUMN)
    )


def _cast_field(value: Column, field_type: FieldType) -> Column:
    return (
        parse_iso_instant(value)
        if field_type is FieldType.DATETIME
        else parse_json_number(value, SQL_TYPES[field_type])
    )
