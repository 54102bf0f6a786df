"""Convert CSV files to Parquet with schema inference: column names from the header, types from the values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import parse_date
from ledgerwind.functions.numbers import (
    DIGITS,
    SCIENTIFIC,
    matches,
    parse_digits,
    parse_money,
)
from ledgerwind.functions.text import quoted
from ledgerwind.ingest.decode import filter_record_lines, split_fields
from ledgerwind.layouts import Layout, stored_name
from ledgerwind.sources.files import LINE, read_lines
from ledgerwind.sources.landing import LINE_END, read_landed, restore_files
from ledgerwind.sources.sinks import overwrite_parquet
from ledgerwind.sources.storage import ensure_no_overlap, to_literal_path
from ledgerwind.workspace import create_temp_folder, scratch_folder

DEFAULT_OUTPUT_FILES = 10
DATE_FIELDS = ("Date_of_Payment",)

_TYPES_NARROWEST_FIRST = ("int", "bigint", "double", "string")
_MAX_DECIMAL_PRECISION = 38
# With more than six decimal places, Spark may format small numbers in scientific notation.
_PLAIN_NUMBER = r"(?!-[0.]*\z)-?(?:0|[1-9][0-9]*)(?:\.[0-9]{1,6})?"


def profile_values(fields_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile the string `columns` in a single pass, returning one row per column with non-null values.

    `inferred_type` is the narrowest of int, bigint, double and string that fits every value.
    `canonical` is true if all values are numbers that round-trip to the same string: they share the same
    scale and have no plus sign, leading zeros, exponent or negative zero.
    """
    value = F.col("value")
    # Signs, the decimal point and digits fall in this ASCII range, ruling out most text before any regex runs.
    may_be_number = (value >= "+") & (value < ":")
    is_integer = matches(value, f"[+-]?{DIGITS}")
    type_index = (
        F.when(~(may_be_number & matches(value, SCIENTIFIC)), 3)
        .when(~is_integer | value.try_cast("bigint").isNull(), 2)
        .when(value.try_cast("bigint").between(-(2**31), 2**31 - 1), 0)
        .otherwise(1)
    )
    integer_length = F.octet_length(F.substring_index(value, ".", 1))
    scale = F.greatest(F.octet_length(value) - integer_length - 1, F.lit(0))
    is_plain_number = may_be_number & matches(value, _PLAIN_NUMBER)
    return (
        fields_df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, columns))})) AS (field_pos, value)"
        )
        .filter(value.isNotNull())
        .groupBy("field_pos")
        .agg(
            F.get(F.lit(list(_TYPES_NARROWEST_FIRST)), F.max(type_index)).alias(
                "inferred_type"
            ),
            F.count("*").alias("n_values"),
            (F.every(is_plain_number) & (F.min(scale) == F.max(scale))).alias(
                "canonical"
            ),
            F.max(integer_length).alias("whole_digits"),
            F.max(scale).alias("fraction_digits"),
        )
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    date_fields: Sequence[str] = (),
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files that share a header, inferring each column's type from all of its values.

    Headers are dropped wherever they occur. Short lines are padded with nulls and extra fields
    are ignored. A column is cast to a numeric type only if every value round-trips to the same string,
    so codes with leading zeros and ID columns with a stray decimal point remain strings.
    `date_fields` are parsed and moved to the end.
    """
    lines_df = read_lines(spark, path, line_end=line_end).select(LINE)
    layout = _infer_layout_from_header(spark, lines_df, path, line_end)
    if missing := set(date_fields) - set(layout.fields):
        raise ValueError(f"date fields are missing from the header: {sorted(missing)}")
    fields_df = split_fields(filter_record_lines(lines_df, layout), layout.columns)
    types = {
        row.field_pos: _infer_lossless_type(row)
        for row in profile_values(fields_df, layout.columns).collect()
    }
    cast_exprs = [
        F.expr(
            f"CAST({quoted(stored_name(name))} AS {types.get(position, 'string')}) AS {quoted(name)}"
        )
        for position, name in enumerate(layout.fields)
        if name not in date_fields
    ]
    return fields_df.select(
        *cast_exprs,
        *(parse_date(stored_name(name)).alias(name) for name in date_fields),
    )


def convert_csv(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    date_fields: Sequence[str] = DATE_FIELDS,
    files: int | None = DEFAULT_OUTPUT_FILES,
    line_end: str | None = None,
) -> DataFrame:
    """Convert the CSV files in `source` to Parquet, overwriting `target`.

    `files` is the number of evenly sized output files, or None for one file per task.
    """
    ensure_no_overlap(spark, [source], target)
    return overwrite_parquet(
        read_csv_inferred(spark, source, date_fields, line_end), target, files=files
    )


def _infer_layout_from_header(
    spark: SparkSession, lines_df: DataFrame, path: str, line_end: str | None
) -> Layout:
    for file in sorted(lines_df.inputFiles()):
        if header_row := read_lines(
            spark, to_literal_path(file), line_end=line_end
        ).head():
            return Layout.from_header(header_row[LINE])
    raise ValueError(f"there is no CSV header in {path}")


def _infer_lossless_type(profile: Row) -> str:
    precision = profile.whole_digits + profile.fraction_digits
    if not profile.canonical or precision > _MAX_DECIMAL_PRECISION:
        return "string"
    if profile.inferred_type == "double":
        return f"decimal({precision},{profile.fraction_digits})"
    return profile.inferred_type


def ingest_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the v2 general payment files to ten Parquet files, inferring their schema."""
    with scratch_folder(spark, "delivery") as staging_dir:
        restore_files(read_landed(spark, data_dir, "general", "v2"), staging_dir)
        converted_df = convert_csv(
            spark,
            staging_dir,
            create_temp_folder(spark, "converted"),
            line_end=LINE_END,
        )
    return converted_df.select(
        parse_digits(F.col("Record_ID").cast("string"), "bigint").alias("record_id"),
        F.col("Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name")
        .cast("string")
        .alias("payer"),
        F.col("Physician_Specialty").cast("string").alias("specialty"),
        parse_money(
            F.col("Total_Amount_of_Payment_USDollars").cast("string"),
            thousands_commas=False,
        ).alias("amount"),
        F.col("Date_of_Payment").alias("paid_on"),
    )
