"""Recipes for reading and writing files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.ingest.inferred import read_csv_inferred
from ledgerwind.layouts import LAYOUTS, merged_schema
from ledgerwind.operators.reshape import union_labelled
from ledgerwind.payments import PROGRAM_YEAR, select_fields
from ledgerwind.plans.funding import funding_by
from ledgerwind.sources.datasets import (
    dataset_paths,
    read_general,
    read_layouts,
    read_table,
    table_path,
)
from ledgerwind.sources.files import LINE, read_lines, read_parquet
from ledgerwind.sources.landing import (
    LINE_END,
    read_landed,
    restore_by_layout,
    restore_files,
)
from ledgerwind.sources.sinks import (
    overwrite_compacted,
    overwrite_json,
    repartition_for_file_size,
    write_parquet,
)
from ledgerwind.workspace import create_temp_folder

_OUTPUT_COLUMNS = ("record_id", PROGRAM_YEAR, "payer", "amount", "paid_on")
_LAYOUT_SPECIFIC_COLUMNS = ("product_indicator", "related_product_indicator")


def csv_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the v2 research CSVs with schema inference. IDs and zip codes keep all their digits regardless of type.

    `record_id_type` and `zip_code_type` report the inferred types.
    """
    csv_dir = restore_files(
        read_landed(spark, data_dir, "research", "v2"),
        create_temp_folder(spark, "delivery"),
    )
    return read_csv_inferred(spark, csv_dir, line_end=LINE_END).select(
        F.col("Record_ID").cast("string").alias("record_id"),
        F.typeof("Record_ID").alias("record_id_type"),
        F.col("Teaching_Hospital_ID").cast("string").alias("hospital_id"),
        F.col("Recipient_Zip_Code").cast("string").alias("zip_code"),
        F.typeof("Recipient_Zip_Code").alias("zip_code_type"),
        F.col("Name_of_Study").cast("string").alias("study"),
    )


def text_files_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the general payment files as one row per line."""
    layout_dirs = restore_by_layout(
        read_landed(spark, data_dir, "general"),
        create_temp_folder(spark, "delivery"),
        LAYOUTS["general"],
    )
    lines = {
        layout: read_lines(spark, path, line_end=LINE_END).select(LINE)
        for layout, path in layout_dirs.items()
    }
    return union_labelled(lines, "layout")


def flat_and_partitioned_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an unpartitioned dataset together with one partitioned by program year."""
    partitioned_path = create_temp_folder(spark, "by-year")
    write_parquet(
        read_table(spark, data_dir, "research_v2"),
        partitioned_path,
        partition_by=[PROGRAM_YEAR],
    )
    return select_fields(
        read_parquet(spark, table_path(data_dir, "research_v1"), partitioned_path),
        *_OUTPUT_COLUMNS,
    )


def layouts_with_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both general layouts with a merged schema. Columns missing from a layout are null in its rows."""
    return select_fields(
        read_parquet(spark, *dataset_paths(data_dir, "general")),
        *_OUTPUT_COLUMNS,
        *_LAYOUT_SPECIFIC_COLUMNS,
    )


def _append_layouts(
    spark: SparkSession, data_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = create_temp_folder(spark, "research")
    for payments in read_layouts(spark, data_dir, "research").values():
        write_parquet(
            (
                repartition_for_file_size(payments, partition_by)
                if partition_by
                else payments
            ),
            path,
            partition_by=partition_by,
        )
    merged = read_parquet(
        spark, path, schema=merged_schema(LAYOUTS["research"].values())
    )
    return select_fields(merged, *_OUTPUT_COLUMNS, *_LAYOUT_SPECIFIC_COLUMNS)


def append_to_flat_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both research layouts to one unpartitioned dataset and read it back."""
    return _append_layouts(spark, data_dir)


def append_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both research layouts to a year-partitioned dataset with size-based file counts and read it back."""
    return _append_layouts(spark, data_dir, [PROGRAM_YEAR])


def rewrite_as_even_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the v2 general payments into evenly sized files, based on row count, and read them back."""
    payments = read_table(spark, data_dir, "general_v2")
    return select_fields(
        overwrite_compacted(
            payments, create_temp_folder(spark, "compacted"), partition_by=[]
        ),
        *_OUTPUT_COLUMNS,
    )


def report_in_one_json_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write general funding by state and year to a single JSON Lines file and read it back."""
    return overwrite_json(
        funding_by(read_general(spark, data_dir), ["state", PROGRAM_YEAR]),
        create_temp_folder(spark, "report"),
    )
