"""Partition maintenance for stored datasets: compaction and single-year reloads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwind.ingest.config import LoadConfig, WriteMode, OnError
from ledgerwind.ingest.configured import LineCounts, run_load
from ledgerwind.layouts import LAYOUTS
from ledgerwind.payments import AMOUNT, PROGRAM_YEAR
from ledgerwind.sources.datasets import dataset_paths, read_merged, read_table
from ledgerwind.sources.landing import LINE_END, read_landed, restore_by_layout
from ledgerwind.sources.sinks import (
    ROWS_PER_FILE,
    read_back,
    overwrite_compacted,
    write_parquet,
)
from ledgerwind.sources.storage import ensure_no_overlap
from ledgerwind.streaming.records import ARCHIVE_PARTITIONS, archive_stored_topic
from ledgerwind.workspace import create_temp_folder, scratch_folder

HOURLY_PARTITIONS = ARCHIVE_PARTITIONS[:4]


def compact_by_year(
    spark: SparkSession,
    source_paths: Sequence[str],
    target_path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Merge all layouts of a dataset and overwrite `target_path` with evenly sized files per program year."""
    ensure_no_overlap(spark, source_paths, target_path)
    return overwrite_compacted(
        read_merged(spark, *source_paths),
        target_path,
        [PROGRAM_YEAR],
        rows_per_file=rows_per_file,
    )


def compact_archive(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    rows_per_file: int = ROWS_PER_FILE,
    schema: StructType | None = None,
) -> DataFrame:
    """Compact a minute-partitioned ORC archive into hourly partitions, overwriting `target_path`.

    Only committed files are read, so the archiving stream can keep running.
    """
    ensure_no_overlap(spark, [source_path], target_path)
    archive_df = spark.read.load(source_path, "orc", schema)
    return overwrite_compacted(
        archive_df,
        target_path,
        HOURLY_PARTITIONS,
        file_format="orc",
        rows_per_file=rows_per_file,
    )


def reload_year(spark: SparkSession, config: LoadConfig, year: int) -> LineCounts:
    """Overwrite one program year partition with that year's records from a new delivery.

    Other partitions are not touched. This is a no-op if the delivery has no records for the year.
    """
    return run_load(
        spark,
        replace(config, by_year=True, mode=WriteMode.REPLACE_YEARS),
        only=F.col(PROGRAM_YEAR) == year,
    )


def _compute_control_totals(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Compute the row count, `measures` and total amount, grouped by `keys`."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *measures,
        F.sum(AMOUNT).cast("double").alias("total"),
    )


def _count_distinct_records() -> Column:
    return F.count_distinct("record_id").alias("n_records")


def compact_research_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both research layouts into one table and return control totals per year."""
    compacted_df = compact_by_year(
        spark,
        dataset_paths(data_dir, "research"),
        create_temp_folder(spark, "compacted"),
    )
    control_totals_df = _compute_control_totals(
        compacted_df,
        [PROGRAM_YEAR],
        _count_distinct_records(),
        F.count("product_indicator").alias("n_v1_indicators"),
        F.count("related_product_indicator").alias("n_v2_indicators"),
    )
    file_counts_df = compacted_df.groupBy(F.col(PROGRAM_YEAR).alias("year")).agg(
        F.count_distinct("_metadata.file_name").alias("n_files")
    )
    return control_totals_df.join(
        file_counts_df, F.col(PROGRAM_YEAR).eqNullSafe(F.col("year"))
    ).drop("year")


def compact_stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the JSON topic by minute, compact the archive by hour, and return control totals per hour."""
    temp_dir = create_temp_folder(spark, "archive")
    schema = archive_stored_topic(spark, data_dir, temp_dir).schema
    hourly_df = compact_archive(
        spark, f"{temp_dir}/archive", f"{temp_dir}/hourly", schema=schema
    )
    return _compute_control_totals(
        hourly_df,
        HOURLY_PARTITIONS,
        F.count_distinct("minute").alias("n_minutes"),
        _count_distinct_records(),
    )


def reload_program_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the v2 general payments, reload 2017 from CSV twice, and return control totals per year."""
    temp_dir = create_temp_folder(spark, "reload")
    payments_df = read_table(spark, data_dir, "general_v2", spread=True)
    write_parquet(payments_df, f"{temp_dir}/general", partition_by=[PROGRAM_YEAR])
    with scratch_folder(spark, "delivery") as delivery_dir:
        config = LoadConfig(
            name="general_v2",
            input_path=restore_by_layout(
                read_landed(spark, data_dir, "general", "v2"), delivery_dir, ["v2"]
            )["v2"],
            output_path=f"{temp_dir}/general",
            layout=LAYOUTS["general"]["v2"],
            on_error=OnError.REJECT,
            rejects_path=f"{temp_dir}/rejects",
            line_end=LINE_END,
        )
        for _ in range(2):
            reload_year(spark, config, 2017)
    return _compute_control_totals(
        read_back(payments_df, config.output_path),
        [PROGRAM_YEAR],
        _count_distinct_records(),
    )
