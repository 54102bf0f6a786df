"""Data quality checks on raw CSV lines, for pre-load validation or drafting a load configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import DateRepair, parse_date
from ledgerwind.ingest.decode import (
    REASON,
    decode_lines,
    filter_record_lines,
    parse_well_formed_lines,
)
from ledgerwind.ingest.inferred import profile_values
from ledgerwind.layouts import Layout
from ledgerwind.payments import PAID_ON
from ledgerwind.sources.landing import for_each_layout
from ledgerwind.sources.versioned import VersionedTable
from ledgerwind.workspace import create_temp_folder


def failing_lines(
    lines: DataFrame, layout: Layout, dates: DateRepair = DateRepair()
) -> DataFrame:
    """Return the lines that would fail a strict load, each with its rejection `reason`."""
    decoded = decode_lines(
        filter_record_lines(lines, layout), layout, dates, empty_as=None
    )
    return decoded.filter(F.col(REASON).isNotNull()).select(
        *lines.columns, F.col(REASON).alias("reason")
    )


def date_outcomes(
    lines: DataFrame, layout: Layout, dates: DateRepair = DateRepair()
) -> DataFrame:
    """Count payment dates by source file and parse outcome.

    `n_real_dates` counts valid calendar dates. For the "replaced" outcome, this is the number of
    valid dates overwritten by the fallback.
    """
    raw_date = F.col(PAID_ON)
    raw_date_counts = (
        parse_well_formed_lines(lines, layout).groupBy("source_file", PAID_ON).count()
    )
    return raw_date_counts.groupBy(
        "source_file", dates.outcome(raw_date).alias("outcome")
    ).agg(
        F.sum("count").alias("n_lines"),
        F.sum(
            F.when(parse_date(raw_date).isNotNull(), F.col("count")).otherwise(0)
        ).alias("n_real_dates"),
    )


def field_types(lines: DataFrame, layout: Layout) -> DataFrame:
    """Infer each field's narrowest type and count its values. Fields with no values default to string."""
    field_names = lines.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(layout.fields))).alias("field_pos", "field_name")
    )
    profile = profile_values(parse_well_formed_lines(lines, layout), layout.columns)
    field_profiles = field_names.join(
        profile.select("field_pos", "inferred_type", "n_values"), "field_pos", "left"
    )
    return field_profiles.fillna({"inferred_type": "string", "n_values": 0})


def quarantine_landing_rejects(
    spark: SparkSession, data_dir: str, path: str
) -> DataFrame:
    """Overwrite the quarantine table at `path` with the `failing_lines` of the landing tables in `data_dir`."""
    quarantine = VersionedTable(spark, path)
    base_version = quarantine.latest()
    lines = for_each_layout(spark, data_dir, failing_lines)
    return quarantine.read(
        quarantine.commit(
            base_version, lines, replacing=base_version.folders if base_version else ()
        )
    )


def validate_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landing table lines that would fail a strict load and return them with their rejection reasons."""
    quarantine = quarantine_landing_rejects(
        spark, data_dir, create_temp_folder(spark, "quarantine")
    )
    return quarantine.select("dataset", "line_id", "source_file", "reason")


def audit_date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment date parse outcomes for each source file in the landing tables."""
    return for_each_layout(spark, data_dir, date_outcomes).drop("layout")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each layout from all values in the landing tables."""
    return for_each_layout(spark, data_dir, field_types)
