"""Record versioning: latest versions, full version history and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwind.functions.dates import to_local_timestamp
from ledgerwind.functions.text import quoted
from ledgerwind.operators.joins import (
    prefilter,
    split_by_keys,
    split_duplicate_candidates,
)
from ledgerwind.operators.ranking import first_per_key
from ledgerwind.operators.reshape import union_labelled
from ledgerwind.payments import (
    AMOUNT,
    PROGRAM_YEAR,
    PUBLICATION,
    is_deleted,
    latest_versions,
    select_fields,
    published,
    version_order,
)
from ledgerwind.sources.datasets import read_layouts, read_table
from ledgerwind.sources.sinks import overwrite_parquet
from ledgerwind.workspace import materialize, create_temp_folder

VERSION_COUNT_COLUMNS = ("n_versions", "n_rows")

_VERSION_KEYS = ["record_id", PUBLICATION]
_RESTATEMENT_COLUMNS = [*_VERSION_KEYS, "change_type", PROGRAM_YEAR, AMOUNT]


def get_latest_versions(
    payments: DataFrame, keys: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return the latest published row for each record, with its version and row counts.

    Both counts come from one pass over IDs and dates. Most records have a single row and skip the
    sort and shuffle.
    """
    versions_df = payments.groupBy(*keys, PUBLICATION).count()
    counts_df = versions_df.groupBy(*keys).agg(
        F.count("*").alias("n_versions"), F.sum("count").alias("n_rows")
    )
    counts_df = materialize(counts_df.filter("n_rows > 1"), "counts")
    duplicate_candidates_df, unique_df = split_by_keys(payments, counts_df, keys)
    deduplicated_df = (
        latest_versions(duplicate_candidates_df, keys)
        .join(counts_df, list(keys), "left")
        .fillna(1, VERSION_COUNT_COLUMNS)
    )
    return unique_df.withColumns(
        dict.fromkeys(VERSION_COUNT_COLUMNS, F.lit(1).cast("bigint"))
    ).unionByName(deduplicated_df)


def build_version_history(stored: DataFrame, refresh: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a version number and validity period for each published version.

    `valid_to` is the next version's `valid_from`. If a version is in both tables, the `refresh` row
    takes precedence. Records with a single row skip the sort and shuffle.
    """
    duplicate_candidates_df, unique_df = split_duplicate_candidates(
        union_labelled({"stored": stored, "refresh": refresh}, "origin"), ["record_id"]
    )
    single_version_columns = {
        "version_no": F.lit(1),
        "valid_to": F.lit(None).cast("date"),
        "is_last": F.lit(True),
    }
    return (
        unique_df.withColumns(single_version_columns)
        .unionByName(_assign_version_numbers(duplicate_candidates_df))
        .withColumns(
            {"valid_from": published(), "is_current": F.col("is_last") & ~is_deleted()}
        )
        .drop("is_last")
    )


def _assign_version_numbers(df: DataFrame) -> DataFrame:
    """Deduplicate and number versions. The window uses only IDs and dates, so full rows are shuffled once."""
    version_window = Window.partitionBy("record_id").orderBy(*version_order())
    periods_df = (
        df.select(*_VERSION_KEYS)
        .distinct()
        .withColumns(
            {
                "version_no": F.row_number().over(version_window),
                "valid_to": F.lead(published()).over(version_window),
                "is_last": F.lead(PUBLICATION).over(version_window).isNull(),
            }
        )
    )
    return first_per_key(
        df, _VERSION_KEYS, [(F.col("origin") == "refresh").desc()]
    ).join(periods_df, _VERSION_KEYS)


def as_of(history_df: DataFrame, as_of_date: Column) -> DataFrame:
    """Return a point-in-time snapshot of `build_version_history` output, usable as input to any report."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_date)
    return history_df.filter(
        has_started
        & (F.col("is_current") | (F.col("valid_to") > as_of_date))
        & ~is_deleted()
    )


def restatements(stored: DataFrame, refresh: DataFrame) -> DataFrame:
    """Return each program year's record count, total and net change at every publication that affected it.

    Each version emits a positive delta when published and a negative delta when superseded, so
    running sums give the state on each date without copying the records per date.
    """
    history_df = build_version_history(
        select_fields(stored, *_RESTATEMENT_COLUMNS),
        select_fields(refresh, *_RESTATEMENT_COLUMNS),
    ).filter(~is_deleted())
    amount = F.coalesce(F.col(AMOUNT), F.lit(0))
    start_delta = F.struct(
        F.col("valid_from").alias("published"),
        F.lit(1).alias("n"),
        amount.alias("amount"),
    )
    end_delta = F.struct(
        F.col("valid_to").alias("published"),
        F.lit(-1).alias("n"),
        (-amount).alias("amount"),
    )
    deltas = F.inline(
        F.when(F.col("is_current"), F.array(start_delta)).otherwise(
            F.array(start_delta, end_delta)
        )
    )
    changes_df = (
        history_df.select(PROGRAM_YEAR, deltas)
        .groupBy(PROGRAM_YEAR, "published")
        .agg(F.sum("n").alias("n"), F.sum("amount").alias("change"))
    )
    cumulative_window = Window.partitionBy(PROGRAM_YEAR).orderBy("published")
    return changes_df.select(
        PROGRAM_YEAR,
        "published",
        F.sum("n").over(cumulative_window).alias("n_records"),
        F.sum("change").over(cumulative_window).cast("double").alias("total"),
        F.col("change").cast("double"),
    )


def field_changes(stored: DataFrame, refresh: DataFrame) -> DataFrame:
    """Return one row per record and column changed by a later publication, with old and new values as strings."""
    compared_columns = {
        name: dtype
        for name, dtype in stored.dtypes
        if name not in ("change_type", *_VERSION_KEYS)
    }

    def prepare_for_diff(payments: DataFrame) -> DataFrame:
        formatted_timestamps = {
            name: F.substring_index(to_local_timestamp(name).cast("string"), ".", 1)
            for name, dtype in compared_columns.items()
            if dtype == "timestamp"
        }
        values = F.expr(
            f"array({', '.join(f'CAST({quoted(name)} AS string)' for name in compared_columns)})"
        )
        values_df = payments.withColumns(formatted_timestamps).select(
            *_VERSION_KEYS, "change_type", values.alias("values")
        )
        return latest_versions(values_df).withColumn(
            "version", F.struct(published().alias("day"), PUBLICATION)
        )

    republished_df = prefilter(stored, refresh, ["record_id"])
    return (
        prepare_for_diff(republished_df)
        .alias("old")
        .join(prepare_for_diff(refresh).filter(~is_deleted()).alias("new"), "record_id")
        .filter("new.version > old.version AND NOT old.values <=> new.values")
        .select(
            "*", F.posexplode(F.lit(list(compared_columns))).alias("at", "column_name")
        )
        .selectExpr(
            "record_id",
            "column_name",
            "old.values[at] AS old_value",
            "new.values[at] AS new_value",
        )
        .filter("NOT old_value <=> new_value")
    )


def latest_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the general payments to the latest version of each record, then write and return them."""
    keys = ["layout", "record_id"]
    payments_df = union_labelled(
        read_layouts(spark, data_dir, "general", spread=True), "layout"
    )
    latest_df = overwrite_parquet(
        get_latest_versions(payments_df, keys),
        create_temp_folder(spark, "latest"),
        partition_by=[PROGRAM_YEAR],
    )
    output_columns = (
        "change_type",
        PROGRAM_YEAR,
        "payer",
        "amount",
        *VERSION_COUNT_COLUMNS,
    )
    return select_fields(
        latest_df, *keys, published().alias("published"), *output_columns
    )


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of the v2 general payments and their refresh, and return the validity periods."""
    stored, refresh = (
        read_table(spark, data_dir, name, spread=True)
        for name in ("general_v2", "general_refresh")
    )
    history_df = overwrite_parquet(
        build_version_history(stored, refresh), create_temp_folder(spark, "history")
    )
    return select_fields(
        history_df,
        "record_id",
        "version_no",
        "valid_from",
        "valid_to",
        "change_type",
        "amount",
        "is_current",
    )


def refresh_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the refresh makes to the v2 general payments."""
    return field_changes(
        read_table(spark, data_dir, "general_v2"),
        read_table(spark, data_dir, "general_refresh"),
    )


def funding_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly totals of the v2 general payments as restated by each publication."""
    return restatements(
        read_table(spark, data_dir, "general_v2"),
        read_table(spark, data_dir, "general_refresh"),
    )
