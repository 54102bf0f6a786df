"""Column-level profiling of schema changes between a dataset's layout versions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.text import quoted
from ledgerwind.layouts import LAYOUTS
from ledgerwind.operators.reshape import union_aligned, union_labelled
from ledgerwind.payments import AMOUNT, PROGRAM_YEAR, field
from ledgerwind.sources.datasets import dataset_paths, read_merged

_COLUMNS_PER_SCAN = 32


def column_profile(frame: DataFrame) -> DataFrame:
    """Count the null, empty-string and populated values in each column.

    Columns are profiled in batches to keep each scan narrow enough for Spark's vectorized reader
    and whole-stage codegen. With columnar files, each value is still read only once.
    """
    return union_aligned(
        _count_values(frame, dict(batch))
        for batch in batched(frame.dtypes, _COLUMNS_PER_SCAN)
    )


def _count_values(frame: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    non_null_exprs = (f"count({quoted(name)})" for name in dtypes)
    empty_exprs = (
        f"count_if({quoted(name)} = '')" if dtype == "string" else "0L"
        for name, dtype in dtypes.items()
    )
    counts = frame.selectExpr(
        "count(*) AS n_rows",
        f"array({', '.join(non_null_exprs)}) AS present",
        f"array({', '.join(empty_exprs)}) AS empty",
    )
    return counts.select(
        "*", F.posexplode(F.lit(list(dtypes))).alias("at", "column_name")
    ).selectExpr(
        "column_name",
        "n_rows - present[at] AS n_null",
        "empty[at] AS n_empty",
        "present[at] - empty[at] AS n_filled",
    )


def layout_profile(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Run `column_profile` on a dataset's merged layouts, adding `in_<layout>` flags for column presence."""
    columns_by_layout = {
        layout: read_merged(spark, path).columns for layout, path in paths.items()
    }
    presence_flags = [
        F.col("column_name").isin(names).alias(f"in_{layout}")
        for layout, names in columns_by_layout.items()
    ]
    profile = column_profile(read_merged(spark, *paths.values()))
    return profile.select(
        "column_name", *presence_flags, "n_null", "n_empty", "n_filled"
    )


def union_control_totals(layouts: Iterable[DataFrame]) -> DataFrame:
    """Union layouts whose column types and order may differ, and compute control totals by year and payer."""
    return (
        union_aligned(layouts)
        .groupBy(PROGRAM_YEAR, field("payer").alias("payer"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count(AMOUNT).alias("n_amounts"),
            F.count("product_indicator").alias("n_v1_indicators"),
            F.count("related_product_indicator").alias("n_v2_indicators"),
            F.min(AMOUNT).alias("min_amount"),
            F.max(AMOUNT).alias("max_amount"),
        )
    )


def merged_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and populated values in every column of the merged general and research layouts."""
    profiles = {
        dataset: layout_profile(
            spark, dict(zip(layouts, dataset_paths(data_dir, dataset)))
        )
        for dataset, layouts in LAYOUTS.items()
    }
    return union_labelled(profiles, "dataset")
