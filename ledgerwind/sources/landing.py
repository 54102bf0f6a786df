"""Read landing tables, which store raw source files as one row per line, and restore CSV files from them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.layouts import LAYOUTS, Layout
from ledgerwind.operators.reshape import union_labelled
from ledgerwind.sources import storage
from ledgerwind.sources.datasets import table_path
from ledgerwind.sources.files import LINE, repartition_single_file

LANDING_SCHEMA = "line_id bigint, source_file string, layout string, line_text string"
LINE_END = "\n"


def read_landed(
    spark: SparkSession, data_dir: str, dataset: str, layout: str | None = None
) -> DataFrame:
    """Read the landing table of the "general" or "research" dataset, optionally filtered to one layout."""
    path = table_path(data_dir, f"{dataset}_lines")
    lines = repartition_single_file(
        spark.read.schema(LANDING_SCHEMA).parquet(path), path, "line_id"
    )
    return lines if layout is None else lines.filter(F.col("layout") == layout)


def for_each_layout(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Layout], DataFrame],
) -> DataFrame:
    """Apply `transform` to the landed lines of each dataset and layout, and union the results labelled with both."""
    results = {}
    for dataset, layouts in LAYOUTS.items():
        lines = read_landed(spark, data_dir, dataset)
        by_layout = {
            version: transform(
                lines.filter(F.col("layout") == version).drop("layout"), layout
            )
            for version, layout in layouts.items()
        }
        results[dataset] = union_labelled(by_layout, "layout")
    return union_labelled(results, "dataset")


def restore_by_layout(
    lines: DataFrame, folder: str, layouts: Iterable[str]
) -> dict[str, str]:
    """Write the lines as unordered text partitioned by layout, and return the partition path for each of `layouts`."""
    lines.select("layout", LINE).write.mode("append").partitionBy("layout").text(
        folder, lineSep=LINE_END
    )
    partition_paths = {layout: f"{folder}/layout={layout}" for layout in layouts}
    for path in partition_paths.values():
        storage.make_folder(lines.sparkSession, path)
    return partition_paths


def restore_files(lines: DataFrame, folder: str) -> str:
    """Write each source file's lines as text in their original order. Large files may span several part files."""
    sort_keys = ["source_file", "line_id"]
    sorted_lines = (
        lines.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("source_file", LINE)
    )
    sorted_lines.write.mode("append").partitionBy("source_file").text(
        folder, lineSep=LINE_END
    )
    return folder
