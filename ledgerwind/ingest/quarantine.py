"""Quarantine rejected lines and reprocess those with repairable formatting errors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.text import empty_to_null, quoted
from ledgerwind.ingest.audits import quarantine_landing_rejects
from ledgerwind.ingest.decode import CORRUPT_LINE, REASON, split_fields, cast_fields
from ledgerwind.layouts import LAYOUTS, Layout, merged_schema, stored_name
from ledgerwind.operators.reshape import union_aligned, union_labelled
from ledgerwind.payments import PROGRAM_YEAR, select_fields
from ledgerwind.sources import storage
from ledgerwind.sources.sinks import write_parquet
from ledgerwind.sources.versioned import VersionedTable
from ledgerwind.workspace import job_workspace, materialize, create_temp_folder

# Maps each field name to (regex, replacement) rules, applied in order.
type Repairs = Mapping[str, Sequence[tuple[str, str]]]

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

DEFAULT_REPAIRS: Repairs = {
    "Total_Amount_of_Payment_USDollars": [(r"\A\$", ""), (r" USD\z", "")],
    "Program_Year": [(r"\AFY", "")],
    "Date_of_Payment": [
        (r"\A([0-9]+)\.([0-9]+)\.([0-9]+)\z", "$1-$2-$3"),
        *(
            (rf"\A([0-9]+)-{month}-([0-9]+)\z", f"$1-{number}-$2")
            for number, month in enumerate(_MONTHS, 1)
        ),
    ],
}

# Lineage columns identify a recovered row's source line. They are null for all other rows in the dataset.
_LINEAGE_COLUMNS = ["source_file", "line_id"]
_LINEAGE_SCHEMA = "source_file string, line_id bigint"


def repair_and_decode_lines(
    lines_df: DataFrame, layout: Layout, repairs: Repairs = DEFAULT_REPAIRS
) -> DataFrame:
    """Decode lines like `decode_lines`, applying `repairs` to the fields before casting."""

    def repair_field(name: str) -> Column:
        return reduce(
            lambda text, rule: F.regexp_replace(text, *rule),
            repairs[name],
            F.col(stored_name(name)),
        )

    repaired_columns = {
        stored_name(name): repair_field(name)
        for name in repairs
        if name in layout.fields
    }
    fields_df = split_fields(lines_df, layout.columns).withColumns(repaired_columns)
    return cast_fields(
        fields_df.withColumns({name: empty_to_null(name) for name in repaired_columns}),
        layout,
    ).drop(CORRUPT_LINE)


def reprocess(
    spark: SparkSession,
    path: str,
    dataset_paths: Mapping[str, str],
    repairs: Repairs = DEFAULT_REPAIRS,
) -> None:
    """Move lines fixed by `repairs` from the quarantine table at `path` into their dataset's year partitions.

    `dataset_paths` maps "general", "research" or both to a folder. Lines that remain invalid keep their original
    text and get an updated reject reason. A line is appended only if its dataset lacks it, and is removed from
    quarantine only afterwards, so a run is idempotent and safe to interrupt at any point.
    """
    quarantine = VersionedTable(spark, path)
    version = quarantine.latest()
    lines_df = quarantine.read(version)
    remaining_dfs = [lines_df.filter(~F.col("dataset").isin(*dataset_paths))]
    with job_workspace(spark):
        for dataset, folder in dataset_paths.items():
            storage.make_folder(spark, folder)
            loaded_keys_df = read_recovered(spark, dataset, folder).select(
                *_LINEAGE_COLUMNS
            )
            for name, layout in LAYOUTS[dataset].items():
                layout_lines_df = lines_df.filter(
                    (F.col("dataset") == dataset) & (F.col("layout") == name)
                )
                decoded_df = materialize(
                    repair_and_decode_lines(layout_lines_df, layout, repairs),
                    "repaired",
                )
                new_df = decoded_df.filter(F.col(REASON).isNull()).join(
                    loaded_keys_df, _LINEAGE_COLUMNS, "anti"
                )
                output_df = new_df.selectExpr(
                    *map(quoted, layout.columns), *_LINEAGE_COLUMNS
                )
                write_parquet(output_df, folder, partition_by=[PROGRAM_YEAR])
                remaining_dfs.append(
                    decoded_df.withColumn("reason", F.col(REASON))
                    .select(*lines_df.columns)
                    .dropna(subset="reason")
                )
        quarantine.commit(
            version, union_aligned(remaining_dfs), replacing=version.folders
        )


def read_recovered(spark: SparkSession, dataset: str, folder: str) -> DataFrame:
    """Read the rows of `dataset` ("general" or "research") in `folder` that were recovered from quarantine."""
    schema = f"{merged_schema(LAYOUTS[dataset].values())}, {_LINEAGE_SCHEMA}"
    return spark.read.schema(schema).parquet(folder).filter("line_id IS NOT NULL")


def reprocess_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected landing lines, repair and load them, and report the outcome for each."""
    folder = create_temp_folder(spark, "reprocess")
    dataset_paths = {dataset: f"{folder}/{dataset}" for dataset in LAYOUTS}
    join_keys = ["dataset", "line_id"]
    before_df = quarantine_landing_rejects(spark, data_dir, f"{folder}/quarantine")
    reprocess(spark, f"{folder}/quarantine", dataset_paths)

    after_df = VersionedTable(spark, f"{folder}/quarantine").read()
    report_fields = ("line_id", "record_id", PROGRAM_YEAR, "amount", "paid_on")
    recovered_dfs = {
        dataset: select_fields(read_recovered(spark, dataset, path), *report_fields)
        for dataset, path in dataset_paths.items()
    }
    return (
        before_df.selectExpr(*join_keys, "reason AS reason_before")
        .join(
            after_df.selectExpr(*join_keys, "reason AS reason_after"), join_keys, "left"
        )
        .join(union_labelled(recovered_dfs, "dataset"), join_keys, "left")
    )
