"""Append exports to a dataset that is shared with other tools and uses the CSV headers as column names."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.text import quoted
from ledgerwind.ingest.config import describe_layout
from ledgerwind.ingest.configured import EXTRA_INTEGER_FIELDS, read_loaded, run_config
from ledgerwind.layouts import LAYOUTS, Layout
from ledgerwind.sources import storage
from ledgerwind.sources.landing import LINE_END, read_landed, restore_files
from ledgerwind.workspace import create_temp_folder, scratch_folder

EXPORT_SETTINGS = {
    "header_names": True,
    "signed_integers": True,
    "multiline": True,
    "partition": {"type": "year"},
}


def profile_value_ranges(df: DataFrame) -> DataFrame:
    """Count non-null, non-empty values per column. For integers, also report the negative count, min and max."""

    def build_stats_expr(name: str, dtype: str) -> str:
        column = quoted(name)
        if dtype in ("int", "bigint"):
            return f"array(count({column}), count_if({column} < 0), min({column}), max({column}))"
        return (
            f"array(count_if({column} <> ''))"
            if dtype == "string"
            else f"array(count({column}))"
        )

    stats_df = df.selectExpr(
        f"array({', '.join(build_stats_expr(*field) for field in df.dtypes)}) AS columns"
    )
    stat_names = ("n_values", "n_negative", "min_value", "max_value")
    return stats_df.select(F.posexplode("columns")).select(
        F.lit(df.columns)[F.col("pos")].alias("column_name"),
        *(F.get("col", index).alias(name) for index, name in enumerate(stat_names)),
    )


def append_with_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the general payment files, append the exports in a second run, and profile the dataset's columns."""
    output_dir = create_temp_folder(spark, "exports")
    shared_settings = {
        "output_path": f"{output_dir}/general",
        "rejects_path": f"{output_dir}/rejects",
        **EXPORT_SETTINGS,
    }
    for table in ("general", "export"):
        with scratch_folder(spark, "delivery") as staging_dir:
            config = {
                f"{table}_{version}": {
                    "input_path": restore_files(
                        read_landed(spark, data_dir, table, version),
                        f"{staging_dir}/{version}",
                    ),
                    "folders_are_files": True,
                    "line_end": LINE_END,
                    **describe_layout(
                        Layout(layout.fields, {**layout.kinds, **EXTRA_INTEGER_FIELDS})
                    ),
                    **shared_settings,
                }
                for version, layout in LAYOUTS["general"].items()
            }
            storage.create_text(
                spark, f"{output_dir}/{table}.json", json.dumps(config, indent=2)
            )
            run_config(spark, f"{output_dir}/{table}.json")
    return profile_value_ranges(read_loaded(spark, f"{output_dir}/export.json"))
