"""Readers for stored payments, from explicit paths or a data directory of standard tables.

A data directory stores each table as `<name>.parquet`, either a single file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import MONEY, parse_money
from ledgerwind.layouts import LAYOUTS, NAMED_LAYOUTS, merged_schema, stored_name
from ledgerwind.operators.reshape import union_aligned
from ledgerwind.payments import AMOUNT, PAID_ON, PROGRAM_YEAR
from ledgerwind.sources.files import read_parquet, repartition_single_file

TABLE_LAYOUTS = {**NAMED_LAYOUTS, "general_refresh": NAMED_LAYOUTS["general_v2"]}

_STORED_TYPES = {
    AMOUNT: MONEY,
    PROGRAM_YEAR: "int",
    "record_id": "bigint",
    "payer_id": "string",
    "physician_profile_id": "string",
    "teaching_hospital_id": "string",
}


def conform_schema(payments: DataFrame) -> DataFrame:
    """Rename and cast payment columns to match the storage schema.

    This lets reports read datasets that use the long header names, or that store amounts as
    floats, years as strings or IDs as numbers. A dataset that already conforms is returned unchanged.
    """
    names = [stored_name(name) for name in payments.columns]
    if names != payments.columns:
        payments = payments.toDF(*names)
    types = dict(payments.dtypes)
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in _STORED_TYPES.items()
        if types.get(name, dtype) != dtype
    }
    if types.get(AMOUNT) == "string":
        casts[AMOUNT] = parse_money(F.col(AMOUNT))
    if types.get(PAID_ON) == "date":
        casts[PAID_ON] = F.timestamp_seconds(
            F.unix_date(PAID_ON).cast("bigint") * 86_400
        )
    return payments.withColumns(casts) if casts else payments


def read_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Read payment datasets with different layouts into one DataFrame using schema merging."""
    return conform_schema(read_parquet(spark, *paths))


def read_unioned(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each payment dataset separately, then union them by column name.

    Unlike `read_merged`, this supports datasets with conflicting column types.
    """
    return union_aligned(read_merged(spark, path) for path in paths)


def read_by_layout(spark: SparkSession, *paths: str) -> dict[str, DataFrame]:
    """Read payment datasets into one DataFrame per layout version, inferred from the product columns."""
    dfs_by_version: dict[str, list[DataFrame]] = {}
    for path in paths:
        for version, df in _split_layouts(read_merged(spark, path)).items():
            dfs_by_version.setdefault(version, []).append(df)
    return {version: union_aligned(dfs) for version, dfs in dfs_by_version.items()}


def _split_layouts(payments: DataFrame) -> dict[str, DataFrame]:
    """Split payments by layout version. In a mixed dataset, a row is v2 if any v2-only column is non-null."""
    v1_cols, v2_cols = (
        set(layout.columns) & set(payments.columns)
        for layout in LAYOUTS["general"].values()
    )
    if not v2_cols - v1_cols:
        return {"v1": payments}
    if not v1_cols - v2_cols:
        return {"v2": payments}
    is_v2 = F.coalesce(
        *(F.col(name).cast("string") for name in sorted(v2_cols - v1_cols))
    ).isNotNull()
    return {"v1": payments.filter(~is_v2), "v2": payments.filter(is_v2)}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a standard payment table with an explicit schema, avoiding inference from Parquet footers.

    Set `spread` for jobs that rewrite whole rows; see `repartition_single_file`.
    """
    path = table_path(data_dir, name)
    payments = spark.read.schema(merged_schema([TABLE_LAYOUTS[name]])).parquet(path)
    return repartition_single_file(payments, path, "record_id") if spread else payments


def dataset_paths(data_dir: str, dataset: str) -> list[str]:
    """Return the table path for each layout of the "general" or "research" dataset."""
    return [
        table_path(data_dir, f"{dataset}_{version}") for version in LAYOUTS[dataset]
    ]


def read_layouts(
    spark: SparkSession, data_dir: str, dataset: str, spread: bool = False
) -> dict[str, DataFrame]:
    """Read a dataset's tables, keyed by layout version."""
    return {
        version: read_table(spark, data_dir, f"{dataset}_{version}", spread)
        for version in LAYOUTS[dataset]
    }


def read_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read general payments from both layouts into one DataFrame."""
    return _read_dataset(spark, data_dir, "general")


def read_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read research payments from both layouts into one DataFrame."""
    return _read_dataset(spark, data_dir, "research")


def _read_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_parquet(
        spark,
        *dataset_paths(data_dir, dataset),
        schema=merged_schema(LAYOUTS[dataset].values()),
    )
