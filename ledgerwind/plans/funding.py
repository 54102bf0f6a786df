"""Funding reports: payment totals by payer, specialty, state and hospital.

All stored rows are included, without deduplication or version resolution. String keys match exactly, and
null and '' are distinct keys. Amounts are summed as exact decimals and cast to double only in the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import to_local_date
from ledgerwind.functions.numbers import meets_min_percentage
from ledgerwind.layouts import SLOTS
from ledgerwind.operators.aggregates import pivot_with_total, share_of_total, sum_by
from ledgerwind.operators.joins import full_outer_chain
from ledgerwind.operators.ranking import top_k
from ledgerwind.operators.reshape import as_doubles
from ledgerwind.payments import PROGRAM_YEAR, field, select_fields
from ledgerwind.sources.datasets import (
    dataset_paths,
    read_general,
    read_layouts,
    read_merged,
    read_unioned,
)
from ledgerwind.sources.sinks import overwrite_json
from ledgerwind.sources.storage import ensure_no_overlap
from ledgerwind.workspace import create_temp_folder

REPORT_YEAR = 2015
PROGRAM_YEARS = range(2013, 2018)


def funding_by(
    payments: DataFrame,
    keys: Sequence[str],
    year: int | None = None,
    alias: str = "total",
) -> DataFrame:
    """Compute the exact sum of amounts per key, optionally filtered to one program year."""
    if year is not None:
        payments = payments.filter(F.col(PROGRAM_YEAR) == year)
    return sum_by(select_fields(payments, *keys, "amount"), keys, "amount", alias)


def payer_specialty_funding(general: DataFrame, year: int | None = None) -> DataFrame:
    """Sum funding by payer and physician specialty."""
    return as_doubles(funding_by(general, ["payer", "specialty"], year), "total")


def payer_hospital_funding(general: DataFrame, year: int | None = None) -> DataFrame:
    """Sum funding by payer, teaching hospital name and program year."""
    return as_doubles(
        funding_by(general, ["payer", "hospital_name", PROGRAM_YEAR], year), "total"
    )


def top_specialty_states(
    general: DataFrame, year: int | None = None, k: int = 20
) -> DataFrame:
    """Return the top `k` (specialty, state) pairs by total funding."""
    keys = ["specialty", "state"]
    return as_doubles(
        top_k(funding_by(general, keys, year), "total", k, tie_break=keys), "total"
    )


def concentrated_funding(general: DataFrame, threshold: float = 90) -> DataFrame:
    """Find (payer, hospital) pairs where one month accounts for at least `threshold` percent of their funding.

    Months are aggregated across years, and payments without a date are grouped under a null month. With
    negative amounts a share can exceed 100, and several months of one pair can qualify.
    """
    keys = ["payer", "hospital_id"]
    payments = select_fields(
        general,
        *keys,
        "amount",
        F.month(to_local_date(field("paid_on"))).alias("month"),
    )
    valid_payments = payments.filter(
        F.col("payer").isNotNull() & F.col("hospital_id").isNotNull()
    )
    return (
        share_of_total(valid_payments, keys, "month", "amount")
        .filter(meets_min_percentage(F.col("period_total"), F.col("total"), threshold))
        .select(*keys, F.col("share_pct").alias("funding_percentage"))
    )


def monthly_shares(general: DataFrame) -> DataFrame:
    """Compute each month's share of a payer's total for that calendar year."""
    payment_date = to_local_date(field("paid_on"))
    valid_payments = general.filter(
        field("payer").isNotNull()
        & field("paid_on").isNotNull()
        & field("amount").isNotNull()
    )
    payments = select_fields(
        valid_payments,
        "payer",
        "amount",
        F.year(payment_date).alias("year"),
        F.month(payment_date).alias("month"),
    )
    shares = as_doubles(
        share_of_total(payments, ["payer", "year"], "month", "amount"),
        "period_total",
        "total",
    )
    return shares.withColumnsRenamed(
        {"period_total": "month_total", "total": "year_total"}
    )


def combined_funding(general: DataFrame, research: DataFrame) -> DataFrame:
    """Sum general and research funding by specialty and program year, for keys present in both datasets."""
    keys = ["specialty", PROGRAM_YEAR]
    joined = funding_by(general, keys, alias="general").join(
        funding_by(research, keys, alias="research"), keys
    )
    return joined.select(
        *keys, (F.col("general") + F.col("research")).cast("double").alias("total")
    )


def team_funding(research: DataFrame) -> DataFrame:
    """Sum research funding by hospital and the specialties in the five investigator slots, in slot order."""
    return as_doubles(
        funding_by(research, ["hospital_name", *(f"pi{slot}" for slot in SLOTS)]),
        "total",
    )


def specialty_by_year(
    research: DataFrame, years: Sequence[int] = PROGRAM_YEARS
) -> DataFrame:
    """Pivot funding per specialty into a column for each of `years`, plus a total that includes unlisted years."""
    year_columns = {year: f"total_{year}" for year in years}
    payments = select_fields(research, "specialty", PROGRAM_YEAR, "amount")
    totals = pivot_with_total(
        payments, ["specialty"], PROGRAM_YEAR, year_columns, "amount", "total_all_years"
    )
    return as_doubles(totals, "total_all_years", *year_columns.values())


def hospitals_side_by_side(
    general: Mapping[str, DataFrame], research: Mapping[str, DataFrame]
) -> DataFrame:
    """Full outer join the hospital totals from each layout of both datasets. A null id yields one row per table."""
    tables = {
        f"{dataset}_{version}_total": payments
        for dataset, layouts in (("general", general), ("research", research))
        for version, payments in layouts.items()
    }
    totals = (
        funding_by(payments, ["hospital_id"], alias=column)
        for column, payments in tables.items()
    )
    return as_doubles(full_outer_chain(totals, ["hospital_id"]), *tables)


def run_report(
    spark: SparkSession,
    report_fn: Callable[..., DataFrame],
    input_paths: Sequence[Sequence[str]],
    output: str,
    *,
    read: Callable[..., DataFrame] = read_merged,
    single_file: bool = True,
    **report_kwargs: object,
) -> DataFrame:
    """Compute a report from stored datasets and overwrite `output` with the result as JSON Lines.

    `input_paths` holds one sequence of layout paths for each DataFrame argument of `report_fn`.
    """
    ensure_no_overlap(spark, [path for paths in input_paths for path in paths], output)
    result = report_fn(*(read(spark, *paths) for paths in input_paths), **report_kwargs)
    return overwrite_json(result, output, single_file=single_file)


def _run_on_folder(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[..., DataFrame],
    *datasets: str,
    **options: object,
) -> DataFrame:
    input_paths = [dataset_paths(data_dir, dataset) for dataset in datasets]
    return run_report(
        spark, report_fn, input_paths, create_temp_folder(spark, "report"), **options
    )


def payer_specialty_funding_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum general funding by payer and specialty across all years, reading the layouts with schema merging."""
    return _run_on_folder(spark, data_dir, payer_specialty_funding, "general")


def payer_specialty_funding_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum general funding by payer and specialty for 2015."""
    return _run_on_folder(
        spark, data_dir, payer_specialty_funding, "general", year=REPORT_YEAR
    )


def payer_specialty_funding_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum general funding by payer and specialty across all years, unioning the layouts at query time."""
    return _run_on_folder(
        spark, data_dir, payer_specialty_funding, "general", read=read_unioned
    )


def payer_hospital_funding_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum general funding by payer and hospital name for 2015."""
    return _run_on_folder(
        spark, data_dir, payer_hospital_funding, "general", year=REPORT_YEAR
    )


def payer_hospital_funding_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum general funding by payer, hospital name and year, unioning the layouts at query time."""
    return _run_on_folder(
        spark, data_dir, payer_hospital_funding, "general", read=read_unioned
    )


def top_specialty_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (specialty, state) pairs by funding for 2015."""
    return _run_on_folder(
        spark, data_dir, top_specialty_states, "general", year=REPORT_YEAR
    )


def top_specialty_state_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (specialty, state) pairs by funding across all years, unioning the layouts at query time."""
    return _run_on_folder(
        spark, data_dir, top_specialty_states, "general", read=read_unioned
    )


def concentrated_hospital_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (payer, hospital) pairs with at least 90 percent of their funding in one month of the year."""
    return _run_on_folder(spark, data_dir, concentrated_funding, "general")


def combined_specialty_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum general and research funding by specialty and program year."""
    return _run_on_folder(spark, data_dir, combined_funding, "general", "research")


def research_team_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum research funding by hospital and the specialties of the five investigators."""
    return _run_on_folder(spark, data_dir, team_funding, "research")


def research_specialty_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum research funding by specialty, overall and for each year from 2013 to 2017."""
    return _run_on_folder(spark, data_dir, specialty_by_year, "research")


def monthly_share_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's share of a payer's general funding for that calendar year."""
    return monthly_shares(read_general(spark, data_dir))


def hospital_funding_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum funding by hospital, with one column for each of the four payment tables."""
    return hospitals_side_by_side(
        read_layouts(spark, data_dir, "general"),
        read_layouts(spark, data_dir, "research"),
    )
