"""Table recipes: projections, joins, aggregations and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import to_local_date
from ledgerwind.functions.numbers import percentage
from ledgerwind.operators.aggregates import (
    mean_by,
    pivot_with_total,
    share_of_total,
    sum_by,
)
from ledgerwind.operators.joins import full_outer_chain
from ledgerwind.operators.ranking import top_k
from ledgerwind.operators.reshape import as_doubles, union_aligned
from ledgerwind.payments import AMOUNT, PROGRAM_YEAR, field, select_fields
from ledgerwind.plans.funding import PROGRAM_YEARS, REPORT_YEAR, funding_by
from ledgerwind.readings import readings_in_messages
from ledgerwind.sources.datasets import read_general, read_research, read_table
from ledgerwind.sources.topics import get_stored_topic


def _month() -> Column:
    return F.month(to_local_date(field("paid_on"))).alias("month")


def payment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename payment columns, and flag whether each payment was made in its program year."""
    payment_date = to_local_date(field("paid_on"))
    in_year = (F.year(payment_date) == F.col(PROGRAM_YEAR)).alias("in_program_year")
    return select_fields(
        read_general(spark, data_dir),
        "record_id",
        "payer",
        "amount",
        payment_date.alias("paid_on"),
        in_year,
    )


def payments_of_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the general payments for program year 2015. The filter is pushed down to the scan."""
    payments = read_general(spark, data_dir).filter(F.col(PROGRAM_YEAR) == REPORT_YEAR)
    return select_fields(payments, "record_id", "payer", "specialty", "amount")


def physicians_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum general funding by physician and year, keeping totals of at least 10,000 dollars."""
    totals = funding_by(read_general(spark, data_dir), ["physician_id", PROGRAM_YEAR])
    return as_doubles(totals.filter(F.col("total") >= 10_000), "total")


def months_beside_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly totals to overall totals per payer and hospital, using a list of join conditions."""
    join_keys = ["payer", "hospital_id"]
    payments = select_fields(
        read_general(spark, data_dir), *join_keys, _month(), "amount"
    )
    monthly_totals = sum_by(payments, [*join_keys, "month"], "amount", "month_total")
    totals = sum_by(monthly_totals, join_keys, "month_total")
    join_conditions = [
        F.col(f"months.{key}") == F.col(f"totals.{key}") for key in join_keys
    ]
    joined = monthly_totals.alias("months").join(
        totals.alias("totals"), join_conditions
    )
    return as_doubles(joined.select("months.*", "total"), "month_total", "total")


def _join_general_and_research(spark: SparkSession, data_dir: str) -> DataFrame:
    join_keys = ["payer_id", PROGRAM_YEAR]
    general = funding_by(
        read_general(spark, data_dir), join_keys, alias="general_total"
    )
    return general.join(
        funding_by(read_research(spark, data_dir), join_keys, alias="research_total"),
        join_keys,
    )


def general_beside_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join general and research funding totals on their shared payer and year columns."""
    return as_doubles(
        _join_general_and_research(spark, data_dir), "general_total", "research_total"
    )


def research_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute combined funding per payer and year, and the percentage that went to research."""
    total = F.col("general_total") + F.col("research_total")
    research_pct = percentage(F.col("research_total"), total).alias("research_pct")
    return _join_general_and_research(spark, data_dir).select(
        "payer_id", PROGRAM_YEAR, total.cast("double").alias("total"), research_pct
    )


def years_joined_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine overall and yearly research funding per specialty with a six-way full outer join.

    Null join keys never match, so a null specialty yields one row per input that contains it.
    """
    research = read_research(spark, data_dir)
    columns_by_year = {
        None: "total_all_years",
        **{year: f"total_{year}" for year in PROGRAM_YEARS},
    }
    tables = (
        funding_by(research, ["specialty"], year, name)
        for year, name in columns_by_year.items()
    )
    return as_doubles(
        full_outer_chain(tables, ["specialty"]), *columns_by_year.values()
    )


def funding_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum general funding by nature of payment, form of payment and program year."""
    return as_doubles(
        funding_by(read_general(spark, data_dir), ["nature", "form", PROGRAM_YEAR]),
        "total",
    )


def funding_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum general funding by payer and month of the year, derived from the payment date."""
    return as_doubles(
        sum_by(read_general(spark, data_dir), ["payer_id", _month()], AMOUNT), "total"
    )


def mean_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per location over all stored readings."""
    readings = readings_in_messages(
        get_stored_topic(data_dir, "weather_topic").read(spark)
    )
    return mean_by(readings, ["location"], "temp_c", "avg_temp_c")


def yearly_shares_of_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each program year's share of a state's total general funding."""
    payments = select_fields(
        read_general(spark, data_dir), "state", PROGRAM_YEAR, "amount"
    )
    return as_doubles(
        share_of_total(payments, ["state"], PROGRAM_YEAR, "amount"),
        "period_total",
        "total",
    )


def payer_years_pivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot general funding per payer into one column per year plus an overall total, in a single pass."""
    columns_by_year = {year: f"total_{year}" for year in PROGRAM_YEARS}
    totals = pivot_with_total(
        read_general(spark, data_dir),
        ["payer_id"],
        PROGRAM_YEAR,
        columns_by_year,
        AMOUNT,
        "total_all_years",
    )
    return as_doubles(totals, "total_all_years", *columns_by_year.values())


def best_funded_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hospital names by research funding."""
    totals = funding_by(read_research(spark, data_dir), ["hospital_name"])
    return as_doubles(top_k(totals, "total", 20, tie_break=["hospital_name"]), "total")


def all_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union four tables with different schemas, returning every payment with its nature or study."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("general_v1", "general_v2", "research_v1", "research_v2")
    )
    return select_fields(
        union_aligned(tables),
        "record_id",
        "amount",
        "nature",
        "study",
        "product_indicator",
        "related_product_indicator",
    )
