"""Physician payment reports. Input rows are not deduplicated: duplicates and all record versions are included."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import to_local_date
from ledgerwind.functions.text import empty_to_null, all_non_empty, null_to_empty
from ledgerwind.operators.aggregates import sum_by
from ledgerwind.operators.ranking import top_k_per_key
from ledgerwind.operators.reshape import (
    as_doubles,
    flatten_struct,
    union_aligned,
    union_labelled,
)
from ledgerwind.operators.series import rolling_sum
from ledgerwind.payments import (
    PROGRAM_YEAR,
    PUBLICATION,
    field,
    investigator_ids,
    select_fields,
    version_order,
)
from ledgerwind.sources.datasets import read_general, read_layouts, read_research
from ledgerwind.sources.sinks import overwrite_parquet
from ledgerwind.workspace import create_temp_folder


def current_details(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each physician's name, specialty and location from their latest payment, plus a distinct name count.

    Ties on payment date are broken by highest record ID, then latest record version, then latest layout.
    """
    detail_cols = ["first_name", "last_name", "specialty", "city", "state"]
    required_cols = ["physician_id", "paid_on", "record_id", PUBLICATION, *detail_cols]
    all_payments = union_labelled(
        {layout: select_fields(df, *required_cols) for layout, df in layouts.items()},
        "layout",
    )
    sort_key = F.struct(
        "paid_on",
        "record_id",
        *version_order(),
        "layout",
        F.struct(*detail_cols).alias("details"),
    )
    latest_per_name = (
        all_payments.filter(all_non_empty("physician_id"))
        .groupBy(
            "physician_id", null_to_empty("first_name"), null_to_empty("last_name")
        )
        .agg(F.max(sort_key).alias("latest"))
    )
    latest = F.max("latest")["details"].alias("details")
    return flatten_struct(
        latest_per_name.groupBy("physician_id").agg(
            latest, F.count("*").alias("n_names")
        ),
        "details",
    )


def funding_profiles(general: DataFrame, research: DataFrame) -> DataFrame:
    """Sum each physician's general payments, direct research payments and funding as a principal investigator."""
    common_cols = ["payer_id", PROGRAM_YEAR]
    amount = field("amount")
    investigator_id = F.explode(investigator_ids()).alias("physician_id")
    payments_by_role = [
        select_fields(
            general, "physician_id", *common_cols, amount.alias("general_total")
        ),
        select_fields(
            research, "physician_id", *common_cols, amount.alias("research_total")
        ),
        select_fields(
            research, investigator_id, *common_cols, amount.alias("investigator_total")
        ),
    ]
    total_cols = ("general_total", "research_total", "investigator_total")
    return (
        union_aligned(payments_by_role)
        .filter(all_non_empty("physician_id"))
        .groupBy("physician_id")
        .agg(
            *(
                F.coalesce(F.sum(name).cast("double"), F.lit(0.0)).alias(name)
                for name in total_cols
            ),
            F.count_distinct(empty_to_null("payer_id")).alias("n_payers"),
            F.min(PROGRAM_YEAR).alias("first_year"),
            F.max(PROGRAM_YEAR).alias("last_year"),
        )
    )


def best_paid_physicians(general: DataFrame, k: int = 20) -> DataFrame:
    """Return each payer's top `k` physicians by total amount. Ties are broken by ID in ascending string order."""
    keys = ["payer_id", "physician_id"]
    payments = select_fields(general, *keys, "amount").filter(
        all_non_empty(*keys) & F.col("amount").isNotNull()
    )
    ranked = top_k_per_key(
        sum_by(payments, keys, "amount"),
        ["payer_id"],
        [F.desc("total"), "physician_id"],
        k,
    )
    return as_doubles(ranked, "total").select(
        "payer_id", "place", "physician_id", "total"
    )


def trailing_funding(general: DataFrame, days: int = 365) -> DataFrame:
    """Compute rolling payment totals and counts per physician over the `days` days ending on each payment date."""
    epoch_day = F.unix_date(to_local_date(field("paid_on"))).alias("day")
    daily_totals = (
        select_fields(
            general.filter(field("paid_on").isNotNull()),
            "physician_id",
            epoch_day,
            "amount",
        )
        .filter(all_non_empty("physician_id") & F.col("amount").isNotNull())
        .groupBy("physician_id", "day")
        .agg(F.sum("amount").alias("day_total"), F.count("*").alias("day_payments"))
    )
    return daily_totals.select(
        "physician_id",
        F.date_from_unix_date("day").alias("paid_on"),
        F.col("day_total").cast("double"),
        rolling_sum("day_total", ["physician_id"], "day", days)
        .cast("double")
        .alias("trailing_total"),
        rolling_sum("day_payments", ["physician_id"], "day", days).alias(
            "trailing_payments"
        ),
    )


def specialty_rollup(general: DataFrame) -> DataFrame:
    """Roll up funding by year (depth 0), specialty branch (depth 1) and field within the branch (depth 2)."""
    specialty_levels = [
        F.split_part(field("specialty"), F.lit("|"), F.lit(depth)).alias(name)
        for depth, name in enumerate(("branch", "field"), 1)
    ]
    # Grouping sets replicate each input row once per depth, so pre-aggregate by physician first.
    per_physician = (
        general.filter(all_non_empty(field("specialty")))
        .groupBy(
            PROGRAM_YEAR,
            *specialty_levels,
            empty_to_null(field("physician_id")).alias("physician_id"),
        )
        .agg(F.count("*").alias("n_payments"), F.sum(field("amount")).alias("total"))
    )
    keys = [PROGRAM_YEAR, "branch", "field"]
    subtotals = per_physician.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        (2 - F.grouping("branch") - F.grouping("field")).cast("int").alias("depth"),
        F.sum("n_payments").alias("n_payments"),
        F.count_distinct("physician_id").alias("n_physicians"),
        F.sum("total").cast("double").alias("total"),
    )
    return subtotals.select(
        PROGRAM_YEAR, "depth", "branch", "field", "n_payments", "n_physicians", "total"
    )


def physician_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a physician directory with each physician's latest details from the general payments."""
    return overwrite_parquet(
        current_details(read_layouts(spark, data_dir, "general")),
        create_temp_folder(spark, "directory"),
    )


def physician_funding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one funding profile per physician from general and research payments."""
    return funding_profiles(
        read_general(spark, data_dir), read_research(spark, data_dir)
    )


def top_physicians_per_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-paid physicians for each payer."""
    return best_paid_physicians(read_general(spark, data_dir))


def physician_trailing_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each physician's rolling 365-day general funding as of each payment date."""
    return trailing_funding(read_general(spark, data_dir))


def specialty_funding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly general funding with subtotals along the specialty hierarchy."""
    return specialty_rollup(read_general(spark, data_dir))
