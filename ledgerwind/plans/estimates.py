"""Approximate aggregations that use fixed-size sketches to avoid shuffling every row."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import MONEY
from ledgerwind.functions.text import all_non_empty
from ledgerwind.operators.aggregates import frequent_values, sketch_by
from ledgerwind.payments import PROGRAM_YEAR, select_fields, product_names
from ledgerwind.sources.datasets import read_general
from ledgerwind.sources.sinks import read_back, write_parquet
from ledgerwind.workspace import create_temp_folder

# The theta sketch keeps the 2**13 smallest hashes: exact up to 8,192 physicians, about 1.1% error above that.
_REACH_SKETCH_BITS = 13
# The KLL sketch is exact up to this many values. Above that, the normalized rank error is about 0.03%.
_QUANTILE_SKETCH_SIZE = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_reach_sketches(payments: DataFrame, path: str) -> DataFrame:
    """Write a mergeable sketch of physician ids per payer and year, and return all stored sketches.

    Only the year partitions in `payments` are overwritten, so a new year can be added without reprocessing
    earlier ones. Theta sketches are insensitive to input order and duplicate ids.
    """
    keys = ["payer_id", PROGRAM_YEAR]
    has_required_fields = (
        all_non_empty("payer_id", "physician_id") & F.col(PROGRAM_YEAR).isNotNull()
    )
    sketches = sketch_by(
        select_fields(payments, *keys, "physician_id").filter(has_required_fields),
        keys,
        build=F.theta_sketch_agg("physician_id", _REACH_SKETCH_BITS),
        merge=F.theta_union_agg("sketch", _REACH_SKETCH_BITS),
    )
    physician_sketches = sketches.select(*keys, F.col("sketch").alias("physicians"))
    write_parquet(
        physician_sketches,
        path,
        partition_by=[PROGRAM_YEAR],
        mode="overwrite_partitions",
    )
    return read_back(physician_sketches, path)


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct physicians per payer and year from sketches. Rows with a null year cover all years."""
    overall_sketches = summaries.groupBy("payer_id").agg(
        F.theta_union_agg("physicians", _REACH_SKETCH_BITS).alias("physicians")
    )
    estimate = F.theta_sketch_estimate("physicians").alias("n_physicians")
    return summaries.unionByName(overall_sketches, allowMissingColumns=True).select(
        "payer_id", PROGRAM_YEAR, estimate
    )


def physician_reach(payments: DataFrame, summaries: str | None = None) -> DataFrame:
    """Estimate the number of distinct physicians each payer paid, per year and overall.

    If a `summaries` directory is given, sketches are written there and the result covers every year it contains.
    """
    return estimate_reach(
        store_reach_sketches(
            payments, summaries or create_temp_folder(payments.sparkSession, "reach")
        )
    )


def amount_quantiles(general: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per nature and year."""
    keys = ["nature", PROGRAM_YEAR]
    sketches = sketch_by(
        select_fields(general, *keys, "amount").filter(F.col("amount").isNotNull()),
        keys,
        build=F.kll_sketch_agg_bigint(
            (F.col("amount") * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
        ),
        merge=F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE),
    )
    quantile_cents = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        for name, q in _QUANTILES.items()
    }
    quantile_dollars = (
        (value * F.lit(Decimal("0.01"))).cast(MONEY).alias(name)
        for name, value in quantile_cents.items()
    )
    return sketches.select(
        *keys, F.col("n_rows").alias("n_payments"), *quantile_dollars
    )


def frequent_products(payments: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: every product with at least `share` of all mentions, and none below `share` / 2."""
    mentions = payments.select(F.explode(product_names(payments)))
    return frequent_values(mentions, share).toDF("product", "n_mentions", "n_all")


def approx_physician_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each payer's distinct physician count in general payments, per year and overall."""
    return physician_reach(read_general(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of general payment amounts, per nature and year."""
    return amount_quantiles(read_general(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in general payments, with a bounded count error."""
    return frequent_products(read_general(spark, data_dir))
