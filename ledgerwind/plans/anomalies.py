"""Payment anomaly detection (duplicates, reversals and outliers) and audit sampling."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import to_local_date
from ledgerwind.functions.text import all_non_empty
from ledgerwind.operators.joins import asof_join, join_summary
from ledgerwind.operators.quantiles import exact_quantiles
from ledgerwind.operators.ranking import top_k_per_key
from ledgerwind.operators.reshape import union_labelled
from ledgerwind.payments import (
    PROGRAM_YEAR,
    PUBLICATION,
    latest_versions,
    select_fields,
)
from ledgerwind.sources.datasets import read_general, read_layouts, read_table
from ledgerwind.workspace import materialize

_PARTY_KEYS = ["payer_id", "physician_id", "hospital_id"]


def _filter_known_parties(payments: DataFrame) -> DataFrame:
    """Keep payments with a payer, a recipient and a date, filling a null physician or hospital id with ''."""
    has_required_fields = (
        all_non_empty("payer_id")
        & (all_non_empty("physician_id") | all_non_empty("hospital_id"))
        & F.col("paid_on").isNotNull()
    )
    return payments.filter(has_required_fields).fillna(
        "", ["physician_id", "hospital_id"]
    )


def double_reports(general: DataFrame) -> DataFrame:
    """Find likely duplicates: groups of distinct records with the same payer, recipient, date, amount and nature."""
    keys = [*_PARTY_KEYS, "paid_on", "amount", "nature"]
    return (
        _filter_known_parties(select_fields(general, *keys, "record_id"))
        .filter(F.col("amount").isNotNull())
        .fillna("", ["nature"])
        .groupBy(*keys)
        .agg(
            F.count_distinct("record_id").alias("n_records"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter(F.col("n_records") >= 2)
    )


def reversals_with_originals(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Match each reversal (negative payment) to the latest original payment of the opposite amount.

    Only the latest version of each record is used. The original must have the same payer and recipient
    and be dated on or before the reversal. It can come from either layout.
    """
    required_columns = ["record_id", PUBLICATION, *_PARTY_KEYS, "paid_on", "amount"]
    all_payments = union_labelled(
        {
            name: select_fields(payments, *required_columns)
            for name, payments in layouts.items()
        },
        "layout",
    )
    all_payments = all_payments.withColumn("size", F.abs("amount"))
    join_keys = [*_PARTY_KEYS, "size"]
    record_keys = ["layout", "record_id"]
    amount = F.col("amount")

    # Reversals are rare, so resolve the latest version only for records that are match candidates.
    valid_payments = _filter_known_parties(all_payments)
    candidates = join_summary(
        valid_payments,
        valid_payments.filter(amount < 0).select(join_keys).distinct(),
        join_keys,
        "semi",
        salt=True,
    )
    versions = join_summary(
        all_payments,
        candidates.select(record_keys).distinct(),
        record_keys,
        "semi",
        salt=True,
    )
    latest = materialize(
        _filter_known_parties(latest_versions(versions, record_keys)), "current"
    )

    reversals = latest.filter(amount < 0)
    originals = latest.filter(amount > 0)
    return asof_join(
        reversals, originals, join_keys, "paid_on", "record_id", "original"
    ).select(
        "layout",
        "record_id",
        "amount",
        F.col("original.record_id").alias("original_record_id"),
        F.datediff(to_local_date("paid_on"), to_local_date("original.paid_on")).alias(
            "days_between"
        ),
    )


def outliers(general: DataFrame, spreads: int = 3) -> DataFrame:
    """Return payments above Q3 + `spreads` * IQR of the positive amounts for their nature and year."""
    keys = ["nature", PROGRAM_YEAR]
    amount = F.col("amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    positive_payments = select_fields(general, "record_id", *keys, "amount").filter(
        amount > 0
    )
    quartiles = exact_quantiles(
        positive_payments, keys, "amount", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    return join_summary(positive_payments, quartiles, keys, salt=True).filter(
        amount > q3 + spreads * (q3 - q1)
    )


def sample_per_payer(payments: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `k` distinct records per payer. `weight` is the inverse sampling probability.

    Records are ranked by a seeded hash, so the sample is independent of input order and partitioning,
    and is deterministic across task retries.
    """
    records = (
        payments.filter(all_non_empty("payer_id"))
        .select("payer_id", "record_id")
        .distinct()
    )
    hash_order = [F.xxhash64(F.lit(seed), "payer_id", "record_id"), "record_id"]
    sampled = top_k_per_key(records, ["payer_id"], hash_order, k, "draw_no")
    record_counts = records.groupBy("payer_id").agg(F.count("*").alias("n_records"))
    weight = (F.col("n_records") / F.least("n_records", F.lit(k))).alias("weight")
    return sampled.join(record_counts, "payer_id").select(
        "payer_id", "draw_no", "record_id", "n_records", weight
    )


def double_reported_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find general payments that appear to be duplicated under different record ids."""
    return double_reports(read_general(spark, data_dir))


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative general payment to the payment it reverses, if any."""
    return reversals_with_originals(read_layouts(spark, data_dir, "general"))


def payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find general payments that are high outliers for their nature and year."""
    return outliers(read_general(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 records per payer from the v2 general layout."""
    return sample_per_payer(read_table(spark, data_dir, "general_v2"))
