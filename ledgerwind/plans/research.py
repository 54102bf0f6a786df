"""Reports on studies and their principal investigators. Input rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.dates import to_local_date
from ledgerwind.functions.text import empty_to_null, all_non_empty
from ledgerwind.layouts import SLOTS
from ledgerwind.operators.aggregates import sum_of_shares
from ledgerwind.operators.graph import connected_components, page_rank
from ledgerwind.operators.joins import join_summary, prefilter
from ledgerwind.operators.reshape import as_doubles
from ledgerwind.payments import PROGRAM_YEAR, field, investigator_ids, select_fields
from ledgerwind.sources.datasets import read_general, read_research
from ledgerwind.workspace import materialize


def funding_by_investigator(research: DataFrame) -> DataFrame:
    """Aggregate funding by investigator and year. `allocated` splits each payment evenly among its investigators."""
    return (
        select_fields(
            research, PROGRAM_YEAR, "study", "amount", investigator_ids().alias("team")
        )
        .filter(F.col("amount").isNotNull())
        .select(
            "*",
            F.size("team").alias("team_size"),
            F.explode_outer("team").alias("investigator_id"),
        )
        .filter(F.col("investigator_id").isNotNull())
        .groupBy("investigator_id", PROGRAM_YEAR)
        .agg(
            F.count("*").alias("n_payments"),
            F.count_distinct(empty_to_null("study")).alias("n_studies"),
            F.sum("amount").cast("double").alias("total"),
            sum_of_shares("amount", "team_size", len(SLOTS)).alias("allocated"),
        )
    )


def study_summaries(research: DataFrame) -> DataFrame:
    """Compute payment totals, date range, and hospital and investigator counts per sponsor and study."""
    keys = ["payer_id", "study"]
    sponsored = research.filter(all_non_empty(*map(field, keys)))
    payment_stats = (
        select_fields(sponsored, *keys, "amount", "paid_on", "hospital_id")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_payments"),
            F.sum("amount").cast("double").alias("total"),
            to_local_date(F.min("paid_on")).alias("first_paid_on"),
            to_local_date(F.max("paid_on")).alias("last_paid_on"),
            F.count_distinct(empty_to_null("hospital_id")).alias("n_hospitals"),
        )
    )
    investigator_counts = (
        select_fields(
            sponsored,
            *keys,
            F.explode_outer(investigator_ids()).alias("investigator_id"),
        )
        .groupBy(*keys)
        .agg(F.count_distinct("investigator_id").alias("n_investigators"))
    )
    return payment_stats.join(investigator_counts, keys)


def sponsor_payments(
    general: DataFrame, research: DataFrame, days_before: int = 365
) -> DataFrame:
    """Sum sponsors' general payments to their investigators during the research or up to `days_before` days earlier.

    General payments are pre-aggregated by day, which limits each join key to one row per date.
    """
    is_valid = (
        all_non_empty("payer_id")
        & field("paid_on").isNotNull()
        & field("amount").isNotNull()
    )
    day = to_local_date(field("paid_on")).alias("day")
    join_keys = ["payer_id", "investigator_id"]
    engagements = (
        select_fields(
            research.filter(is_valid),
            "payer_id",
            F.explode(investigator_ids()).alias("investigator_id"),
            day,
            "amount",
        )
        .groupBy(*join_keys)
        .agg(
            F.min("day").alias("research_from"),
            F.max("day").alias("research_to"),
            F.sum("amount").alias("research_total"),
        )
    )
    engagements = materialize(engagements, "engagements")
    physician_payments = general.filter(is_valid & all_non_empty(field("physician_id")))
    payments = select_fields(
        physician_payments,
        "payer_id",
        field("physician_id").alias("investigator_id"),
        day,
        "amount",
    )
    matched = (
        prefilter(payments, engagements, join_keys)
        .groupBy(*join_keys, "day")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
        .join(engagements, join_keys)
        .filter(
            F.col("day").between(
                F.date_sub("research_from", days_before), F.col("research_to")
            )
        )
        .groupBy(*engagements.columns)
        .agg(F.sum("n").alias("n_general"), F.sum("amount").alias("general_total"))
    )
    return as_doubles(matched, "research_total", "general_total")


def networks(research: DataFrame) -> DataFrame:
    """Assign each investigator to a network: their connected component in the shared-payment graph."""
    # Edges from each team's first member yield the same components as edges between all pairs.
    edges = _teams(research).select(
        F.get("team", 0).alias("a"), F.explode("team").alias("b")
    )
    members = connected_components(edges).withColumnRenamed("node", "investigator_id")
    component_stats = members.groupBy("component").agg(
        F.min("investigator_id").alias("network_id"), F.count("*").alias("network_size")
    )
    return join_summary(members, component_stats, ["component"]).drop("component")


def influence(research: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute investigator PageRank, with an edge between any two investigators who share a payment."""
    # A payment has five investigator slots, so it produces at most ten edges.
    edges = (
        _teams(research)
        .select("team", F.posexplode("team").alias("position", "a"))
        .select(
            "a",
            F.explode(F.slice("team", F.col("position") + 2, len(SLOTS))).alias("b"),
        )
    )
    return page_rank(edges, iterations).toDF("investigator_id", "n_neighbours", "score")


def _teams(research: DataFrame) -> DataFrame:
    return research.select(investigator_ids().alias("team"))


def investigator_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate research funding by principal investigator and program year."""
    return funding_by_investigator(read_research(spark, data_dir))


def study_funding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the funding, payment date range, hospitals and investigators of each sponsored study."""
    return study_summaries(read_research(spark, data_dir))


def sponsor_payments_to_investigators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find investigators who received general payments from their sponsor during the research or the year before."""
    return sponsor_payments(
        read_general(spark, data_dir), read_research(spark, data_dir)
    )


def investigator_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group principal investigators into collaboration networks, each identified by its minimum investigator ID."""
    return networks(read_research(spark, data_dir))


def investigator_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investigator's PageRank centrality in the co-investigator graph."""
    return influence(read_research(spark, data_dir))
