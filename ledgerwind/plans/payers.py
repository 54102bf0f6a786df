"""Payer reports: year-over-year growth, funding concentration, corporate families and physician overlap."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import percentage
from ledgerwind.functions.text import empty_to_null, all_non_empty
from ledgerwind.operators.aggregates import sum_by
from ledgerwind.operators.graph import connected_components
from ledgerwind.operators.joins import join_summary
from ledgerwind.operators.reshape import as_doubles
from ledgerwind.operators.similarity import similar_sets
from ledgerwind.payments import PROGRAM_YEAR, field, select_fields
from ledgerwind.sources.datasets import read_general
from ledgerwind.workspace import materialize


def year_over_year(general: DataFrame) -> DataFrame:
    """Compute year-over-year funding growth and counts of paid and retained physicians per payer and year."""
    year = F.col(PROGRAM_YEAR)
    payments = select_fields(
        general,
        "payer_id",
        empty_to_null(field("physician_id")).alias("physician_id"),
        year,
        "amount",
    )
    physician_totals = sum_by(
        payments.filter(all_non_empty("payer_id") & year.isNotNull()),
        ["payer_id", "physician_id", year],
        "amount",
    )

    physician_window = Window.partitionBy("payer_id", "physician_id").orderBy(year)
    is_retained = F.col("physician_id").isNotNull() & (
        F.lag(year).over(physician_window) + 1 == year
    )
    yearly_totals = (
        physician_totals.withColumn("retained", is_retained)
        .groupBy("payer_id", year)
        .agg(
            F.sum("total").alias("total"),
            F.count("physician_id").alias("n_physicians"),
            F.count_if("retained").alias("n_retained"),
        )
    )

    payer_window = Window.partitionBy("payer_id").orderBy(year)
    prior_total = F.when(
        F.lag(year).over(payer_window) + 1 == year, F.lag("total").over(payer_window)
    )
    growth_pct = percentage(
        F.col("total") - F.col("prior_total"), F.abs("prior_total")
    ).alias("growth_pct")
    report = yearly_totals.withColumn("prior_total", prior_total).select(
        "payer_id",
        year,
        "total",
        "prior_total",
        growth_pct,
        "n_physicians",
        "n_retained",
    )
    return as_doubles(report, "total", "prior_total")


def concentration(general: DataFrame) -> DataFrame:
    """Compute the payer Herfindahl-Hirschman index and top payer per specialty and year, using positive amounts."""
    keys = ["specialty", PROGRAM_YEAR]
    payments = select_fields(general, *keys, "payer_id", "amount").filter(
        all_non_empty("specialty", "payer_id") & (F.col("amount") > 0)
    )
    paid, total = F.col("paid"), F.col("total")
    return (
        sum_by(payments, [*keys, "payer_id"], "amount", "paid")
        .groupBy(*keys)
        .agg(
            F.sum(paid).cast("double").alias("total"),
            F.count("*").alias("n_payers"),
            F.sum(F.pow(paid, 2)).alias("squares"),
            F.min_by(F.struct("payer_id", paid), F.struct(-paid, "payer_id")).alias(
                "top"
            ),
        )
        .select(
            *keys,
            total,
            "n_payers",
            (F.col("squares") / F.pow(total, 2)).alias("concentration"),
            F.col("top.payer_id").alias("top_payer_id"),
            (F.col("top.paid") / total).alias("top_share"),
        )
    )


def families(general: DataFrame) -> DataFrame:
    """Group payer ids into corporate families: connected components over shared payer or submitter names.

    Names are normalized by lowercasing and removing spaces, commas and periods. `family_id` is the
    minimum payer id in the family. The graph is bipartite (ids to names), so a name shared by many ids
    adds only one edge per id.
    """
    name_keys = ["payer_id", "payer", "submitter_name"]
    payments = select_fields(general, *name_keys, "amount").filter(
        all_non_empty("payer_id")
    )
    name_totals = materialize(sum_by(payments, name_keys, "amount"), "payer-names")

    id_node = F.concat(F.lit("id:"), "payer_id")
    normalized_names = F.array(
        *(
            F.translate(F.lower(column), " ,.", "")
            for column in ("payer", "submitter_name")
        )
    )
    payer_names = name_totals.select(
        "payer_id", F.explode(normalized_names).alias("name")
    ).filter(all_non_empty("name"))
    components = connected_components(
        payer_names.select(
            id_node.alias("a"), F.concat(F.lit("name:"), "name").alias("b")
        )
    )

    payers = (
        sum_by(name_totals, ["payer_id"], "total")
        .withColumn("node", id_node)
        .join(components, "node", "left")
        .select("payer_id", "total", F.coalesce("component", "node").alias("component"))
    )
    family_summary = payers.groupBy("component").agg(
        F.min("payer_id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.sum("total").cast("double").alias("family_total"),
    )
    return join_summary(payers, family_summary, ["component"]).drop(
        "component", "total"
    )


def shared_physicians(general: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Find all payer pairs whose physician sets have a Jaccard similarity of at least `threshold`."""
    payer_physicians = select_fields(general, "payer_id", "physician_id").filter(
        all_non_empty("payer_id", "physician_id")
    )
    pairs = similar_sets(
        payer_physicians.toDF("set_id", "item"), Fraction(str(threshold))
    )
    return pairs.withColumnsRenamed({"set_a": "payer_a", "set_b": "payer_b"})


def payer_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer's year-over-year general funding growth and physician retention."""
    return year_over_year(read_general(spark, data_dir))


def payer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payer concentration of general funding per specialty and year."""
    return concentration(read_general(spark, data_dir))


def payer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payer ids into corporate families and sum each family's general funding."""
    return families(read_general(spark, data_dir))


def payer_physician_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payer pairs whose physician sets have a Jaccard similarity of at least 0.02."""
    return shared_physicians(read_general(spark, data_dir))
