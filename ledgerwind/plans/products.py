"""Reports on the drugs and devices associated with payments, across both layout versions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.layouts import SLOTS
from ledgerwind.operators.aggregates import sum_of_shares
from ledgerwind.operators.itemsets import frequent_itemsets
from ledgerwind.operators.reshape import union_labelled
from ledgerwind.payments import PROGRAM_YEAR, select_fields, product_names
from ledgerwind.sources.datasets import read_general, read_layouts
from ledgerwind.sources.sinks import overwrite_parquet
from ledgerwind.workspace import create_temp_folder

# SQL expressions for each slot's product name, kind, therapeutic area and NDC, per layout and in slot order.
_SLOT_FIELDS = {
    "v1": [
        *(
            (
                f"name_of_drug_or_biological{n}",
                "'Drug or Biological'",
                "''",
                f"ndc_of_drug_or_biological{n}",
            )
            for n in SLOTS
        ),
        *(
            (
                f"name_of_device_or_medical_supply{n}",
                "'Device or Medical Supply'",
                "''",
                "''",
            )
            for n in SLOTS
        ),
    ],
    "v2": [
        (
            f"product_name_{n}",
            f"product_kind_{n}",
            f"product_category_or_therapeutic_area_{n}",
            f"associated_drug_or_biological_ndc_{n}",
        )
        for n in SLOTS
    ],
}
_SLOT_COLUMNS = ("product_name", "product_kind", "product_area", "ndc")
_MAX_PRODUCTS = sum(map(len, _SLOT_FIELDS.values()))


def product_slots(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot to one row per payment and non-empty product slot. The v1 device slots are numbered 6 to 10."""

    def unpivot(payments: DataFrame, layout: str) -> DataFrame:
        slot_structs = []
        for slot, exprs in enumerate(_SLOT_FIELDS[layout], 1):
            fields_sql = ", ".join(
                f"nullif({expr}, '') AS {name}"
                for expr, name in zip(exprs, _SLOT_COLUMNS)
            )
            slot_structs.append(f"struct({slot} AS slot, {fields_sql})")
        return payments.selectExpr(
            "record_id", PROGRAM_YEAR, f"inline(array({', '.join(slot_structs)}))"
        )

    unpivoted = union_labelled(
        {layout: unpivot(payments, layout) for layout, payments in layouts.items()},
        "layout",
    )
    return unpivoted.filter(F.col("product_name").isNotNull())


def funding_by_product(payments: DataFrame) -> DataFrame:
    """Aggregate funding by product and year. `allocated` splits each payment evenly among its products."""
    return (
        select_fields(
            payments, PROGRAM_YEAR, "amount", product_names(payments).alias("products")
        )
        .filter(F.col("amount").isNotNull())
        .select(
            "*",
            F.size("products").alias("n_products"),
            F.explode_outer("products").alias("product"),
        )
        .filter(F.col("product").isNotNull())
        .groupBy("product", PROGRAM_YEAR)
        .agg(
            F.count("*").alias("n_payments"),
            F.sum("amount").cast("double").alias("total"),
            sum_of_shares("amount", "n_products", _MAX_PRODUCTS).alias("allocated"),
        )
    )


def bundles(
    payments: DataFrame, min_payments: int = 3, min_support: float = 0.0001
) -> DataFrame:
    """Find frequent product itemsets that meet both `min_payments` and `min_support` (a fraction of all rows)."""
    n_rows = payments.count()
    min_count = max(min_payments, math.ceil(n_rows * Fraction(str(min_support))))
    itemsets = frequent_itemsets(
        payments.select(product_names(payments).alias("products")),
        "products",
        min_count,
    )
    return itemsets.select(
        F.array_join("itemset", " | ").alias("products"),
        F.size("itemset").alias("n_products"),
        F.col("n_baskets").alias("n_payments"),
        (F.col("n_baskets") / n_rows).alias("support"),
    )


def normalize_product_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the numbered product columns of both general layouts as one long-format table, partitioned by year."""
    slots = product_slots(read_layouts(spark, data_dir, "general"))
    return overwrite_parquet(
        slots, create_temp_folder(spark, "product-slots"), partition_by=[PROGRAM_YEAR]
    )


def product_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate general funding by product and program year."""
    return funding_by_product(read_general(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that frequently co-occur in general payments."""
    return bundles(read_general(spark, data_dir))
