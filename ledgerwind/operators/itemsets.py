"""Frequent itemset mining for small baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwind.operators.joins import join_summary
from ledgerwind.workspace import materialize

MAX_BASKET_SIZE = 16


def frequent_itemsets(baskets: DataFrame, items_col: str, min_count: int) -> DataFrame:
    """Return each sorted `itemset` of two or more items found in at least `min_count` baskets, with `n_baskets`.

    `items_col` must hold arrays of distinct values. Identical baskets are aggregated and infrequent
    items are pruned before enumerating subsets, since no frequent itemset can contain such an item.
    The job fails if a basket has more than `MAX_BASKET_SIZE` items after pruning.
    """
    sorted_baskets = baskets.select(F.sort_array(items_col).alias("basket")).filter(
        F.size("basket") >= 2
    )
    basket_counts = materialize(
        sorted_baskets.groupBy("basket").agg(F.count("*").alias("n")), "baskets"
    )
    basket_items = basket_counts.withColumn("item", F.explode("basket"))
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
        .select("item")
    )
    pruned = (
        join_summary(basket_items, frequent_items, ["item"], "semi")
        .groupBy("basket", "n")
        .agg(F.sort_array(F.collect_list("item")).alias("kept"))
        .filter(F.size("kept") >= 2)
    )
    max_mask = f"IF(size(kept) <= {MAX_BASKET_SIZE}, shiftleft(1, size(kept)) - 1, raise_error('a basket is too long'))"
    return (
        pruned.selectExpr("kept", "n", f"explode(sequence(1, {max_mask})) AS mask")
        .filter(F.bit_count("mask") >= 2)
        .select(
            "n",
            F.filter(
                "kept", lambda _, position: F.bit_get("mask", position) == 1
            ).alias("itemset"),
        )
        .groupBy("itemset")
        .agg(F.sum("n").alias("n_baskets"))
        .filter(F.col("n_baskets") >= min_count)
    )
