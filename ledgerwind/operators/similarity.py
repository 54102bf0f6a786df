"""Exact set similarity self-join using Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.operators.ranking import top_k
from ledgerwind.workspace import materialize

MAX_HUBS = 62
SETS_PER_BLOCK = 256

_PAIR_KEYS = ["smaller", "larger"]


def similar_sets(
    members: DataFrame,
    threshold: Fraction,
    num_hubs: int = MAX_HUBS,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least `threshold`, given (set_id, item) rows.

    Returns `set_a`, `set_b`, `n_shared` and `similarity`, with `set_a` < `set_b`. The result is exact,
    but avoids comparing every pair of sets that share an item:

    - Items are ordered by frequency. A shared item generates a candidate pair only if it and the more
      frequent items in each set could reach the required overlap. This is the positional filter from
      Xiao et al., "Efficient similarity joins for near duplicate detection" (2008).
    - The join key includes a size band, which prunes sets that are too large to pass that filter.
    - Items skipped by the filter are counted only for candidate pairs: hubs (the `num_hubs` most
      frequent items) with a bitmask, and the rest with a lookup join.
    - The sets containing an item are split into blocks to spread the comparisons across tasks.
    """
    if not 0 < threshold <= 1 or not 0 <= num_hubs <= MAX_HUBS:
        raise ValueError(
            f"the threshold must lie in (0, 1] and there can be at most {MAX_HUBS} hubs"
        )
    members = materialize(
        members.select("set_id", "item").dropna().distinct(), "members"
    )
    annotated_members = materialize(
        _annotate_members(members, num_hubs, sets_per_block), "holdings"
    )
    pairs = _generate_candidate_pairs(annotated_members, threshold).groupBy(
        *_PAIR_KEYS, "sizes", "needed", "smaller_hubs", "larger_hubs"
    )
    pairs = pairs.agg(
        F.expr(
            "count_if(hub_bit = 0) + bit_count(smaller_hubs & larger_hubs) AS n_counted"
        )
    )
    return (
        pairs.join(
            _find_skipped_shared_items(pairs, annotated_members), _PAIR_KEYS, "left"
        )
        .selectExpr("*", "n_counted + zeroifnull(n_skipped) AS n_shared")
        .filter("n_shared >= needed")
        .selectExpr(
            "least(smaller, larger) AS set_a",
            "greatest(smaller, larger) AS set_b",
            "n_shared",
            "n_shared / (sizes - n_shared) AS similarity",
        )
    )


def _annotate_members(
    members: DataFrame, num_hubs: int, sets_per_block: int
) -> DataFrame:
    """Add each set's `size` and `hub_mask` and each item's `hub_bit` and `blocks`, dropping unshared items.

    `place` is the number of items in the set that are at least as frequent as this one. It is computed
    from a frequency histogram to avoid sorting each set's items.
    """
    item_counts = materialize(
        members.groupBy("item").agg(F.count("*").alias("holders")), "holders"
    )
    hub_items = [
        row.item
        for row in top_k(item_counts, "holders", num_hubs, tie_break=["item"]).collect()
    ]
    rank = F.array_position(
        F.lit(hub_items).cast(f"array<{dict(members.dtypes)['item']}>"), F.col("item")
    )
    ranked = members.join(item_counts, "item").withColumn(
        "rank", F.when(F.col("item").isin(hub_items), rank)
    )
    with_hub_bits = ranked.withColumn(
        "hub_bit", F.expr("coalesce(shiftleft(1L, int(rank) - 1), 0)")
    )

    histogram = with_hub_bits.groupBy("set_id", "holders").agg(
        F.count("*").alias("n"), F.bit_or("hub_bit").alias("bits")
    )
    set_window = Window.partitionBy("set_id")
    positions = histogram.select(
        "set_id",
        "holders",
        F.sum("n").over(set_window).alias("size"),
        F.bit_or("bits").over(set_window).alias("hub_mask"),
        F.sum("n").over(set_window.orderBy(F.desc("holders"))).alias("place"),
    )
    return (
        with_hub_bits.filter("holders > 1")
        .join(positions, ["set_id", "holders"])
        .selectExpr(
            *("set_id", "item", "size", "hub_mask", "hub_bit"),
            f"ceil(holders / {sets_per_block}) AS blocks",
            "IF(hub_bit = 0, place, bit_count(hub_mask & (2 * hub_bit - 1))) AS place",
        )
    )


def _generate_candidate_pairs(
    annotated_members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per set pair and shared item that passes the positional filter for the `needed` overlap."""
    p, q = threshold.numerator, threshold.denominator

    def band_expr(size_column: str) -> str:
        return f"length(bin({size_column})) DIV 2"

    smaller = (
        annotated_members.selectExpr(
            "*", f"place * {p + q} DIV {p} - size AS largest_partner"
        )
        .filter("largest_partner >= size")
        .selectExpr(
            "*",
            f"explode(sequence({band_expr('size')}, {band_expr('largest_partner')})) AS band",
        )
        .selectExpr("*", "pmod(xxhash64(set_id), blocks) AS block")
    )
    larger = annotated_members.filter(f"place * {q} >= size * {p}")
    larger = larger.selectExpr(
        "*",
        f"{band_expr('size')} AS band",
        "explode(sequence(0L, blocks - 1)) AS block",
    )
    return (
        smaller.alias("s")
        .join(larger.alias("l"), ["item", "band", "block"])
        .filter("s.size < l.size OR s.size = l.size AND s.set_id < l.set_id")
        .withColumn(
            "needed", F.expr(f"((s.size + l.size) * {p} + {p + q - 1}) DIV {p + q}")
        )
        .filter("least(s.place, l.place) >= needed")
        .selectExpr(
            *(
                "s.set_id AS smaller",
                "l.set_id AS larger",
                "s.size + l.size AS sizes",
                "needed",
            ),
            *("s.hub_mask AS smaller_hubs", "l.hub_mask AS larger_hubs", "s.hub_bit"),
        )
    )


def _find_skipped_shared_items(
    pairs: DataFrame, annotated_members: DataFrame
) -> DataFrame:
    """Count each pair's shared non-hub items that the positional filter skipped as too frequent in either set."""
    stack_expr = "stack(2, smaller, larger, smaller_hubs, larger, smaller, larger_hubs) AS (set_id, other, hub_mask)"
    skipped_positions = (
        pairs.selectExpr(*_PAIR_KEYS, "needed", stack_expr)
        .filter("bit_count(hub_mask) + 1 < needed")
        .selectExpr(
            *_PAIR_KEYS,
            "set_id",
            "other",
            "explode(sequence(bit_count(hub_mask) + 1, needed - 1)) AS place",
        )
    )
    skipped_items = skipped_positions.join(
        annotated_members, ["set_id", "place"]
    ).selectExpr(*_PAIR_KEYS, "other AS set_id", "item")
    shared_items = skipped_items.join(annotated_members, ["set_id", "item"], "semi")
    return shared_items.groupBy(*_PAIR_KEYS).agg(
        F.count_distinct("item").alias("n_skipped")
    )
