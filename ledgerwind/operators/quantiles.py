"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.operators.joins import join_summary

# Bins are logarithmic, each about 0.1% wide, so long-tailed distributions need only a few thousand.
_BINS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles per key, with one column for each named quantile.

    Quantile q is the value at rank ceil(q * n) among n values in ascending order. To avoid sorting
    whole groups, the first pass builds a histogram to locate the bin containing each target rank,
    and the second pass sorts only the distinct values in those bins.
    """
    double_value = F.col(value_col).cast("double")
    binned = df.filter(F.col(value_col).isNotNull()).select(
        *keys,
        value_col,
        F.floor(
            F.signum(double_value) * F.log1p(F.abs(double_value)) * _BINS_PER_LOG_UNIT
        ).alias("_bin"),
    )
    target_ranks = {
        name: F.expr(
            f"greatest((_n * {q.numerator} + {q.denominator - 1}) div {q.denominator}, 1)"
        )
        for name, q in quantiles.items()
    }
    count = F.col("_count")
    rank_offset = F.col("_before")

    window = Window.partitionBy(*keys)
    histogram = binned.groupBy(*keys, "_bin").agg(F.count("*").alias("_count"))
    target_bins = (
        histogram.withColumns(
            {
                "_n": F.sum(count).over(window),
                "_before": F.sum(count).over(window.orderBy("_bin")) - count,
            }
        )
        .filter(
            reduce(
                or_,
                (
                    rank.between(rank_offset + 1, rank_offset + count)
                    for rank in target_ranks.values()
                ),
            )
        )
        .drop("_count")
    )

    candidates = join_summary(binned, target_bins, [*keys, "_bin"], salt=True)
    value_counts = candidates.groupBy(*keys, "_n", "_before", value_col).agg(
        F.count("*").alias("_count")
    )
    cumulative_count = rank_offset + F.sum(count).over(
        Window.partitionBy(*keys, "_before").orderBy(value_col)
    )
    return (
        value_counts.withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )
