"""Top-k selection, globally or per group, without a full single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, order_by: str, k: int, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `order_by` descending, nulls last. Ties are broken by `tie_break`, ascending."""
    return df.orderBy(F.desc_nulls_last(order_by), *tie_break).limit(k)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows per key, sorted by `order_by`, with a 1-based row number in `rank_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark also applies the limit
    before the shuffle, so each task shuffles at most `k` rows for a hot key.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`."""
    return top_k_per_key(df, keys, order_by, 1, "_place").drop("_place")
