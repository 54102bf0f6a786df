"""Grouped sums and means. Null keys form a group and null measures are skipped.

Each task partially aggregates its rows before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.functions.numbers import percentage

TASKS_PER_MERGE = 512


def sum_by(
    df: DataFrame, keys: Sequence[Column | str], measure: str, alias: str = "total"
) -> DataFrame:
    """Sum `measure` per key. A key can be an expression, such as the month of a date."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(alias))


def mean_by(
    df: DataFrame, keys: Sequence[Column | str], measure: str, alias: str = "mean"
) -> DataFrame:
    """Compute the unweighted mean of `measure` per key."""
    return df.groupBy(*keys).agg(F.avg(measure).alias(alias))


def share_of_total(
    df: DataFrame, keys: Sequence[str], period: Column | str, measure: str
) -> DataFrame:
    """Compute `period_total`, the key's `total` over all periods, and `share_pct` per key and period.

    The input is scanned once, and the window runs over one aggregated row per period rather than the raw rows.
    """
    period_totals = sum_by(df, [*keys, period], measure, "period_total")
    with_total = period_totals.withColumn(
        "total", F.sum("period_total").over(Window.partitionBy(*keys))
    )
    return with_total.withColumn(
        "share_pct", percentage(F.col("period_total"), F.col("total"))
    )


def pivot_with_total(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[object, str],
    measure: str,
    total: str,
) -> DataFrame:
    """Sum `measure` per key, both overall as `total` and for each `pivot_col` value in `columns`.

    `columns` maps pivot values to output column names. A value with no rows yields null, not zero.
    """
    pivot_sums = [
        F.sum(F.when(F.col(pivot_col) == value, F.col(measure))).alias(name)
        for value, name in columns.items()
    ]
    return df.groupBy(*keys).agg(F.sum(measure).alias(total), *pivot_sums)


def sum_of_shares(measure: str, divisor_col: str, max_divisor: int) -> Column:
    """Sum `measure / divisor_col` as a double, for integer divisors from 1 to `max_divisor`.

    The fractions are summed over a common denominator, so the result does not depend on row order.
    """
    denominator = math.lcm(*range(1, max_divisor + 1))
    return (
        F.sum(F.col(measure) * (denominator / F.col(divisor_col)).cast("int")).cast(
            "double"
        )
        / denominator
    )


def sketch_by(
    df: DataFrame, keys: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    """Compute `n_rows` and a `sketch` per key. The `build` aggregate creates sketches and `merge` combines them.

    Every task emits a sketch for a hot key, which at scale would overwhelm that key's reducer.
    Aggregation therefore runs in two stages, merging sketches from adjacent partitions first.
    """
    with_merge_group = df.withColumn(
        "_lane", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    )
    partial_sketches = with_merge_group.groupBy(*keys, "_lane").agg(
        F.count("*").alias("n_rows"), build.alias("sketch")
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), merge.alias("sketch")
    )


def frequent_values(values: DataFrame, share: float) -> DataFrame:
    """Find the heavy hitters in a single-column DataFrame.

    The result includes every `value` with at least `share` of the `n_all` rows, and none with under half that.

    Each task emits one fixed-size frequent-items sketch instead of a count per value. The error in
    `n` is at most 3.5 / `max_tracked` of all rows, which is under a quarter of `share`, so a threshold
    of three quarters of `share` satisfies both guarantees.
    """
    max_reported = math.ceil(2 / share)
    max_tracked = math.ceil(16 / share)
    # Group by a constant so empty input yields no rows. A global aggregate fails with no sketch to combine.
    sketch = sketch_by(
        values.toDF("value").withColumn("everything", F.lit(True)),
        ["everything"],
        build=F.expr(f"approx_top_k_accumulate(value, {max_tracked})"),
        merge=F.expr(f"approx_top_k_combine(sketch, {max_tracked})"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {max_reported})) AS (value, n)"
    return sketch.selectExpr(top_k_expr, "n_rows AS n_all").filter(
        F.col("n") >= 0.75 * share * F.col("n_all")
    )
