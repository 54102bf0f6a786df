"""Time series operators. A step is an integer time index, such as days or hours since the epoch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.operators.reshape import union_aligned


def rolling_sum(
    measure: str, keys: Sequence[str], step_col: str, window_size: int
) -> Column:
    """Sum an exact numeric `measure` over the trailing `window_size` steps, including the current one.

    Expects one row per key and step, so the time range bounds each window partition. The result is
    the difference of two cumulative sums, because Spark recomputes a sliding frame for every row.
    """
    window = Window.partitionBy(*keys).orderBy(step_col)
    cumulative_sum = F.sum(measure).over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_sum = F.sum(measure).over(
        window.rangeBetween(Window.unboundedPreceding, -window_size)
    )
    return cumulative_sum - F.coalesce(expired_sum, F.lit(0))


def fill_gaps(
    df: DataFrame, keys: Sequence[str], step_col: str, value_col: str, longest_gap: int
) -> DataFrame:
    """Linearly interpolate gaps of up to `longest_gap` missing steps, flagging the new rows as `filled`.

    `df` must have one row per key and step.
    """
    window = Window.partitionBy(*keys).orderBy(step_col)
    step_delta = F.col("_span")
    value_delta = F.col("_rise")
    offset = F.col("_offset")
    max_offset = F.when(step_delta <= longest_gap + 1, step_delta - 1).otherwise(0)
    return (
        df.withColumns(
            {
                "_span": F.lead(step_col).over(window) - F.col(step_col),
                "_rise": F.lead(value_col).over(window) - F.col(value_col),
            }
        )
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), max_offset)))
        .select(
            *keys,
            (F.col(step_col) + offset).alias(step_col),
            F.when(offset > 0, F.col(value_col) + value_delta * offset / step_delta)
            .otherwise(F.col(value_col))
            .alias(value_col),
            (offset > 0).alias("filled"),
        )
    )


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], buckets: Sequence[Column], row_struct: Column
) -> DataFrame:
    """Return the `keys`, the current `row` struct and the `previous` one, skipping each key's first row.

    Rows are ordered by `row_struct`. `buckets` divide that order into progressively finer ranges, such
    as hours and then seconds. To avoid sorting all of a key's rows at once, rows are paired within the
    finest buckets, and each bucket passes only its first and last row to the next coarser level.
    """
    bucket_cols = [f"slice_{depth}" for depth in range(len(buckets))]
    boundaries = df.select(*keys, *buckets, row_struct, row_struct).toDF(
        *keys, *bucket_cols, "row", "last"
    )
    pairs = []
    for depth in reversed(range(len(buckets) + 1)):
        partition_cols = [*keys, *bucket_cols[:depth]]
        previous = F.lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("row")
        )
        # Repartition explicitly so the window and the next level's aggregation reuse the same shuffle.
        boundaries = boundaries.repartition(*partition_cols)
        pairs.append(boundaries.select(*keys, "row", previous.alias("previous")))
        boundaries = boundaries.groupBy(*partition_cols).agg(
            F.min("row").alias("row"), F.max("last").alias("last")
        )
    return union_aligned(pairs).filter(F.col("previous").isNotNull())
