"""Salted join that attaches a group's aggregates to its rows without shuffling the whole group to one partition.

Each row gets one of 64 salts (`lane`). Each aggregate row tracks its group's salts in a bitmask (`lanes`) and
is replicated only for those. A single-row group needs one copy, a hot key is joined across 64 tasks, and
adaptive query execution can split those further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64


def salt_bitmask(*salt_cols: str) -> Column:
    """Return a row's salt as a single-bit mask. Aggregate these with `bit_or` to build a group's `lanes` column."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _compute_salt(salt_cols)
    )


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `summary_df`, whose `lanes` column must be aggregated from `salt_bitmask(*salt_cols)`."""
    salt_mask = F.col("lanes")
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.bit_get(salt_mask, salt) == 1,
    )
    single_salt = F.array(F.length(F.bin(salt_mask)) - 1)
    replicated_df = summary_df.withColumn(
        "lane",
        F.explode(
            F.when(F.bit_count(salt_mask) == 1, single_salt).otherwise(used_salts)
        ),
    )
    return (
        df.withColumn("lane", _compute_salt(salt_cols))
        .join(replicated_df.drop("lanes"), [*join_keys, "lane"], how)
        .drop("lane")
    )


def _compute_salt(salt_cols: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALTS)).cast("int")
