"""Joins that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerwind.functions.text import quoted
from ledgerwind.operators.aggregates import frequent_values
from ledgerwind.session import get_broadcast_threshold
from ledgerwind.workspace import materialize

HOT_KEY_MIN_SHARE = 0.002
HOT_KEY_MIN_ROWS = 10_000
HOT_KEY_SALT_BUCKETS = 256
# When the hot keys are unknown, every key is salted, so use fewer buckets.
UNIFORM_SALT_BUCKETS = 32

_FIELD_BYTES = 8
_BITS_PER_KEY = 3


def full_outer_chain(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join all DataFrames on `keys`. Null keys never match."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table's rows are within `spark.sql.autoBroadcastJoinThreshold`, which takes a pass over them.

    Spark itself goes by the size of the files, which compression can make a hundred times smaller.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    byte_lengths = [
        F.coalesce(F.octet_length(F.col(quoted(field.name)).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = sum(byte_lengths, F.lit(_FIELD_BYTES * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: bool | Column = False,
) -> DataFrame:
    """Join `df` to a `summary` that has one row per key, using null-safe equality.

    `how` is "inner", "left" or "semi". The summary is materialized and measured first. If it
    `fits_broadcast`, `df` is not shuffled. Otherwise both sides are shuffled and adaptive query
    execution (AQE) splits skewed partitions, which it cannot do while one side is still an aggregation.

    AQE detects skew from compressed sizes, so it misses hot keys whose rows are duplicates. If `df`
    may contain duplicates, set `salt=True` to detect and salt hot keys with an extra scan. This requires
    matching key types on both sides. Streams do not allow that scan, so pass a column for
    `salted_join` to hash instead.
    """
    materialized = materialize(summary, "summary")
    if fits_broadcast(materialized):
        return _join_null_safe(df, F.broadcast(materialized), keys, how)
    if isinstance(salt, Column):
        return salted_join(df, materialized, keys, salt, how)
    if not salt:
        return _join_null_safe(df, materialized.hint("merge"), keys, how)

    is_hot = _is_hot_key(df, keys)
    # Salt by partition id, since nothing else distinguishes duplicate rows.
    salted = df.withColumn(
        "_salt",
        F.when(is_hot, F.spark_partition_id() % HOT_KEY_SALT_BUCKETS).otherwise(0),
    )
    replicated = materialized.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot, HOT_KEY_SALT_BUCKETS - 1).otherwise(0))
        ),
    )
    return _join_null_safe(
        salted, replicated.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
    n_buckets: int = UNIFORM_SALT_BUCKETS,
) -> DataFrame:
    """Join after salting `left` into `n_buckets` by a hash of `salt_by` and replicating `right` to every bucket."""
    salted = left.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(n_buckets)))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return _join_null_safe(
        salted, replicated.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate for keys that approximately reach both `HOT_KEY_MIN_SHARE` and `HOT_KEY_MIN_ROWS` in `df`."""
    key_hash = F.xxhash64(*keys)
    hot_keys = frequent_values(df.select(key_hash), HOT_KEY_MIN_SHARE).filter(
        F.col("n") >= HOT_KEY_MIN_ROWS
    )
    return key_hash.isin([row.value for row in hot_keys.collect()])


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose keys may be in `lookup` and rows whose keys are not.

    The lookup keys populate a blocked Bloom filter, broadcast as a table of 64-bit words. Its size is capped
    by `spark.sql.autoBroadcastJoinThreshold`, so more keys only mean more false positives in the first result.
    Rows with equal keys stay together. The key types must match in both DataFrames.
    """
    n_words = get_broadcast_threshold(df.sparkSession) // (2 * _FIELD_BYTES)
    if n_words < 1:
        return df, df.filter(F.lit(False))
    word_index, mask = _bloom_word_and_mask(keys, n_words)
    bloom_filter = F.broadcast(
        materialize(
            lookup.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            ),
            "wanted",
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )


def _bloom_word_and_mask(keys: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for `keys`. Each low 6-bit group of the hash selects one bit."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words, mask


def prefilter(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose keys may be in `lookup`, so an expensive step can skip rows that a later join would drop."""
    return split_by_keys(df, lookup, keys)[0]


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be duplicated and rows whose keys are definitely unique.

    Only the key columns are shuffled. When duplicates are rare, a job can then deduplicate a wide
    table while shuffling very few of its rows.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return split_by_keys(df, key_counts.filter("_rows > 1"), keys)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same keys and a `time_col` at or before its own.

    `output_col` holds the match as a struct of `time_col` and `value_col`, or null if there is none.
    Ties on time are broken by the greatest value. Both sides are aggregated to one row per key and time
    before sorting, so a key's window size depends on its distinct times rather than its row count.
    """
    timeline = (
        right.select(*keys, time_col, value_col)
        .unionByName(
            left.select(*keys, time_col, F.lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .filter(F.col(time_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(F.max(value_col).alias(value_col), F.max("_asked").alias("_asked"))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.last(
        F.when(F.col(value_col).isNotNull(), F.struct(time_col, value_col)),
        ignorenulls=True,
    ).over(window)
    matches = (
        timeline.withColumn(output_col, latest)
        .filter("_asked")
        .select(*keys, time_col, output_col)
    )
    return left.join(matches, [*keys, time_col], "left")
