"""Exact document deduplication using a three-stage, skew-resistant aggregation.

1. Each task partially aggregates the duplicates in its own partition before the shuffle.
2. The partial results are grouped by digest and salt, so a text in every partition is spread over `salts` groups.
3. The per-salt results, at most `salts` per text, are merged to select the row to keep.

The full text is part of the grouping key at every stage, so a hash collision never merges distinct documents.
Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.functions.text import quoted
from ledgerwind.llm.corpus import select_id_and_text, read_documents, text_or_empty
from ledgerwind.llm.lanes import salted_join, salt_bitmask
from ledgerwind.workspace import materialize

NUM_SALTS = 256


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Label each row with its duplicate group, returning `doc_id`, `keep_id`, `group_size`, `kept` and `digest`.

    Texts of any length are compared verbatim, and null text equals the empty string. The largest id in each
    group is kept. A null id sorts lowest, so it is kept only if the group has no other id. Duplicate rows count
    toward `group_size` and each get the same result. Empty input returns an empty DataFrame.
    """
    hashed_docs = select_id_and_text(docs).withColumn("digest", digest(F.col("text")))
    candidates = hashed_docs.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1),
            "lanes": salt_bitmask("doc_id"),
        }
    )
    aggregations = {
        "keep_id": F.max("keep_id"),
        "group_size": F.sum("group_size"),
        "lanes": F.bit_or("lanes"),
    }
    groups = _aggregate_with_salting(candidates, aggregations, salts)

    # If there are no hash collisions, the digest alone is a sufficient join key.
    groups_by_digest = materialize(groups.drop("text"), "copies")
    if groups_by_digest.groupBy("digest").count().filter("count > 1").isEmpty():
        members = salted_join(hashed_docs, groups_by_digest, ["digest"], ["doc_id"])
    else:
        members = salted_join(hashed_docs, groups, ["digest", "text"], ["doc_id"])
    return members.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id <=> keep_id AS kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return exactly one full row per distinct text: the one `find_exact_duplicates` marks as kept.

    Ties on id and text are broken deterministically by a hash of the other columns.
    """
    metadata_cols = [name for name in docs.columns if name.lower() != "text"]
    metadata = F.struct(*map(quoted, metadata_cols))
    candidates = docs.select(
        text_or_empty().alias("text"),
        digest(text_or_empty()).alias("digest"),
        F.struct(metadata.alias("others"), F.isnotnull("text").alias("has_text")).alias(
            "row"
        ),
        F.struct(
            "doc_id", F.isnotnull("text"), F.xxhash64(metadata.cast("string"))
        ).alias("rank"),
    )
    deduplicated = _aggregate_with_salting(
        candidates, {"row": F.max_by("row", "rank"), "rank": F.max("rank")}, salts
    )
    text = F.when(F.col("row.has_text"), F.col("text"))
    output_cols = (
        (F.col("row.others")[name] if name in metadata_cols else text).alias(name)
        for name in docs.columns
    )
    return deduplicated.select(*output_cols)


def _aggregate_with_salting(
    df: DataFrame, aggregations: Mapping[str, Column], salts: int
) -> DataFrame:
    """Aggregate to one row per `digest` and `text`. Each aggregation must be able to merge its own partial results."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    # All rows in a partition share a salt, so partial aggregation leaves one row per text before the shuffle.
    salted = df.withColumn("salt", F.spark_partition_id() % salts)
    partial_aggregates = salted.groupBy("digest", "salt", "text").agg(*agg_exprs)
    return partial_aggregates.groupBy("digest", "text").agg(*agg_exprs)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )
