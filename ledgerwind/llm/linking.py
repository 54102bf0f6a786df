"""Connected components of similar items, computed from candidate buckets without enumerating all pairs.

Items are compared inside tasks, in tiles (comparison groups) of bounded weight. A first pass over compact
summaries selects the items that have a candidate match. Only those are joined to their texts, and the
exact comparison emits just enough edges to connect the items it finds similar.

A bucket that exceeds the tile weight is split into blocks, and its hub (minimum node) is replicated to
each. This usually connects a large cluster at linear cost. Any nodes left outside the bucket's main
component are then compared with the entire bucket, block by block, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwind.llm.lanes import salted_join, salt_bitmask
from ledgerwind.llm.tasks import map_batches, rebatch_by_group
from ledgerwind.operators.graph import connected_components
from ledgerwind.workspace import materialize

# Every step is materialized, so its shuffle files can be removed without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Matcher(Protocol):
    """Compares rows within each tile. Rows with the same `component` are already connected."""

    def shortlist(self, batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of rows that may match another row in their tile. `offsets` are the tile boundaries."""

    def links(self, batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        """For each row, return the index of the first row in its tile connected to it by exact `text` comparisons."""


def find_bucket_components(
    postings: DataFrame,
    with_summaries: Callable[[DataFrame], DataFrame],
    with_texts: Callable[[DataFrame], DataFrame],
    matcher: Matcher,
    block_weight: int,
    scratch_dir: str,
) -> DataFrame:
    """Return `node` and `component` for every node with an edge. A component's id is one of its node ids.

    `postings` has the integer columns `bucket`, `node` and `weight`. `with_summaries` adds the columns the matcher
    needs to rows with a `bucket` and a `node`, and `with_texts` adds `text` to a DataFrame of nodes. Intermediate
    tables are written to `scratch_dir`.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        return materialize(df, "linking", scratch_dir)

    members = checkpoint(
        salted_join(
            postings,
            checkpoint(_find_shared_buckets(postings, block_weight)),
            ["bucket"],
            ["node"],
        )
    )
    multi_block_members = members.filter("n_blocks > 1")
    candidates = checkpoint(
        _filter_candidates(with_summaries(_build_initial_tiles(members)), matcher)
    )
    texts = checkpoint(
        with_texts(
            candidates.select("node")
            .union(multi_block_members.select("node"))
            .distinct()
        )
    )
    components = connected_components(_find_edges(candidates, texts, matcher))
    if multi_block_members.isEmpty():
        return components

    labeled = multi_block_members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    candidates = checkpoint(
        _filter_candidates(
            with_summaries(_remaining_tiles(checkpoint(labeled), block_weight)), matcher
        )
    )
    new_edges = checkpoint(_find_edges(candidates, texts, matcher))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components.toDF("a", "b")))
    )


def with_component_min(members: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the per-component minimum of `value` as column `name`. `members` must have `node` and `component`."""
    minimums = members.groupBy("component").agg(
        F.min(value).alias(name), F.bit_or(salt_bitmask("node")).alias("lanes")
    )
    return salted_join(members, minimums, ["component"], ["node"])


def _find_shared_buckets(postings: DataFrame, block_weight: int) -> DataFrame:
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("hub"),
        F.max("node").alias("last"),
        F.ceil(F.sum("weight") / block_weight).alias("n_blocks"),
        F.bit_or(salt_bitmask("node")).alias("lanes"),
    )
    return buckets.filter("hub < last").drop("last")


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), F.col(n_blocks_col))


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each bucket's hub to all of its blocks."""
    blocks = F.when(
        F.expr("node = hub"), F.expr("sequence(0, n_blocks - 1)")
    ).otherwise(F.array(_assign_block("n_blocks")))
    assignments = members.withColumn("block", F.explode(blocks))
    return assignments.selectExpr(
        "xxhash64(bucket, block) AS tile", "bucket", "node", "node AS component"
    )


def _remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles pairing each block of nodes outside the main component with every block in the same bucket."""
    components = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), F.bit_or(salt_bitmask("node")).alias("lanes")
    )
    buckets = components.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("n_stray"),
        F.ceil(F.max("weight") / block_weight).alias("n_main"),
        F.bit_or("lanes").alias("lanes"),
    )
    is_main = F.expr("component = main")
    assignments = salted_join(
        members, buckets.filter("n_stray > 0"), ["bucket"], ["node"]
    ).select(
        "*",
        F.when(is_main, F.col("n_stray") + _assign_block("n_main"))
        .otherwise(_assign_block("n_stray"))
        .alias("own"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.col("n_stray") + F.when(is_main, 0).otherwise(F.col("n_main")) - 1,
            )
        ),
    )
    tile = F.xxhash64("bucket", F.least("own", "col"), F.greatest("own", "col"))
    return assignments.select(tile.alias("tile"), "bucket", "node", "component")


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "node")


def _filter_candidates(df: DataFrame, matcher: Matcher) -> DataFrame:
    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "tile"):
            yield batch.filter(matcher.shortlist(batch, offsets))

    return map_batches(
        _repartition_by_tile(df), filter_partition, df.schema.toNullable()
    )


def _find_edges(candidates: DataFrame, texts: DataFrame, matcher: Matcher) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "tile"):
            root_indices = matcher.links(batch, offsets)
            components = batch["component"].to_numpy()
            edges = pa.record_batch({"a": components, "b": components[root_indices]})
            yield edges.filter(components != components[root_indices])

    return map_batches(
        _repartition_by_tile(candidates.join(texts, "node")),
        find_partition_edges,
        "a bigint, b bigint",
    )
