"""Edit-distance similarity join that finds edges between similar lines not yet in the same connected component.

The lines of each cluster (`kind`) are split into blocks by length, and each block is joined to every block with a
compatible length range. Within a block pair, `edit_bounds` prunes nearly all line pairs, and the rest are verified
exactly. Blocks are materialized once and re-read for each block pair, so disk usage is linear in the text size, but
runtime is quadratic in the number of lines per cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwind.llm.edit_bounds import BlockPair
from ledgerwind.llm.edit_distance import are_within_edits, is_within_edits
from ledgerwind.llm.tasks import map_batches
from ledgerwind.session import job_defaults
from ledgerwind.workspace import materialize

# Each block stays within one length band to minimize padding.
_BANDS_PER_DOUBLING = 8
# Lines longer than this count as multiple lines toward the block size.
_CHARS_PER_LINE = 384
_PAIRS_PER_BATCH = 8192
_LINES_PER_BATCH = 512
# With fewer pairs or longer lines, comparing one pair at a time is faster than comparing in bulk.
_MIN_BULK_SIZE = 24
_MAX_BULK_LINE_LENGTH = 1536
# Each row holds an entire block, so aggregations, writers and readers must not buffer many rows.
_SINGLE_ROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}
_LOW_MEMORY_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def build_length_blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Group `lines` (`node`, `component`, `length`, `text`) into blocks by length, returning one row per `block`.

    Blocks are ordered: no line is longer than any line in a later block.
    """
    length_counts = (
        lines.groupBy("length")
        .count()
        .withColumn("band", F.floor(F.log2("length") * _BANDS_PER_DOUBLING))
    )
    band_window = Window.partitionBy("band")
    capacity = F.ceil(
        lines_per_block
        / F.greatest(F.max("length").over(band_window) / _CHARS_PER_LINE, F.lit(1))
    )
    lines_in_band = F.sum("count").over(band_window)
    block_layout = length_counts.select(
        "*",
        (F.sum("count").over(band_window.orderBy("length")) - F.col("count")).alias(
            "before"
        ),
        F.ceil(lines_in_band / F.ceil(lines_in_band / capacity)).alias("size"),
    )
    block_key = F.expr(
        "struct(band, (before + pmod(xxhash64(node), count)) DIV size AS number)"
    )
    # Safe to broadcast: a million distinct lengths would require half a trillion characters.
    lines_with_layout = lines.join(F.broadcast(block_layout), "length")
    return (
        lines_with_layout.select(
            block_key.alias("block"), "length", "node", "component", "text"
        )
        .repartition("block")
        .groupBy("block")
        .agg(
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
            F.collect_list(F.struct("length", "node", "component", "text")).alias(
                "lines"
            ),
        )
    )


def find_additional_edges(
    cluster_blocks: Iterable[DataFrame], similarity_percent: int, folder: str
) -> DataFrame:
    """Return enough edges between components `a` and `b` to connect all similar lines within each cluster.

    The edit distance may be at most 100 - `similarity_percent` percent of the longer line's length in characters.
    The blocks and edges are materialized in `folder`.
    """

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for longer, shorter in zip(batch["longer"], batch["shorter"]):
                yield _find_block_edges(
                    longer.values, shorter.values, similarity_percent
                )

    tiles = reduce(
        lambda acc, df: acc.union(df),
        (_build_tiles(blocks, similarity_percent, folder) for blocks in cluster_blocks),
    )
    with job_defaults(tiles.sparkSession, _SINGLE_ROW_BATCH_CONF):
        return materialize(
            map_batches(tiles, find_partition_edges, "a bigint, b bigint"),
            "links",
            folder,
        )


def _build_tiles(blocks: DataFrame, similarity_percent: int, folder: str) -> DataFrame:
    with job_defaults(blocks.sparkSession, _LOW_MEMORY_CONF):
        blocks = materialize(blocks, "blocks", folder)
    join_condition = F.expr("one.block >= other.block") & (
        F.col("other.longest") * 100 >= F.col("one.shortest") * similarity_percent
    )
    tiles = blocks.alias("one").join(
        blocks.alias("other").hint("shuffle_replicate_nl"), join_condition
    )
    return tiles.selectExpr("one.lines AS longer", "other.lines AS shorter")


def _find_block_edges(
    left_block: pa.StructArray, right_block: pa.StructArray, similarity_percent: int
) -> pa.RecordBatch:
    left_lengths, right_lengths = (
        block.field("length").to_numpy() for block in (left_block, right_block)
    )
    left_rows = _select_sorted_rows(
        left_block, left_lengths * similarity_percent <= right_lengths.max() * 100
    )
    right_rows = _select_sorted_rows(
        right_block, left_lengths.min() * similarity_percent <= right_lengths * 100
    )
    lengths, nodes, components = (
        np.append(
            left_block.field(name).take(left_rows),
            right_block.field(name).take(right_rows),
        )
        for name in ("length", "node", "component")
    )
    component_ids, components = np.unique(components, return_inverse=True)
    texts = _decode_texts(left_block, left_rows) + _decode_texts(
        right_block, right_rows
    )
    max_edits = (100 - similarity_percent) * lengths[: len(left_rows)] // 100
    tile = BlockPair(
        texts[: len(left_rows)],
        texts[len(left_rows) :],
        max_edits,
        one_block=nodes[0] == nodes[len(left_rows)],
    )

    def iter_unconnected_pairs() -> Iterator[np.ndarray]:
        for left, right in tile.candidates():
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                left_batch = left[start : start + _PAIRS_PER_BATCH]
                right_batch = right[start : start + _PAIRS_PER_BATCH] + len(left_rows)
                is_unconnected = components[left_batch] != components[right_batch]
                yield np.stack(
                    [left_batch[is_unconnected], right_batch[is_unconnected]]
                )

    def merge_components(pairs: np.ndarray, verified: bool) -> None:
        for left, right in pairs.tolist():
            root, child = sorted(
                (
                    _find_root(parents, components[left]),
                    _find_root(parents, components[right]),
                )
            )
            if root != child and (
                verified
                or is_within_edits(texts[left], texts[right], int(max_edits[left]))
            ):
                parents[child] = root
                edges.append((child, root))
        while (parents[components] != components).any():
            components[:] = parents[components]

    edges, parents = [], np.arange(len(component_ids))
    for pairs in _batch_pairs(iter_unconnected_pairs()):
        pairs = pairs.T[tile.may_be_within(pairs[0], pairs[1] - len(left_rows))]
        while tile.width <= _MAX_BULK_LINE_LENGTH:
            # Verify one pair per component first: a duplicate group's first edges make most other pairs redundant.
            first_indices = np.unique(components[pairs].max(axis=1), return_index=True)[
                1
            ]
            if len(first_indices) < _MIN_BULK_SIZE:
                break
            merge_components(
                _filter_similar_pairs(pairs[first_indices], texts, max_edits),
                verified=True,
            )
            pairs = np.delete(pairs, first_indices, axis=0)
            pairs = pairs[components[pairs[:, 0]] != components[pairs[:, 1]]]
        merge_components(pairs, verified=False)
    return pa.record_batch(
        list(component_ids[np.array(edges, np.int64).reshape(-1, 2).T]),
        names=["a", "b"],
    )


def _select_sorted_rows(block: pa.StructArray, mask: np.ndarray) -> np.ndarray:
    indices = pc.sort_indices(
        block, sort_keys=[("length", "ascending"), ("node", "ascending")]
    ).to_numpy()
    return indices[mask[indices]]


def _decode_texts(block: pa.StructArray, indices: np.ndarray) -> list[str]:
    batches = (
        block.field("text").take(indices[start : start + _LINES_PER_BATCH])
        for start in range(0, len(indices), _LINES_PER_BATCH)
    )
    return [
        line.decode().rstrip(" ")
        for batch in batches
        for line in batch.to_numpy(zero_copy_only=False)
    ]


def _filter_similar_pairs(
    pairs: np.ndarray, texts: list[str], max_edits: np.ndarray
) -> np.ndarray:
    match_masks = []
    for batch in np.array_split(pairs, -(-len(pairs) // _LINES_PER_BATCH)):
        left_texts, right_texts = (
            [texts[row] for row in rows] for rows in batch.T.tolist()
        )
        match_masks.append(
            are_within_edits(left_texts, right_texts, max_edits[batch[:, 0]])
        )
    return pairs[np.concatenate(match_masks)]


def _find_root(parents: np.ndarray, component: int) -> int:
    while parents[component] != component:
        parents[component] = parents[parents[component]]
        component = parents[component]
    return component


def _batch_pairs(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine chunks of pairs into batches large enough to amortize the per-batch overhead."""
    buffer = empty = np.zeros((2, 0), np.int64)
    for chunk in chunks:
        buffer = np.hstack([buffer, chunk])
        if buffer.shape[1] >= _PAIRS_PER_BATCH:
            yield buffer
            buffer = empty
    yield buffer
