"""Remove exact and near-duplicate lines across a corpus.

1. Each line is normalised and fingerprinted once. Identical normalised lines collapse into one node.
2. Nodes are bucketed by each block of their SimHash. For pairs with close fingerprints, the texts are fetched and
   an edge is added if the edit distance is small. See `simhash`, and `linking` for handling buckets of any size.
3. Similar lines can have distant fingerprints, so `edit_join` then finds all remaining edges.
   It skips lines that the fingerprints have already connected, and lines that have no cluster
   in common (see `line_kinds`).
4. The first occurrence in each connected component is kept.

Identical lines are aggregated by digest, so even a line in a third of all documents shuffles only one row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.corpus import read_documents
from ledgerwind.llm.edit_join import find_additional_edges, build_length_blocks
from ledgerwind.llm.lanes import salted_join, salt_bitmask
from ledgerwind.llm.line_kinds import SAMPLE_CHARS, SAMPLE_LINES, LineKinds
from ledgerwind.llm.linking import (
    SHUFFLE_CLEANUP_CONF,
    with_component_min,
    find_bucket_components,
)
from ledgerwind.llm.ragged import offsets_to_row_indices
from ledgerwind.llm.simhash import HALVES, LineMatcher, fingerprints, normalised
from ledgerwind.llm.tasks import map_texts
from ledgerwind.operators.graph import connected_components
from ledgerwind.session import job_defaults
from ledgerwind.workspace import materialize, scratch_folder

SIMILARITY_PERCENT = 80
# Five 25-bit blocks keep random bucket collisions rare up to a few billion distinct lines. Beyond that, use four.
NUM_FINGERPRINT_BLOCKS = 5
MAX_HAMMING_DISTANCE = 28
LINES_PER_BLOCK = 1024
# Lines longer than this count as multiple lines toward the block size.
_BYTES_PER_LINE = 4096
# The edit-distance join rebuilds a block's index for each block pair, which only pays off with larger blocks.
_BLOCKS_PER_LENGTH_BLOCK = 48
# If the lines would fill fewer length blocks than this, most blocks are small and clustering only adds block pairs.
_LENGTH_BLOCK_THRESHOLD = 10
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def remove_near_duplicate_lines(
    docs: DataFrame,
    similarity_percent: int = SIMILARITY_PERCENT,
    n_blocks: int = NUM_FINGERPRINT_BLOCKS,
    max_hamming_distance: int = MAX_HAMMING_DISTANCE,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines` and `removed` line numbers.

    Lines are split on \\n and numbered from 0. They are compared in full at any length, ignoring case, whitespace
    and ASCII punctuation. Two lines match if their edit similarity is at least `similarity_percent`. In each
    connected component, the line with the lowest document id and line number is kept. `n_blocks` and
    `max_hamming_distance` control which edges SimHash finds before the edit-distance join; like `lines_per_block`,
    they do not affect the result.

    Lines with no words are always kept. Null text stays null and has no lines; text with all its lines removed
    becomes empty. Null ids sort first. Duplicate rows are treated as one document and each get its result;
    different texts with the same id are ordered by hash. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    matcher = LineMatcher(n_blocks, max_hamming_distance, similarity_percent)
    doc_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    )
    texts = docs.select(doc_key.alias("doc"), "text")
    with job_defaults(
        spark, SHUFFLE_CLEANUP_CONF | _ZSTD_COMPRESSION_CONF
    ), scratch_folder(spark, "lines") as folder:
        lines = materialize(_fingerprint_lines(texts), "lines", folder)
        nodes = materialize(_distinct_lines(lines), "nodes", folder)

        def with_fingerprints(bucket_members: DataFrame) -> DataFrame:
            return bucket_members.join(nodes.select("node", *HALVES), "node")

        def fetch_texts(node_ids: DataFrame) -> DataFrame:
            return _extract_normalised_lines(
                texts, nodes.join(node_ids, "node").select("node", "first.*"), ["node"]
            )

        postings = nodes.select(
            F.explode(_hash_buckets(matcher)).alias("bucket"), "node", "weight"
        )
        simhash_components = find_bucket_components(
            postings, with_fingerprints, fetch_texts, matcher, lines_per_block, folder
        )
        block_size = lines_per_block * _BLOCKS_PER_LENGTH_BLOCK
        clusters = LineKinds.fit(
            _sample_lines(texts, nodes, block_size), similarity_percent
        )
        # Materialize the lines to release the shuffle that fetched them before repartitioning into blocks.
        clustered_lines = materialize(
            _assign_lines_to_clusters(texts, nodes, simhash_components, clusters),
            "placed",
            folder,
        )
        cluster_blocks = (
            build_length_blocks(
                clustered_lines.filter(F.col("kind") == cluster_id), block_size
            )
            for cluster_id in range(len(clusters))
        )
        additional_edges = find_additional_edges(
            cluster_blocks, similarity_percent, folder
        )
        components = connected_components(
            additional_edges.union(simhash_components.toDF("a", "b"))
        )
        groups = with_component_min(
            components.join(nodes.select("node", "first"), "node"),
            F.col("first"),
            "stays",
        )
        duplicate_nodes = nodes.join(
            groups.select("node", "stays"), "node", "left"
        ).filter("n > 1 OR stays <> first")
        canonical_by_digest = duplicate_nodes.selectExpr(
            "digest", "lanes", "coalesce(stays, first) AS stays"
        )
        lines_with_canonical = salted_join(
            lines, canonical_by_digest, ["digest"], ["doc", "line_no"]
        )
        lines_to_remove = lines_with_canonical.filter(
            F.struct("doc", "line_no") != F.col("stays")
        )
        removals = lines_to_remove.groupBy("doc").agg(
            F.sort_array(F.collect_set("line_no")).alias("removed")
        )
        return _remove_flagged_lines(
            texts.join(materialize(removals, "removals"), "doc", "left")
        )


def _fingerprint_lines(texts: DataFrame) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_lines = pc.split_pattern(batch["text"], "\n")
        lines = normalised(doc_lines.flatten())
        offsets = doc_lines.offsets.to_numpy()
        lengths = pc.binary_length(lines).to_numpy()
        nonempty_indices = np.flatnonzero(lengths)
        lines = lines.take(nonempty_indices)
        doc_indices = offsets_to_row_indices(offsets)[nonempty_indices]
        return pa.record_batch(
            {
                "doc": batch["doc"].take(doc_indices),
                "line_no": pa.array(
                    nonempty_indices - offsets[doc_indices], pa.int32()
                ),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, lines.to_pylist()), pa.binary()
                ),
                "weight": lengths[nonempty_indices] // _BYTES_PER_LINE + 1,
                "length": pc.utf8_length(lines.cast(pa.large_string())).to_numpy() - 1,
                **dict(zip(HALVES, fingerprints(lines).T)),
            }
        )

    schema = "doc struct<doc_id: bigint, variant: bigint>, line_no int, digest binary, weight bigint, length bigint"
    return map_texts(
        texts.filter("text IS NOT NULL"),
        fingerprint_batch,
        f"{schema}, low bigint, high bigint",
    )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Collapse identical lines into nodes. The `node` ids are stable only after the result is materialized."""
    distinct = lines.groupBy("digest", "weight", "length", *HALVES).agg(
        F.min(F.struct("doc", "line_no")).alias("first"),
        F.count("*").alias("n"),
        F.bit_or(salt_bitmask("doc", "line_no")).alias("lanes"),
    )
    return distinct.withColumn("node", F.monotonically_increasing_id())


def _hash_buckets(matcher: LineMatcher) -> Column:
    """Hash each fingerprint block to a bucket id. The id modulo the number of blocks is the block index."""
    buckets = []
    for block_index, masks in enumerate(matcher.block_masks().tolist()):
        block_hash = F.xxhash64(
            *(F.col(half).bitwiseAND(mask) for half, mask in zip(HALVES, masks))
        )
        buckets.append(
            F.shiftrightunsigned(block_hash, 8) * matcher.n_blocks + block_index
        )
    return F.array(*buckets)


def _sample_lines(texts: DataFrame, nodes: DataFrame, block_size: int) -> list[str]:
    """Return prefixes of a bounded sample of distinct lines, or an empty list if too few to benefit from clustering."""
    if (n_nodes := nodes.count()) <= _LENGTH_BLOCK_THRESHOLD * block_size:
        return []
    sampled_nodes = nodes.filter(
        F.pmod(F.xxhash64("digest"), F.lit(-(-n_nodes // SAMPLE_LINES))) == 0
    )
    lines = _extract_normalised_lines(texts, sampled_nodes.select("first.*"), [])
    return sorted(
        line
        for (line,) in lines.select(
            F.col("text").cast("string").substr(1, SAMPLE_CHARS)
        ).collect()
    )


def _assign_lines_to_clusters(
    texts: DataFrame, nodes: DataFrame, components: DataFrame, clusters: LineKinds
) -> DataFrame:
    """Return one row per node and cluster (`kind`) it belongs to, with its `length`, `text` and `component`.

    A node missing from `components` is its own component.
    """
    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    passthrough_cols = ["node", "component", "length"]
    return _extract_normalised_lines(
        texts,
        labelled_nodes.select(*passthrough_cols, "first.*"),
        passthrough_cols,
        clusters,
    )


def _extract_normalised_lines(
    texts: DataFrame,
    line_refs: DataFrame,
    passthrough_cols: list[str],
    clusters: LineKinds | None = None,
) -> DataFrame:
    """Return the integer `passthrough_cols` and normalised `text` for each (`doc`, `line_no`) in `line_refs`.

    If `clusters` is given, each line gets one row per cluster (`kind`) it belongs to.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_lines = pc.split_pattern(batch["text"], "\n")
        refs = batch["picks"].flatten()
        doc_offsets = np.repeat(
            doc_lines.offsets.to_numpy()[:-1], batch["picks"].value_lengths()
        )
        lines = doc_lines.flatten().take(doc_offsets + refs.field("line_no").to_numpy())
        columns = {name: refs.field(name) for name in passthrough_cols}
        extracted = pa.record_batch(
            {**columns, "text": normalised(lines).cast(pa.binary())}
        )
        if clusters is None:
            return extracted
        cluster_ids, line_indices = np.nonzero(
            clusters.members(
                [text.decode().rstrip(" ") for text in extracted["text"].to_pylist()]
            )
        )
        return extracted.take(line_indices).append_column(
            "kind", pa.array(cluster_ids, pa.int32())
        )

    refs_by_doc = line_refs.groupBy("doc").agg(
        F.collect_list(F.struct(*passthrough_cols, "line_no")).alias("picks")
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in passthrough_cols),
            "text binary",
            *(["kind int"] if clusters else []),
        ]
    )
    # Taking `doc` from `refs_by_doc` lets dropDuplicates reuse the join's partitioning.
    return map_texts(
        refs_by_doc.join(texts, "doc").dropDuplicates(["doc"]), extract_batch, schema
    )


def _remove_flagged_lines(texts: DataFrame) -> DataFrame:
    removed_indices = F.coalesce("removed", F.array().cast("array<int>"))
    lines = F.split("text", "\n")
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    cleaned_text = F.transform(
        F.array(lines),
        lambda lines: F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n"),
    )[0]
    return texts.select(
        "doc.doc_id",
        F.when(F.isnull("removed"), F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
        removed_indices.alias("removed"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without its duplicate lines, along with the removed line numbers and their count."""
    return remove_near_duplicate_lines(read_documents(spark, data_dir)).withColumn(
        "n_removed", F.size("removed")
    )
