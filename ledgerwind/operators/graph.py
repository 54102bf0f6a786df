"""Algorithms on undirected graphs, given as an edge list with columns `a` and `b`.

Intermediate results are checkpointed to tables in shared storage, which keeps query plans short and
lets a job survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwind.workspace import materialize, scratch_folder

# Limits the number of edges a task holds in memory at once.
EDGES_PER_PARTITION = 1_000_000
NEIGHBOURS_PER_ROW = 4096
_CHECKPOINT_INTERVAL = 5


def connected_components(
    edges: DataFrame, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each `node` in `edges` with its `component`, identified by one of the component's node ids.

    Each iteration orders the nodes by a newly seeded hash. Tasks find local components within their
    chunks of edges, each node is merged into the lowest-hash node that any chunk connects it to, and
    the contracted edges feed the next iteration. This contracts at least as much as the randomised
    contraction of Bögeholz, Brand and Todor, "In-database connected component analysis" (2020), so
    even a long chain takes a logarithmic number of iterations, each on a smaller graph than the last.
    The final iteration runs once the remaining edges fit in one partition.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        mappings: list[DataFrame] = []
        edges = materialize(_canonicalize_edges(edges), "links", scratch_dir)
        while (n_partitions := -(-edges.count() // edges_per_partition)) > 1:
            local_components = _find_local_components(
                edges.coalesce(n_partitions), len(mappings), edges_per_partition
            )
            mappings.append(materialize(local_components, "merges", scratch_dir))
            edges = materialize(
                _contract_edges(edges, mappings[-1]), "links", scratch_dir
            )

        components = _find_local_components(
            edges.coalesce(1), len(mappings), edges_per_partition
        )
        while mappings:
            next_mapping = components.toDF("component", "merged_into")
            merged = mappings.pop().join(next_mapping, "component", "left")
            components = merged.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        return materialize(components, "components")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    neighbours_per_row: int = NEIGHBOURS_PER_ROW,
) -> DataFrame:
    """Compute the `degree` and PageRank `score` of every `node` with a neighbour. Scores sum to 1.

    Adjacency lists are split into chunks of at most roughly `neighbours_per_row`. Each chunk has its
    own join key, so the work for a high-degree node is spread over as many tasks as it has chunks.
    """
    with scratch_folder(edges.sparkSession, "page-rank") as scratch_dir:
        directed_edges = materialize(
            _symmetrize_edges(_canonicalize_edges(edges.filter("a <> b"))),
            "edges",
            scratch_dir,
        )
        degrees = materialize(
            directed_edges.groupBy("node").agg(F.count("*").alias("degree")),
            "degrees",
            scratch_dir,
        )
        uniform_score = 1 / max(degrees.count(), 1)

        n_chunks = F.ceil(F.col("degree") / neighbours_per_row)
        grouped_edges = directed_edges.join(degrees, "node").groupBy(
            "node", F.pmod(F.xxhash64("neighbour"), n_chunks).alias("list")
        )
        adjacency_lists = materialize(
            grouped_edges.agg(F.collect_list("neighbour").alias("neighbours")),
            "lists",
            scratch_dir,
        )

        contribution_cols = [
            F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("list"),
            F.expr("score / degree AS share"),
        ]
        target_node = F.explode("neighbours").alias("node")
        score = (1 - damping) * uniform_score + damping * F.sum("share")
        agg_exprs = [F.count("*").alias("degree"), score.alias("score")]

        ranks = degrees.withColumn("score", F.lit(uniform_score))
        for iteration in range(iterations):
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                ranks = materialize(ranks, "ranks", scratch_dir)
            contributions = (
                ranks.select("node", *contribution_cols)
                .join(adjacency_lists, ["node", "list"])
                .select(target_node, "share")
            )
            ranks = contributions.groupBy("node").agg(*agg_exprs)
        return materialize(ranks, "ranks")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .filter("a IS NOT NULL")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _find_local_components(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the lowest-hash node it is connected to within any one chunk of edges.

    The worker functions are nested so they are pickled by value and executors do not need this package.
    """

    def find_chunk_roots(chunk: pa.Table) -> pa.Table:
        endpoints = (
            pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[indices] = np.concatenate(
            [chunk["hash_a"].to_numpy(), chunk["hash_b"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        # Union-find with nodes numbered in hash order: attach each edge's higher root to its lower one until no edges remain.
        pairs = np.argsort(hash_order)[indices].reshape(2, -1)
        parent = np.arange(len(hashes))
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            pairs = parent[pairs]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.table(
            {
                "node": nodes,
                "first": nodes.take(parent),
                "hash": hashes[hash_order][parent],
            }
        )

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            if n_edges >= edges_per_chunk:
                yield from find_chunk_roots(pa.Table.from_batches(chunk)).to_batches()
                chunk, n_edges = [], 0
            chunk.append(batch)
            n_edges += len(batch)
        if n_edges:
            yield from find_chunk_roots(pa.Table.from_batches(chunk)).to_batches()

    id_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    roots = hashed_edges.mapInArrow(
        find_partition_roots, f"node {id_type}, first {id_type}, hash bigint"
    )
    return roots.groupBy("node").agg(
        F.min(F.struct("hash", "first"))["first"].alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return _canonicalize_edges(
        relabelled.selectExpr("new_a AS a", "new_b AS b").filter("a <> b")
    )
