"""Near-duplicate document detection with bottom-k MinHash.

1. Sketch each text once. Documents with identical shingle sets are deduplicated to the one with the lowest id.
2. Generate candidates from an inverted index of sketch values. Similar documents share most of their
   sketches, so prefix filtering indexes each under just enough of its rarest values to guarantee a shared
   bucket. Common boilerplate therefore does not produce long posting lists.
3. Within a posting list, prune most pairs with the estimate from the union of their sketches, and verify the
   rest with exact Jaccard similarity. See `bottom_k`, and `linking` for handling lists of any length.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.bottom_k import ShingleMatcher
from ledgerwind.llm.corpus import select_id_and_text, read_documents
from ledgerwind.llm.lanes import salted_join, salt_bitmask
from ledgerwind.llm.linking import (
    SHUFFLE_CLEANUP_CONF,
    with_component_min,
    find_bucket_components,
)
from ledgerwind.llm.tasks import map_texts
from ledgerwind.session import job_defaults
from ledgerwind.workspace import materialize, scratch_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SKETCH_SIZE = 64
DOCS_PER_BLOCK = 768
# Documents longer than this count as multiple documents toward the block size.
_WORDS_PER_DOC = 512
_ROW_KEY = ["doc_id", "variant"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
    sketch_size: int = SKETCH_SIZE,
    docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the lowest id in its component) and `kept`.

    A document's shingles are the distinct n-grams of `shingle_words` words in its full, untruncated text, with A-Z
    lowercased; a shorter text is a single shingle. Two documents match if the Jaccard similarity of their shingle
    sets is at least `similarity_percent`. Every match is verified exactly, and the false negative probability at
    the threshold is below one in ten million. The document with the lowest id in each component is `kept`.

    A text that is null or has no words never matches. A row with a null id never matches either, and is kept.
    Rows that share an id are treated as one document with one result; if their texts differ, one is chosen by
    hash. Empty input produces empty output.
    """
    if not 0 < similarity_percent <= 100 or min(shingle_words, sketch_size) < 1:
        raise ValueError(
            "the similarity must be from 1 to 100 percent, and shingles and sketches cannot be empty"
        )
    spark = docs.sparkSession
    matcher = ShingleMatcher(shingle_words, similarity_percent, sketch_size)
    texts = select_id_and_text(docs).withColumn("variant", F.xxhash64("text"))
    with job_defaults(spark, SHUFFLE_CLEANUP_CONF), scratch_folder(
        spark, "near-copies"
    ) as scratch_dir:
        sketches = materialize(
            _compute_sketches(texts, matcher), "sketches", scratch_dir
        )
        members = materialize(
            _group_identical_shingle_sets(sketches), "members", scratch_dir
        )
        representatives = members.filter("node = doc_id AND n_shingles > 0").select(
            "node", "doc_id", "variant"
        )
        nodes = materialize(
            representatives.join(sketches, _ROW_KEY)
            .dropDuplicates(_ROW_KEY)
            .drop("digest"),
            "nodes",
            scratch_dir,
        )
        indexed = materialize(
            _apply_prefix_filter(nodes, matcher, scratch_dir), "listed", scratch_dir
        )

        def with_sketches(tile_rows: DataFrame) -> DataFrame:
            earlier_buckets = F.slice(
                "buckets",
                1,
                (F.array_position("buckets", F.col("bucket")) - 1).cast("int"),
            )
            return tile_rows.join(indexed, "node").select(
                *tile_rows.columns, "sketch", earlier_buckets.alias("earlier")
            )

        def with_texts(node_ids: DataFrame) -> DataFrame:
            row_keys = node_ids.join(indexed, "node").selectExpr(
                "node AS doc_id", "variant"
            )
            return (
                texts.join(row_keys, _ROW_KEY, "semi")
                .distinct()
                .selectExpr("doc_id AS node", "text")
            )

        weight = F.greatest("n_windows", F.lit(_WORDS_PER_DOC))
        postings = indexed.select(
            F.explode("buckets").alias("bucket"), "node", weight.alias("weight")
        )
        components = find_bucket_components(
            postings,
            with_sketches,
            with_texts,
            matcher,
            docs_per_block * _WORDS_PER_DOC,
            scratch_dir,
        )
        grouped = members.join(
            with_component_min(components, F.col("node"), "least"), "node", "left"
        )
        result = grouped.selectExpr(
            "doc_id", "n_shingles", "coalesce(least, node) AS component_id"
        )
        return materialize(
            result.withColumn("kept", F.expr("doc_id <=> component_id")), "near-copies"
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Remove near-duplicate documents, preserving all columns. `options` are passed to `find_near_duplicates`."""
    duplicates = (
        find_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _compute_sketches(texts: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                **matcher.sketch(batch["text"]),
            }
        )

    schema = "doc_id bigint, variant bigint, n_windows bigint, n_shingles bigint, digest binary, sketch array<bigint>"
    return map_texts(texts, sketch_batch, schema)


def _group_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each document to a `node`: the lowest id with the same shingle set, or its own id if the set is empty."""
    rows = sketches.select("doc_id", "variant", "n_shingles", "digest")
    unique_docs = (
        rows.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.struct("*")).alias("row"))
        .select("row.*")
    )
    shingle_sets = unique_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.bit_or(salt_bitmask("doc_id")).alias("lanes")
    )
    members = salted_join(unique_docs, shingle_sets, ["digest"], ["doc_id"])
    members = members.unionByName(
        rows.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    return members.selectExpr(
        "doc_id", "variant", "n_shingles", "if(n_shingles > 0, first, doc_id) AS node"
    )


def _apply_prefix_filter(
    nodes: DataFrame, matcher: ShingleMatcher, scratch_dir: str
) -> DataFrame:
    """Return the nodes that may have a match, with the sketch values to index them under as `buckets`, rarest first.

    Sketches that share m values still share at least one after each drops its m - 1 most frequent values.
    """
    values = nodes.select("node", F.explode("sketch").alias("value"))
    counts = values.groupBy("value").agg(
        F.count("*").alias("n"), F.bit_or(salt_bitmask("node")).alias("lanes")
    )
    shared = salted_join(
        values,
        materialize(counts.filter("n > 1"), "counts", scratch_dir),
        ["value"],
        ["node"],
    )
    ordered = shared.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "value")))["value"].alias("shared")
    )
    min_overlap = F.lit(matcher.least_shared_by_sketch())[F.size("sketch")]
    buckets = F.slice(
        "shared", 1, F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
    )
    indexed = nodes.join(ordered, "node").select(
        "node", "variant", "n_windows", "sketch", buckets.alias("buckets")
    )
    return indexed.filter(F.size("buckets") > 0)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, similarity_percent=85
    )
