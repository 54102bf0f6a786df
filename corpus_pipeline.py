"""Pipeline that converts raw documents to token IDs in training order.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve their input columns. `run` materializes each result as Parquet in the shared directory, so
losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.corpus import read_documents, tokenizer_path
from ledgerwind.llm.encoding import BYTE_BPE, encode_documents
from ledgerwind.llm.exact_copies import drop_exact_duplicates
from ledgerwind.llm.mixing import (
    mix_sources,
    build_tiered_curriculum,
    with_training_steps,
)
from ledgerwind.llm.near_copies import drop_near_duplicates
from ledgerwind.llm.quality import drop_rejected
from ledgerwind.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the current quality policy, evaluated per row. Null and empty texts are dropped."""
    return drop_rejected(docs)


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_per_family(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows with no words or no ID are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity_percent=80)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times by source weight, in training order. Rows with no words are dropped."""
    return mix_sources(docs, build_tiered_curriculum(docs))


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and training `step`, with hashes of the IDs and the decoded text.

    Null text produces no token IDs.
    """
    encoded = encode_documents(
        with_training_steps(docs), tokenizer_path(BYTE_BPE), audit=True, carry=["step"]
    )
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_per_text),
    ("minhash_near_dedup", keep_one_per_family),
    ("source_mixing", mix_by_curriculum),
    ("bpe_encoding", encode_as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table produces an empty result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
