"""Helpers for reading a corpus and its tokenizers, plus the word definition shared by the operators."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.sources import storage
from ledgerwind.sources.datasets import table_path
from ledgerwind.sources.files import repartition_single_file

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "documents")
    return repartition_single_file(spark.read.parquet(path), path, "doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition to send to the executors. A path without a scheme is read locally."""
    return (
        storage.read_text(spark, path)
        if urlsplit(path).scheme
        else Path(path).read_text(encoding="utf-8")
    )
