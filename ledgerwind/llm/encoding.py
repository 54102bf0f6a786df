"""Encode documents to BPE token ids and decode them. Each task processes its batches independently; see `byte_bpe`."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwind.llm.byte_bpe import load_bpe
from ledgerwind.llm.corpus import (
    select_id_and_text,
    read_documents,
    read_tokenizer,
    tokenizer_path,
)
from ledgerwind.llm.ragged import values_and_offsets
from ledgerwind.llm.tasks import map_batches, map_texts

BYTE_BPE = "byte_bpe_50k.json"


def encode_documents(
    docs: DataFrame, tokenizer_file: str, audit: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Tokenize each row's full text, returning `doc_id`, the token `ids` and `n_tokens`.

    The ids match the tokenizers library's output for the byte-level BPE `tokenizer_file`, with no tokens added,
    truncation or padding. `audit` adds `ids_sha256`, a digest of the ids as little-endian 32-bit integers, and
    the round-tripped text `decoded`. The columns in `carry` are appended unchanged.

    Null or empty text produces no ids. Texts and words may be of any length. Ties between merges resolve leftmost
    first. Rows are encoded independently, so null and duplicate `doc_id` values pass through. Empty input
    returns an empty DataFrame.
    """
    tokenizer_json = read_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = load_bpe(tokenizer_json)
        ids = bpe.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
        }
        if audit:
            columns |= {"ids_sha256": _hash_token_ids(ids), "decoded": bpe.decode(ids)}
        return pa.record_batch(columns | {name: batch[name] for name in carry})

    schema = "doc_id bigint, ids array<int>, n_tokens bigint" + (
        ", ids_sha256 string, decoded string" if audit else ""
    )
    fields = [*StructType.fromDDL(schema), *(docs.schema[name] for name in carry)]
    return map_texts(
        select_id_and_text(docs, *carry), encode_batch, StructType(fields).toNullable()
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's `ids`, including special tokens, returning `doc_id` and `text`.

    A null or empty list decodes to the empty string, and null or unknown ids are skipped. Incomplete
    UTF-8 sequences decode to U+FFFD.
    """
    tokenizer_json = read_tokenizer(encoded.sparkSession, tokenizer_file)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": load_bpe(tokenizer_json).decode(batch["ids"]),
                }
            )

    ids_df = encoded.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "array_compact(ids) AS ids"
    )
    return map_batches(ids_df, decode_partition, "doc_id bigint, text string")


def _hash_token_ids(ids: pa.ListArray) -> pa.StringArray:
    tokens, offsets = values_and_offsets(ids)
    return pa.array(
        [
            hashlib.sha256(row_ids).hexdigest()
            for row_ids in np.split(tokens.astype("<u4"), offsets[1:-1])
        ]
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_documents(spark, data_dir), tokenizer_path(BYTE_BPE), audit=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
