"""Store a corpus's token ids as searchable shards.

A shard is a single-row, Zstandard-compressed Parquet file holding the wavelet matrix of consecutive documents,
plus their ids and lengths. Spark writes the files, so any storage backend works and a failed task leaves no
partial output. A manifest, written last, records the corpus offset at which each task's shards start.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwind.llm.corpus import (
    select_id_and_text,
    read_documents,
    read_tokenizer,
    tokenizer_path,
)
from ledgerwind.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    values_and_offsets,
)
from ledgerwind.llm.tasks import map_batches, slice_text_batches
from ledgerwind.llm.wavelet import WaveletMatrix
from ledgerwind.llm.word_encoder import load_encoder
from ledgerwind.sources import storage
from ledgerwind.workspace import create_temp_folder

WORD_BPE = "word_bpe_49k.json"
END_ID = 1
TOKENS_PER_SHARD = 1 << 22

_SHARD = (
    "task int, task_offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_offsets array<bigint>, "
    "planes binary, directory binary"
)
_MANIFEST = "_manifest.json"
_CHUNK_BYTES = 8 << 20


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    by_word: bool = False,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> TokenShards:
    """Tokenize each text in full, append `end_id`, and write the ids in `doc_id` order to the new folder `path`.

    `tokenizer` is any `tokenizers` library file. For lowercasing byte-level BPE with end-of-word suffixes,
    `by_word` produces the same ids much faster by encoding each distinct word once.

    A null or empty text encodes to just the end id. Documents are never split, so a very long one produces an
    oversized shard. Every row is written: null ids sort first, and duplicate ids are ordered by a hash of
    the text. Empty input produces a folder with no tokens.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(spark, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task_offset = load_encoder(definition), 0
        encode = encoder.encode_by_word if by_word else encoder.encode
        max_id = max(encoder.greatest_id, end_id)
        slices = slice_text_batches(batches, _CHUNK_BYTES)
        encoded = (
            pa.table({"doc_id": batch["doc_id"], "ids": encode(batch["text"])})
            for batch in slices
        )
        for shard in _split_into_shards(encoded, tokens_per_shard):
            ids, offsets = values_and_offsets(shard["ids"].combine_chunks())
            ids = np.insert(ids.astype(np.min_scalar_type(max_id)), offsets[1:], end_id)
            planes, directory = WaveletMatrix.of(ids, max_id.bit_length()).to_bytes()
            yield pa.record_batch(
                {
                    "task": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "task_offset": [task_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(
                        shard["doc_id"].combine_chunks(), [0, len(shard)]
                    ),
                    "doc_offsets": [offsets + np.arange(len(offsets))],
                    "planes": [planes],
                    "directory": [directory],
                }
            )
            task_offset += len(ids)

    # The source partition id acts as a salt, so even many rows with the same id and text can be range-partitioned.
    keyed_docs = select_id_and_text(docs).withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_docs = keyed_docs.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    shards = map_batches(sorted_docs.select("doc_id", "text"), encode_partition, _SHARD)
    shards.write.option("maxRecordsPerFile", 1).parquet(path, compression="zstd")

    tokens_by_task = dict(
        spark.read.schema(_SHARD)
        .parquet(path)
        .groupBy("task")
        .sum("n_tokens")
        .collect()
    )
    task_starts = lengths_to_offsets(
        [
            tokens_by_task.get(task, 0)
            for task in range(max(tokens_by_task, default=0) + 1)
        ]
    )
    storage.create_text(
        spark, f"{path}/{_MANIFEST}", json.dumps({"task_starts": task_starts.tolist()})
    )
    return TokenShards(spark, path)


class TokenShards:
    """Reader for a folder of token shards. A token's `position` is its 0-based offset in the corpus.

    Each shard is queried from its own file. Only `documents` and `checksums` decode all of a shard's ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        task_starts = json.loads(storage.read_text(spark, f"{path}/{_MANIFEST}"))[
            "task_starts"
        ]
        self.n_tokens = task_starts[-1]
        start = F.from_json(F.lit(json.dumps(task_starts)), "array<bigint>")[
            F.col("task")
        ] + F.col("task_offset")
        self._shards = (
            spark.read.schema(_SHARD).parquet(path).withColumn("start", start)
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position, `n_tokens` and `ids`, including its end id."""
        return self._per_document(
            "ids",
            "array<int>",
            lambda ids, offsets: to_list_array(ids.astype(np.int32), offsets),
        )

    def checksums(self) -> DataFrame:
        """Return `documents` with `ids` replaced by `ids_crc32`, their CRC-32 as little-endian 32-bit integers."""

        def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return pa.array(
                map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1])), pa.int64()
            )

        return self._per_document("ids_crc32", "bigint", compute_checksums)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return `position` and `token` for each distinct value in `positions` that lies within the corpus."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def look_up_tokens(shard: pa.StructScalar, matrix: WaveletMatrix) -> dict:
            start = shard["start"].as_py()
            shard_positions = unique_positions[
                slice(
                    *np.searchsorted(
                        unique_positions, [start, start + shard["n_tokens"].as_py()]
                    )
                )
            ]
            return {
                "position": shard_positions,
                "token": matrix.access(shard_positions - start),
            }

        def is_in_shard(position):
            return position.between(
                F.col("start"), F.col("start") + F.col("n_tokens") - 1
            )

        has_position = F.exists(
            F.from_json(F.lit(json.dumps(unique_positions.tolist())), "array<bigint>"),
            is_in_shard,
        )
        return _map_shards(
            self._shards.filter(has_position),
            look_up_tokens,
            "position bigint, token bigint",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return each distinct `token` in `tokens` with its occurrence count `n`."""
        unique_tokens = pa.array(sorted(set(tokens)), pa.int64())

        def count_occurrences(_: pa.StructScalar, matrix: WaveletMatrix) -> dict:
            return {
                "token": unique_tokens,
                "n": pa.array(map(matrix.count, unique_tokens.to_pylist()), pa.int64()),
            }

        return (
            _map_shards(self._shards, count_occurrences, "token bigint, n bigint")
            .groupBy("token")
            .agg(F.sum("n").alias("n"))
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the `position` of each occurrence of `token`, with its `doc_id` and its `offset` in that document."""

        def find_occurrences(shard: pa.StructScalar, matrix: WaveletMatrix) -> dict:
            positions = matrix.occurrences(token)
            offsets = shard["doc_offsets"].values.to_numpy()
            doc_indices = np.searchsorted(offsets, positions, side="right") - 1
            doc_ids = shard["doc_ids"].values.take(doc_indices)
            return {
                "position": shard["start"].as_py() + positions,
                "doc_id": doc_ids,
                "offset": positions - offsets[doc_indices],
            }

        return _map_shards(
            self._shards,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _per_document(
        self,
        column: str,
        data_type: str,
        build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
    ) -> DataFrame:
        def decode_shard(shard: pa.StructScalar, matrix: WaveletMatrix) -> dict:
            offsets = shard["doc_offsets"].values.to_numpy()
            spans = {
                "start": shard["start"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            return {
                "doc_id": shard["doc_ids"].values,
                **spans,
                column: build_column(matrix.ids(), offsets),
            }

        return _map_shards(
            self._shards,
            decode_shard,
            f"doc_id bigint, start bigint, n_tokens bigint, {column} {data_type}",
        )


def _map_shards(
    shards: DataFrame,
    func: Callable[[pa.StructScalar, WaveletMatrix], dict],
    schema: str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                serialized = (
                    shard["planes"].as_buffer(),
                    shard["directory"].as_buffer(),
                    shard["n_tokens"].as_py(),
                )
                yield pa.record_batch(
                    func(shard, WaveletMatrix.from_bytes(*serialized))
                )

    return map_batches(shards, map_partition, schema)


def _split_into_shards(
    encoded: Iterable[pa.Table], tokens_per_shard: int
) -> Iterator[pa.Table]:
    """Group documents into shards by their first token's offset, floor-divided by `tokens_per_shard`."""
    buffer, current_shard_id, n_tokens = [], 0, 0
    for docs in encoded:
        starts = n_tokens + lengths_to_offsets(
            pc.list_value_length(docs["ids"]).to_numpy() + 1
        )
        shard_ids = starts[:-1] // tokens_per_shard
        n_tokens = starts[-1]
        for start, end in pairwise(run_offsets(shard_ids)):
            if shard_ids[start] != current_shard_id:
                yield pa.concat_tables(buffer)
                buffer, current_shard_id = [], shard_ids[start]
            buffer.append(docs[start:end])
    if buffer:
        yield pa.concat_tables(buffer)


def shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards, then read each document's position, length and checksum back from the files."""
    path = f"{create_temp_folder(spark, 'tokens')}/shards"
    docs = read_documents(spark, data_dir)
    return write_token_shards(
        docs, path, tokenizer_path(WORD_BPE), END_ID, by_word=True
    ).checksums()
