import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from ledgerwind.llm.corpus import tokenizer_path
from ledgerwind.llm.encoding import BYTE_BPE
from ledgerwind.llm.token_shards import WORD_BPE, shard_checksums, write_token_shards
from ledgerwind.llm.wavelet import WaveletMatrix
from ledgerwind.llm.word_encoder import WordEncoder
from ledgerwind.session import job_defaults
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    load_reference_tokenizer,
    generate_text,
    load_sample_documents,
)


def compute_expected_layout(rows, tokenizer_name):
    """Yield each document's `doc_id`, start offset, token count and token IDs. `rows` must already be sorted."""
    tokenizer = load_reference_tokenizer(tokenizer_name)
    start = 0
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        yield doc_id, start, len(ids), ids
        start += len(ids)


@pytest.mark.parametrize(
    "length, n_planes", [(1, 1), (511, 3), (512, 8), (513, 16), (40_000, 17)]
)
def test_wavelet_matrix_queries_match_numpy(length, n_planes):
    rng = np.random.default_rng(length)
    ids = np.where(rng.random(length) < 0.5, 1, rng.integers(0, 1 << n_planes, length))
    matrix = WaveletMatrix.from_bytes(
        *WaveletMatrix.of(ids, n_planes).to_bytes(), length
    )
    assert (
        matrix.ids().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in (0, 1, int(ids[-1]), (1 << n_planes) - 1, 1 << n_planes, -1):
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.count(token_id) == (ids == token_id).sum()


def test_checksums_match_reference_tokenizer(spark, data_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in load_sample_documents(data_dir)
    )
    expected = Counter(
        (*doc_span, zlib.crc32(np.array(ids, "<u4")))
        for *doc_span, ids in compute_expected_layout(rows, WORD_BPE)
    )
    assert collect_multiset(shard_checksums(spark, data_dir)) == expected


@pytest.mark.parametrize("name, by_word", [(WORD_BPE, True), (BYTE_BPE, False)])
def test_edge_case_rows_round_trip_in_order(odd_documents, tmp_path, name, by_word):
    shards = write_token_shards(
        odd_documents, str(tmp_path / "shards"), tokenizer_path(name), 1, by_word, 1000
    )
    rows = sorted(
        (row[:2] for row in EDGE_CASE_ROWS),
        key=lambda row: (row[0] is not None, row[0]),
    )
    assert collect_multiset(shards.documents()) == Counter(
        compute_expected_layout(rows, name)
    )


def test_token_lookups_work_across_partitions_and_shards(spark, documents, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(60)]
    with job_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards = write_token_shards(
            documents(rows),
            str(tmp_path / "shards"),
            tokenizer_path(WORD_BPE),
            1,
            True,
            300,
        )
    assert len(list((tmp_path / "shards").glob("*.zstd.parquet"))) > 12

    docs = list(compute_expected_layout(rows, WORD_BPE))
    ids = [token_id for *_, doc_token_ids in docs for token_id in doc_token_ids]
    assert shards.n_tokens == len(ids)
    positions = [0, 299, 300, 2000, len(ids) - 1]
    assert collect_multiset(shards.tokens_at([-1, *positions, len(ids)])) == Counter(
        (pos, ids[pos]) for pos in positions
    )
    assert set(collect_multiset(shards.counts([1, ids[7], 40_001]))) == {
        (1, 60),
        (ids[7], ids.count(ids[7])),
        (40_001, 0),
    }
    assert collect_multiset(shards.occurrences(1)) == Counter(
        (start + n - 1, doc_id, n - 1) for doc_id, start, n, _ in docs
    )


def test_encode_by_word_matches_full_text_encoding_after_cache_eviction():
    encoder = WordEncoder(
        load_reference_tokenizer(WORD_BPE).to_str(), remembered_bytes=2000
    )
    rng = random.Random(0)
    fragments = [
        *"aJİΣßÿ÷.,!' \n\t1é\u030c\u2003\x1c",
        "Ab",
        "'s",
        "<|endoftext|>",
        "<|Endoftext|>",
        " word",
    ]
    for extra_fragments in ([], ["\x7f"], []):
        texts = pa.array(
            [
                "".join(rng.choices(fragments + extra_fragments, k=i % 9))
                for i in range(3000)
            ]
        )
        assert encoder.encode_by_word(texts) == encoder.encode(texts)
    for text in ("", " ", "A"):
        assert encoder.encode_by_word(pa.array([text])) == encoder.encode(
            pa.array([text])
        )


def test_encode_by_word_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(load_reference_tokenizer(BYTE_BPE).to_str()).encode_by_word(
            pa.array(["text"])
        )


def test_empty_input_writes_no_tokens_and_existing_output_is_not_overwritten(
    documents, tmp_path
):
    args = str(tmp_path / "shards"), tokenizer_path(WORD_BPE), 1
    shards = write_token_shards(documents([]), *args)
    assert shards.n_tokens == 0 and shards.checksums().isEmpty()
    with pytest.raises(AnalysisException):
        write_token_shards(documents(["text"]), *args)
