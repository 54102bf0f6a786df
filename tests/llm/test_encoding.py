import hashlib
import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerwind.llm.byte_bpe import ByteBpe, load_bpe
from ledgerwind.llm.corpus import tokenizer_path
from ledgerwind.llm.encoding import (
    BYTE_BPE,
    decode_documents,
    encode_documents,
    encoding_digests,
)
from ledgerwind.llm.token_shards import WORD_BPE
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    load_reference_tokenizer,
    load_sample_documents,
)

TEXT_FRAGMENTS = [
    *"'st \n\ta1!é中😀\u3000\xa0\x85\x1c\u0301",
    "re",
    "ll",
    "  ",
    "the",
    "aaaa",
    "-" * 70,
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(BYTE_BPE)


@pytest.fixture(scope="module")
def bpe(library):
    return load_bpe(library.to_str())


def assert_encoding_matches(library, bpe, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=30
    )
)
def test_encoding_matches_reference_for_arbitrary_text(library, bpe, texts):
    assert_encoding_matches(library, bpe, texts)


def test_encodes_long_words_and_tokens_split_across_texts(library, bpe):
    long_word = "".join(random.Random(0).choices("abcdefgh", k=20_000))
    assert_encoding_matches(
        library,
        bpe,
        [long_word, "a" * 5001, " " * 3000, "=" * 777, "<|endof", "text|>", "it'", "s"],
    )


def test_validation_flags_exactly_the_incorrect_proposals(library, bpe, data_dir):
    text = " ".join(row["text"] for row in load_sample_documents(data_dir)[:30])
    words = sorted({f" {word}" for word in text.split() if word.isalpha()})
    proposals = bpe.propose(pa.array(words))
    mismatches = [
        index
        for index, ids in enumerate(proposals.to_pylist())
        if ids != library.encode(words[index]).ids
    ]
    assert bpe.failing(proposals).tolist() == mismatches and 0 < len(mismatches) < len(
        words
    )


def test_token_unreachable_by_merges_is_not_proposed(library):
    config = json.loads(library.to_str())
    vocabulary = {
        text: token_id
        for text, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"]["vocab"] = vocabulary | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"], config["added_tokens"] = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
    ], []
    assert_encoding_matches(
        Tokenizer.from_str(json.dumps(config)), ByteBpe(config), ["abc", "ababc"]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_bpe(load_reference_tokenizer(WORD_BPE).to_str())


def test_digests_match_reference_tokenizer(spark, library, data_dir):
    def compute_digests(row):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert collect_multiset(encoding_digests(spark, data_dir)) == Counter(
        map(compute_digests, load_sample_documents(data_dir))
    )


def test_edge_case_rows_round_trip(odd_documents):
    path = tokenizer_path(BYTE_BPE)
    decoded_df = decode_documents(encode_documents(odd_documents, path), path)
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_decoding_invalid_ids_matches_reference(documents, library):
    partial_emoji_ids = library.encode("😀").ids[:1]
    encoded_df = documents(
        [(1, None), (2, [64, None, -1, 10**6, 65]), (3, partial_emoji_ids)],
        "doc_id int, ids array<int>",
    )
    decoded_df = decode_documents(encoded_df, tokenizer_path(BYTE_BPE))
    assert set(collect_multiset(decoded_df)) == {
        (1, ""),
        (2, "ab"),
        (3, library.decode(partial_emoji_ids)),
    }


def test_empty_input_returns_no_rows(documents):
    assert encode_documents(
        documents([]), tokenizer_path(BYTE_BPE), audit=True
    ).isEmpty()
