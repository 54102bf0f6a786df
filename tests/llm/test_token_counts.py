import random
from collections import Counter

import pytest

from ledgerwind.llm.corpus import tokenizer_path
from ledgerwind.llm.encoding import BYTE_BPE
from ledgerwind.llm.token_counts import apply_edits, attach_edits, count_tokens
from ledgerwind.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    load_reference_tokenizer,
    generate_text,
)

EDIT_SCHEMA = "doc_id bigint, start bigint, end bigint, replacement string"
TEXT_FRAGMENTS = [
    *"'st \n\ta1!.é中😀\u3000",
    "re",
    "ll",
    "  ",
    " the",
    "ing",
    " <|endoftext|>",
]


@pytest.fixture(scope="module")
def count():
    tokenizer = load_reference_tokenizer(BYTE_BPE)
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def run_edits(counts_df, edits, **options):
    with_edits_df = attach_edits(
        counts_df, counts_df.sparkSession.createDataFrame(edits, EDIT_SCHEMA)
    )
    return apply_edits(with_edits_df, tokenizer_path(BYTE_BPE), **options)


def test_counts_stay_exact_across_multiple_edit_rounds(documents, count):
    rng = random.Random(0)

    def make_random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 0, 1, 2, 5, 80])))

    texts = {doc_id: make_random_text() + make_random_text() for doc_id in range(400)}
    counts_df = count_tokens(
        documents(texts.items()), tokenizer_path(BYTE_BPE), pretokens_per_leaf=2
    )
    for _ in range(4):
        edits = []
        for doc_id, text in texts.items():
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randrange(4)))
            doc_edits = sorted(
                {
                    (start, end, make_random_text())
                    for start, end in zip(offsets[::2], offsets[1::2])
                }
            )
            for start, end, replacement in reversed(doc_edits):
                text = text[:start] + replacement + text[end:]
            texts[doc_id] = text
            edits += [(doc_id, *edit) for edit in doc_edits]
        counts_df = materialize(
            run_edits(counts_df, edits, pretokens_per_leaf=2), "counts"
        )
        assert collect_multiset(counts_df, "doc_id", "text", "n_tokens") == Counter(
            (*doc, count(doc[1])) for doc in texts.items()
        )


def test_small_edit_retokenizes_long_text_incrementally(documents, count):
    text = generate_text(1, 30_000)
    (row,) = run_edits(
        count_tokens(documents([text]), tokenizer_path(BYTE_BPE)),
        [(0, 90_000, 90_003, " new")],
    ).collect()
    assert row.chars_encoded < 500
    assert (row.n_tokens, row.token_change) == (
        count(row.text),
        count(row.text) - count(text),
    )


def test_invalid_edits_are_rejected_and_counted(documents):
    counts_df = count_tokens(documents(["one two three"]), tokenizer_path(BYTE_BPE))
    valid_edits = [(0, 0, 4, None), (0, 0, 4, None), (0, 13, 13, "b"), (0, 13, 13, "a")]
    invalid_edits = [
        (0, 3, 5, "x"),
        (0, -1, 0, "x"),
        (0, 9, 99, "x"),
        (0, 8, 7, "x"),
        (0, None, 5, "x"),
    ]
    result_df = run_edits(
        counts_df, [*valid_edits, *invalid_edits, (None, 0, 0, "x"), (7, 0, 0, "x")]
    )
    assert collect_multiset(result_df, "text", "n_refused") == {("two threeab", 5): 1}


def test_handles_edge_case_rows(odd_documents, count):
    counts_df = count_tokens(odd_documents, tokenizer_path(BYTE_BPE))
    texts = [
        (doc_id, ("new " if doc_id in (1, 9) else "") + (text or ""))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    result_df = run_edits(counts_df, [(1, 0, 0, "new "), (9, 0, 0, "new ")])
    assert collect_multiset(result_df, "doc_id", "n_tokens") == Counter(
        (doc_id, count(text)) for doc_id, text in texts
    )


def test_empty_input_returns_no_rows(documents):
    assert run_edits(
        count_tokens(documents([]), tokenizer_path(BYTE_BPE)), []
    ).isEmpty()
