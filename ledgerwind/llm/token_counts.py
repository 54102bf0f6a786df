"""Incremental token counts that are updated on edits without re-encoding whole documents.

Each document stores two segment trees over runs of its pre-tokens: one sums character counts and the
other token counts. The character tree locates the leaves affected by an edit. Only their text is
re-encoded, and the change propagates up the token tree to its root, which is the document's token count.

Leaves end at safe split boundaries, which depend only on the character on either side. One character of
context around an edit is therefore enough to keep the counts exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerwind.llm import pretokens
from ledgerwind.llm.byte_bpe import ByteBpe, load_bpe
from ledgerwind.llm.corpus import select_id_and_text, read_tokenizer
from ledgerwind.llm.ragged import (
    to_binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from ledgerwind.llm.tasks import map_texts

PRETOKENS_PER_LEAF = 32
# Edits can grow leaves by this factor before they are split.
_MAX_GROWTH_FACTOR = 4

_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "char_tree": pa.list_(pa.int32()),
        "token_tree": pa.list_(pa.int32()),
    }
)
_EDIT_RESULT_SCHEMA = pa.schema(
    [
        *_TOKEN_COUNT_SCHEMA,
        *(
            (name, pa.int64())
            for name in ("token_change", "chars_encoded", "n_refused")
        ),
    ]
)


def count_tokens(
    docs: DataFrame, tokenizer: str, pretokens_per_leaf: int = PRETOKENS_PER_LEAF
) -> DataFrame:
    """Return `doc_id`, the full `text`, `n_tokens`, and the `char_tree` and `token_tree` to store for each row.

    `tokenizer` is a byte-level BPE file; special tokens that appear in a text are treated as ordinary text.
    A null text becomes empty and has no tokens. Longer texts just have deeper trees. Rows are processed
    independently, so null and duplicate ids pass through. Empty input returns an empty DataFrame.
    """
    definition = read_tokenizer(docs.sparkSession, tokenizer)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaves = _compute_leaf_counts(
            load_bpe(definition),
            batch["text"],
            np.zeros(len(batch), int),
            pretokens_per_leaf,
        )
        char_trees, token_trees = zip(
            *(
                (_build_segment_tree(chars), _build_segment_tree(tokens))
                for chars, tokens in leaves
            )
        )
        counts = [tree[1] for tree in token_trees]
        return pa.record_batch(
            [batch["doc_id"], batch["text"], counts, char_trees, token_trees],
            schema=_TOKEN_COUNT_SCHEMA,
        )

    return map_texts(
        select_id_and_text(docs), count_batch, from_arrow_schema(_TOKEN_COUNT_SCHEMA)
    )


def attach_edits(token_counts: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the `edits` column that `apply_edits` reads, from a table of `doc_id`, `start`, `end` and `replacement`.

    Edits are deduplicated. Edits with a null or unmatched id are ignored.
    """
    edit = F.struct("start", "end", "replacement")
    return token_counts.join(
        edits.groupBy("doc_id").agg(F.collect_set(edit).alias("edits")),
        "doc_id",
        "left",
    )


def apply_edits(
    token_counts: DataFrame,
    tokenizer: str,
    pretokens_per_leaf: int = PRETOKENS_PER_LEAF,
) -> DataFrame:
    """Apply each row's `edits` array to the output of `count_tokens`. The result can be stored and edited again.

    An edit replaces the code points in [`start`, `end`) with its `replacement` (null deletes them). Offsets
    are 0-based and refer to the text before any edit. Edits are ordered by start, end and replacement. An edit
    that is null, has a null offset, is out of bounds or overlaps an earlier one is skipped and counted in
    `n_refused`. A null array is a no-op. `token_change` is the net change in the token count, and
    `chars_encoded` is the number of characters re-encoded.
    """
    definition = read_tokenizer(token_counts.sparkSession, tokenizer)

    def edit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        docs = [_Document(**row) for row in batch.to_pylist()]
        regions = [(doc, region) for doc in docs for region in doc.edit_text()]
        texts = pa.array([region.text for _, region in regions], pa.string())
        leaf_slots = np.array(
            [region.last + 1 - region.first for _, region in regions], int
        )
        leaves = list(
            _compute_leaf_counts(
                load_bpe(definition), texts, leaf_slots, pretokens_per_leaf
            )
        )
        # Iterate in reverse so that splitting leaves does not shift the indices of the remaining regions.
        for (doc, region), (chars, tokens) in zip(reversed(regions), reversed(leaves)):
            doc.char_tree = _replace_leaves(doc.char_tree, region, chars)
            doc.token_tree = _replace_leaves(doc.token_tree, region, tokens)
        return pa.RecordBatch.from_pylist(
            [doc.as_row() for doc in docs], _EDIT_RESULT_SCHEMA
        )

    return map_texts(
        token_counts.select(*_TOKEN_COUNT_SCHEMA.names, "edits"),
        edit_batch,
        from_arrow_schema(_EDIT_RESULT_SCHEMA),
    )


@dataclass
class _Region:
    """Leaves `first` through `last`, their original character range [`start`, `end`), and their updated text."""

    first: int
    last: int
    start: int
    end: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)
    text: str = ""


@dataclass
class _Document:
    doc_id: int | None
    text: str
    n_tokens: int
    char_tree: list[int]
    token_tree: list[int]
    edits: list[dict | None] | None
    chars_encoded: int = 0
    n_refused: int = 0

    def edit_text(self) -> list[_Region]:
        """Apply the edits to the text without updating the trees, and return the regions with stale leaves."""
        regions: list[_Region] = []
        for start, end, replacement in self._accepted_edits():
            first, first_start, _ = _find_leaf(self.char_tree, start - 1)
            last, _, last_end = _find_leaf(self.char_tree, min(end, len(self.text) - 1))
            if not regions or first > regions[-1].last:
                regions.append(_Region(first, last, first_start, last_end))
            regions[-1].last, regions[-1].end = last, last_end
            regions[-1].edits.append((start, end, replacement))
        for region in regions:
            region.text = _patch_text(self.text, region.start, region.end, region.edits)
            self.chars_encoded += len(region.text)
        self.text = _patch_text(
            self.text, 0, len(self.text), [(r.start, r.end, r.text) for r in regions]
        )
        return regions

    def as_row(self) -> dict:
        return {
            **vars(self),
            "n_tokens": self.token_tree[1],
            "token_change": self.token_tree[1] - self.n_tokens,
        }

    def _accepted_edits(self) -> list[tuple[int, int, str]]:
        candidates = [
            (edit["start"], edit["end"], edit["replacement"] or "")
            for edit in self.edits or ()
            if edit
        ]
        accepted, prev_end = [], 0
        for start, end, replacement in sorted(
            edit for edit in candidates if None not in edit
        ):
            if prev_end <= start <= end <= len(self.text):
                accepted.append((start, end, replacement))
                prev_end = end
        self.n_refused = len(self.edits or ()) - len(accepted)
        return accepted


def _patch_text(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join(parts) + text[start:end]


def _compute_leaf_counts(
    bpe: ByteBpe, texts: pa.Array, leaf_slots: np.ndarray, pretokens_per_leaf: int
) -> Iterator[tuple[list[int], list[int]]]:
    """Return per-leaf character and token counts. Each text is spread evenly over its `leaf_slots`, unless it needs more."""
    data, offsets = bytes_and_offsets(texts)
    classes = pretokens.classify_bytes(data)
    boundaries = np.flatnonzero(pretokens.find_pretoken_starts(data, classes, offsets))
    token_offsets = bpe.encode_words(
        to_binary_array(data, boundaries)
    ).offsets.to_numpy()

    is_safe = np.zeros(len(boundaries), bool)
    is_safe[1:-1] = pretokens.is_safe_split_boundary(
        classes[boundaries[1:-1] - 1], classes[boundaries[1:-1]]
    )
    is_safe[np.searchsorted(boundaries, offsets)] = True
    safe_indices = np.flatnonzero(is_safe)
    chunk_offsets = np.searchsorted(boundaries[safe_indices], offsets)
    n_chunks = np.diff(chunk_offsets)

    required_leaves = n_chunks // pretokens_per_leaf + 1
    n_leaves = np.where(
        required_leaves > _MAX_GROWTH_FACTOR * leaf_slots, required_leaves, leaf_slots
    )
    leaf_offsets = lengths_to_offsets(n_leaves)
    text_indices = offsets_to_row_indices(leaf_offsets)
    chunk_indices = (
        chunk_offsets[text_indices]
        + (np.arange(len(text_indices)) - leaf_offsets[text_indices])
        * n_chunks[text_indices]
        // n_leaves[text_indices]
    )
    leaf_boundaries = safe_indices[np.append(chunk_indices, chunk_offsets[-1])]
    byte_offsets = boundaries[leaf_boundaries]
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(pretokens.is_continuation_byte(data)), byte_offsets
    )
    chars = np.diff(char_offsets).tolist()
    tokens = np.diff(token_offsets[leaf_boundaries]).tolist()
    return (
        (chars[start:end], tokens[start:end]) for start, end in pairwise(leaf_offsets)
    )


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed sum tree: the leaf count at index 0, the root at 1, the children of n at 2n and 2n + 1."""
    tree = level = leaves + [0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        tree = level + tree
    return [len(leaves), *tree]


def _find_leaf(char_tree: list[int], position: int) -> tuple[int, int, int]:
    """Return the index, start and end of the leaf containing the character at `position` (the first leaf for -1)."""
    node, start, width = 1, 0, len(char_tree) // 2
    while node < width:
        node *= 2
        if position >= start + char_tree[node]:
            start += char_tree[node]
            node += 1
    return node - width, start, start + char_tree[node]


def _replace_leaves(tree: list[int], region: _Region, leaves: list[int]) -> list[int]:
    """Replace a region's leaves. Rebuild the tree if the leaf count grows; otherwise update their ancestors in place."""
    width = len(tree) // 2
    first = width + region.first
    last = width + region.last
    if len(leaves) > last + 1 - first:
        return _build_segment_tree(
            tree[width:first] + leaves + tree[last + 1 : width + tree[0]]
        )
    tree[first : last + 1] = leaves
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree
