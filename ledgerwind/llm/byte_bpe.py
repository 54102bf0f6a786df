"""Batched byte-level BPE using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The distinct pre-tokens
of a batch are therefore tokenized by greedy longest match, all adjacent pairs are verified at once, and
only the pre-tokens with an incompatible pair fall back to iterative merging.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwind.llm import pretokens
from ledgerwind.llm.ragged import (
    to_binary_array,
    to_list_array,
    bytes_and_offsets,
    concat_lists,
    offsets_to_row_indices,
    values_and_offsets,
)

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Greedy matching restarts after this many bytes, so that one very long word cannot stall the batch.
_PROPOSAL_BYTES = 256
# Words up to this length use vectorized merging. Longer ones would stall the batch.
_SHORT_BYTES = 48


class ByteBpe:
    """Encoder and decoder for a byte-level BPE definition from the `tokenizers` library."""

    def __init__(self, definition: dict):
        _check_supported(definition)
        vocabulary = definition["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        special_tokens = {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        token_to_bytes = {
            token: bytes(map(char_to_byte.get, text))
            for text, token in vocabulary.items()
        } | special_tokens
        self._size = max(token_to_bytes) + 1
        self._spellings = pa.array(
            [token_to_bytes.get(token, b"") for token in range(self._size)],
            pa.large_binary(),
        )
        self._byte_tokens = np.array(
            [
                vocabulary[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ]
        )
        self._specials = sorted(special_tokens.values(), key=len, reverse=True)

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(merges)
        }
        left_ids, right_ids, merged_ids = np.array(merges).T
        ranks = np.arange(len(merges))
        self._left, self._right, self._rank = np.full((3, self._size), -1)
        self._left[merged_ids], self._right[merged_ids], self._rank[merged_ids] = (
            left_ids,
            right_ids,
            ranks,
        )
        if (self._rank[merged_ids] != ranks).any() or (
            np.maximum(self._rank[left_ids], self._rank[right_ids]) >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, which follows the merges of its parts"
            )
        self._made = merged_ids
        self._pair_ranks = _VectorizedHashTable(
            _pack_pair_keys(left_ids, right_ids), ranks, missing=_NO_MERGE_RANK
        )

        # A token whose two parts are incompatible is unreachable by merging, so it must not be proposed.
        reachable = set(self._byte_tokens.tolist()) | set(special_tokens)
        for (left, right, token), is_compatible in zip(
            merges, self._compatible(left_ids, right_ids, ranks)
        ):
            if is_compatible and left in reachable and right in reachable:
                reachable.add(token)
        self._children, self._token_at = _build_trie(
            {token: token_to_bytes[token] for token in reachable}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens that appear literally in a text get their own ids."""
        data, offsets = bytes_and_offsets(texts)
        spans = self._special_spans(data, offsets)
        is_start = pretokens.find_pretoken_starts(
            data, pretokens.classify_bytes(data), np.append(offsets, spans)
        )
        for start, end in spans:
            is_start[start + 1 : end] = False
        boundaries = np.flatnonzero(is_start)
        return concat_lists(
            self.encode_words(to_binary_array(data, boundaries)),
            np.searchsorted(boundaries, offsets),
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each pre-token as token ids."""
        dict_encoded = words.dictionary_encode()
        proposals = self.propose(dict_encoded.dictionary)
        failed = self.failing(proposals)
        is_short = (
            pc.binary_length(dict_encoded.dictionary).to_numpy()[failed] <= _SHORT_BYTES
        )
        short_indices = failed[is_short]
        long_indices = failed[~is_short]
        merged_short = self._merge_side_by_side(
            dict_encoded.dictionary.take(short_indices)
        )
        merged_long = pa.array(
            map(
                self._merge_alone,
                dict_encoded.dictionary.take(long_indices).to_pylist(),
            ),
            proposals.type,
        )
        result_indices = np.arange(len(proposals))
        result_indices[np.append(short_indices, long_indices)] = len(
            proposals
        ) + np.arange(len(failed))
        return pa.concat_arrays([proposals, merged_short, merged_long]).take(
            result_indices[dict_encoded.indices.to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        tokens, offsets = values_and_offsets(ids)
        valid_indices = np.flatnonzero((tokens >= 0) & (tokens < self._size))
        data, byte_offsets = bytes_and_offsets(
            self._spellings.take(tokens[valid_indices].astype(np.int32))
        )
        texts = to_binary_array(
            data, byte_offsets[np.searchsorted(valid_indices, offsets)]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def propose(self, words: pa.Array) -> pa.ListArray:
        """Tokenize each word by greedy longest match, vectorizing the trie traversal across words."""
        data, offsets = bytes_and_offsets(words)
        chunk_starts = np.flatnonzero(
            (np.arange(len(data)) - offsets[offsets_to_row_indices(offsets)])
            % _PROPOSAL_BYTES
            == 0
        )
        starts = chunk_starts
        ends = np.append(chunk_starts, len(data))[1:]
        token_ids = np.full(len(data), -1, np.int32)
        token_ends = np.zeros(len(data), np.int64)
        while len(starts):
            start = starts
            pos = starts
            end = ends
            node = np.zeros(len(starts), np.int64)
            while len(start):
                node = self._children[node * 256 + data[pos]]
                pos = pos + 1
                matches = np.flatnonzero(self._token_at[node] >= 0)
                token_ids[start[matches]], token_ends[start[matches]] = (
                    self._token_at[node[matches]],
                    pos[matches],
                )
                active = np.flatnonzero((node > 0) & (pos < end))
                start = start[active]
                pos = pos[active]
                end = end[active]
                node = node[active]
            active = np.flatnonzero(token_ends[starts] < ends)
            starts = token_ends[starts[active]]
            ends = ends[active]
        token_starts = np.flatnonzero(token_ids >= 0)
        return to_list_array(
            token_ids[token_starts], np.searchsorted(token_starts, offsets)
        )

    def failing(self, proposals: pa.ListArray) -> np.ndarray:
        """Return the indices of proposals that contain an incompatible pair of adjacent tokens."""
        tokens, offsets = values_and_offsets(proposals)
        tokens = tokens.astype(np.int64)
        word_indices = offsets_to_row_indices(offsets)
        pairs = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_compatible = self._compatible(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NO_MERGE_RANK)
        )
        return np.flatnonzero(np.bincount(word_indices[pairs[~is_compatible]]))

    def _merge_side_by_side(self, words: pa.Array) -> pa.ListArray:
        """Run exact BPE on all words at once. Each step merges every word's lowest-rank pair, leftmost first."""
        data, offsets = bytes_and_offsets(words)
        # Each token is stored at the position of its first byte. The extra slot is a sentinel for both ends of a word.
        tokens = np.append(self._byte_tokens[data], -1)
        positions = np.arange(len(data) + 1)
        prev_pos, next_pos = positions - 1, positions + 1
        prev_pos[offsets] = next_pos[offsets - 1] = len(data)
        priorities = np.empty_like(positions)
        changed = positions
        while len(changed):
            priorities[changed] = (
                self._pair_ranks[
                    _pack_pair_keys(tokens[changed], tokens[next_pos[changed]])
                ]
                << 32
                | changed
            )
            ranks, pos = np.divmod(np.minimum.reduceat(priorities, offsets), 1 << 32)
            ranks, pos = ranks[ranks < _NO_MERGE_RANK], pos[ranks < _NO_MERGE_RANK]
            removed = next_pos[pos]
            tokens[pos], tokens[removed], priorities[removed] = (
                self._made[ranks],
                -1,
                _NO_MERGE_RANK << 32,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            changed = np.append(prev_pos[pos], pos)
        token_starts = np.flatnonzero(tokens >= 0)
        return to_list_array(
            tokens[token_starts].astype(np.int32),
            np.searchsorted(token_starts, offsets),
        )

    def _merge_alone(self, word: bytes) -> list[int]:
        """Run exact BPE on a single word of any length, using a heap of pending merges."""
        merges = self._merges
        tokens = [*self._byte_tokens[list(word)].tolist(), None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(word)))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            if merges.get((tokens[pos], tokens[next_pos[pos]])) is not merge:
                continue
            tokens[pos], tokens[next_pos[pos]] = merge[1], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if merge := merges.get((tokens[left], tokens[right])):
                    heapq.heappush(heap, (merge, left))
        return [token for token in tokens if token is not None]

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge below `rank_limit` crosses each pair's boundary while its tokens are built from bytes.

        Merges at the boundary are undone in reverse order. The pair exposed at each step must not
        take priority over the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = (
                self._pair_ranks[_pack_pair_keys(left, right)] < rank_limit
            )
            is_compatible[pairs[crosses_boundary]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            left_is_later = left_rank > right_rank
            # Equal ranks merge left to right: within the left token, then across the boundary, then within the right token.
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans, content = [], data.tobytes()
        if any(special_token in content for special_token in self._specials):
            pattern = re.compile(b"|".join(map(re.escape, self._specials)))
            spans = [
                match.span()
                for bounds in pairwise(offsets)
                for match in pattern.finditer(content, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)


@lru_cache(maxsize=2)
def load_bpe(definition: str) -> ByteBpe:
    """Load the encoder for a JSON definition, cached per Python worker."""
    return ByteBpe(json.loads(definition))


class _VectorizedHashTable:
    """An integer hash table with vectorized lookups. Colliding keys go to a chained overflow table."""

    _MULTIPLIER = 0x5851F42D4C957F2D

    def __init__(
        self, keys: np.ndarray, values: np.ndarray, missing: int, depth: int = 1
    ):
        self._bits = len(keys).bit_length() + 2
        self._missing = missing
        self._multiplier = pow(self._MULTIPLIER, depth, 1 << 63)
        slots = self._slots(keys)
        self._keys, self._values = np.full(1 << self._bits, -1), np.full(
            1 << self._bits, missing
        )
        self._keys[slots] = keys
        is_overflow = self._keys[slots] != keys
        self._values[slots[~is_overflow]] = values[~is_overflow]
        self._overflows = np.bincount(slots[is_overflow], minlength=1 << self._bits) > 0
        self._next = (
            _VectorizedHashTable(
                keys[is_overflow], values[is_overflow], missing, depth + 1
            )
            if is_overflow.any()
            else None
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self._keys[slots] == keys
        values = np.where(found, self._values[slots], self._missing)
        if len(overflow_indices := np.flatnonzero(~found & self._overflows[slots])):
            values[overflow_indices] = self._next[keys[overflow_indices]]
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys * self._multiplier >> (64 - self._bits) & ((1 << self._bits) - 1)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << 32 | right


def _build_trie(
    token_to_bytes: dict[int, bytes],
) -> tuple[_VectorizedHashTable, np.ndarray]:
    """Return a trie's child lookup (keyed by node * 256 + byte, defaulting to root 0) and each node's token id (or -1)."""
    children: dict[int, int] = {}
    terminal_nodes = []
    for token_bytes in token_to_bytes.values():
        node = 0
        for byte in token_bytes:
            node = children.setdefault(node * 256 + byte, len(children) + 1)
        terminal_nodes.append(node)
    node_to_token = np.full(len(children) + 1, -1, np.int32)
    node_to_token[terminal_nodes] = list(token_to_bytes)
    return (
        _VectorizedHashTable(
            np.array(list(children)), np.array(list(children.values())), missing=0
        ),
        node_to_token,
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes use their Latin-1 character; the rest use U+0100 onward."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped)
    }


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or word marks"
        )
