"""Encoding with the tokenizers library without asking it about the same word twice."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from ledgerwind.llm.ragged import (
    to_binary_array,
    to_list_array,
    bytes_and_offsets,
    concat_lists,
)

MAX_CACHE_BYTES = 48 << 20

_ENCODE_BATCH_SIZE = 500
_WORD_END = "</w>"
# Lower-case Latin letters need neither normalising nor cutting up, which take most of the library's time.
_LOWERCASE_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"
# A rare word that goes between the words of a call, to show where each one's ids end.
_SEPARATOR = "\x7f"


class WordEncoder:
    """A tokenizer of the library, with a bounded memory of the words that it has encoded."""

    def __init__(self, definition: str, remembered_bytes: int = MAX_CACHE_BYTES):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.greatest_id = max(vocabulary.values())
        self._ends_word = np.zeros(self.greatest_id + 1, bool)
        self._ends_word[
            [token for text, token in vocabulary.items() if text.endswith(_WORD_END)]
        ] = True
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._remembered_bytes = remembered_bytes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids_of, texts.to_pylist()), self._ids.type)

    def encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        """The same ids, for byte-level BPE with word ends that ignores case and parts letters from punctuation."""
        if (
            self._ids_of("One,\ncafé.")
            != self._encode_bare_words(["one", ",", "café", "."]).flatten().to_pylist()
        ):
            raise ValueError("this tokenizer cannot encode word by word")
        words, offsets = _pretokenize(texts)
        coded = words.dictionary_encode()
        return concat_lists(
            self._look_up(coded.dictionary.cast(pa.large_string())).take(coded.indices),
            offsets,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words, from memory or else from the library."""
        # Frequent words tend to be met early, so the later ones are forgotten.
        while self._words.nbytes + self._ids.nbytes > self._remembered_bytes:
            n_kept = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_kept], self._ids[:n_kept]
        # The given words are the fewer, so they make the hash table.
        found = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        known = np.flatnonzero(found >= 0)
        places = np.full(len(words), -1)
        places[found[known]] = known
        is_bare = np.zeros(len(words), bool)
        is_bare[places < 0] = pc.match_substring_regex(
            words.filter(places < 0), _LOWERCASE_WORD_PATTERN
        ).to_numpy(False)
        for is_new, encode in (
            (is_bare, self._encode_bare_words),
            ((places < 0) & ~is_bare, self._encode_words),
        ):
            new_words = words.filter(is_new)
            places[is_new] = len(self._words) + np.arange(len(new_words))
            new_ids = list(
                map(encode, batched(new_words.to_numpy(False), _ENCODE_BATCH_SIZE))
            )
            self._words, self._ids = map(
                pa.concat_arrays, ([self._words, new_words], [self._ids, *new_ids])
            )
        return self._ids.take(places)

    def _encode_bare_words(self, words: Sequence[str]) -> pa.ListArray:
        ids = np.array(
            self._bare.encode_batch_fast([" ".join(words)], add_special_tokens=False)[
                0
            ].ids,
            np.int32,
        )
        return to_list_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """All in one call, unless the separator has no id of its own among these words."""
        ids = np.array(self._ids_of(f" {_SEPARATOR} ".join([*words, ""])), np.int32)
        separator = self._ids_of(_SEPARATOR)
        if len(separator) != 1 or len(
            ends := np.flatnonzero(ids == separator[0])
        ) != len(words):
            return self.encode(pa.array(words))
        return to_list_array(
            ids[ids != separator[0]], np.append(0, ends - np.arange(len(words)))
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> WordEncoder:
    """The encoder for a JSON definition, built once in each Python worker."""
    return WordEncoder(definition)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of the texts, and each text's offset among them.

    So that fewer are distinct, a word loses its capital, and a comma or full stop after a letter starts a new word.
    """
    data, offsets = bytes_and_offsets(texts)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_small = data - ord("a") < 26
    is_stop = (data == ord(".")) | (data == ord(","))
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = is_space[:-1] | (is_small[:-1] & is_stop[1:])
    starts[offsets] = True
    folded = data.copy()
    folded[
        np.flatnonzero(starts[:-2] & (data[:-1] - ord("A") < 26) & is_small[1:])
    ] += ord("a") - ord("A")

    kept = ~is_space
    cuts = np.flatnonzero(np.append(starts[:-1][kept], True))
    text_cuts = offsets - np.searchsorted(np.flatnonzero(is_space), offsets)
    return to_binary_array(folded[kept], cuts), np.searchsorted(cuts, text_cuts)
