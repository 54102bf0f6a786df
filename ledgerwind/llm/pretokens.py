r"""Vectorized pre-tokenization of UTF-8 text batches for byte-level BPE.

Boundaries are derived from each byte's character class and match those of the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, OTHER, SPACE = range(4)

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = _classify_code_points(np.arange(128)).take(data, mode="clip")
    non_ascii_indices = np.flatnonzero(data >= 128)
    encoded = data[non_ascii_indices]
    code_points = np.frombuffer(
        encoded.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii_indices] = _classify_code_points(distinct)[inverse][
        np.cumsum(~is_continuation_byte(encoded)) - 1
    ]
    return classes


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def find_pretoken_starts(
    data: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts over all bytes plus the end position. `text_offsets` delimit the texts."""
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    starts = is_text_boundary.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, attach it to the word.
    is_space = classes == SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1])
    starts[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    starts[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
    return starts


def is_safe_split_boundary(
    left_classes: np.ndarray, right_classes: np.ndarray
) -> np.ndarray:
    """Return whether text can be split between characters of these classes without changing its pre-tokenization."""
    return (left_classes != right_classes) & (
        (left_classes < OTHER) | (right_classes == SPACE)
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    return np.array(
        [_classify_character(chr(code_point)) for code_point in code_points.tolist()],
        np.uint8,
    )


@cache
def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, sample in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenize(sample + character)) == 1:
            return char_class
    return SPACE
