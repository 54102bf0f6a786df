"""Bottom-k sketches of word shingles, and pairwise document comparison within a tile.

A sketch keeps the k smallest values of one hash function over a document's shingles. Two sketches are both
complete up to the lower of their upper bounds, so those values are a uniform sample of the union, and the
fraction present in both estimates the Jaccard similarity (Cohen and Kaplan, "Leveraging Discarded
Samples for Tighter Estimation of Multiple-Set Aggregates", 2009).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerwind.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64,
    values_and_offsets,
)

# Maximum probability of pruning a pair whose true similarity is exactly at the threshold.
FALSE_NEGATIVE_PROBABILITY = 1e-9
_MAX_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class ShingleMatcher:
    """Matches texts whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`."""

    width: int
    percent: int
    sketch_size: int

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's `n_windows`, distinct `n_shingles`, shingle set `digest`, and ascending `sketch`."""
        vocabulary, columns, offsets = _build_shingles(texts, self.width)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [b"", *vocabulary.to_pylist()]), np.uint64
        )
        hashes = np.zeros(offsets[-1], np.uint64)
        for column in columns:
            hashes = splitmix64(hashes + word_hashes[column])
        shingle_sets = [
            _distinct(text_hashes)
            for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
        sketches = [values[: self.sketch_size] for values in shingle_sets]
        return {
            "n_windows": pa.array(np.diff(offsets)),
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [hashlib.sha256(values).digest() for values in shingle_sets]
            ),
            "sketch": to_list_array(
                np.concatenate(sketches), lengths_to_offsets(list(map(len, sketches)))
            ),
        }

    def least_shared_by_sketch(self) -> list[int]:
        """Return, for each sketch size, the minimum overlap with the sketch of any similar set."""
        min_overlaps = _min_overlap_thresholds(self.percent, self.sketch_size)
        return np.minimum.accumulate(min_overlaps[::-1])[::-1][
            : self.sketch_size + 1
        ].tolist()

    def shortlist(self, batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        """Flag candidate rows. Pairs sharing an `earlier` value are left to the first posting list containing both."""
        sketches, sketch_offsets = values_and_offsets(batch["sketch"])
        earlier_hashes, earlier_offsets = values_and_offsets(batch["earlier"])
        components = batch["component"].to_numpy()
        is_candidate = np.zeros(len(batch), bool)
        for tile in _find_tiles_to_compare(earlier_hashes, earlier_offsets, offsets):
            start, end = offsets[tile : tile + 2]
            pair_mask = (
                _count_pairwise_overlaps(
                    earlier_hashes, earlier_offsets[start : end + 1]
                )
                == 0
            )
            pair_mask &= components[start:end, None] != components[start:end]
            if pair_mask.any():
                pair_mask &= self._may_be_similar(
                    sketches, sketch_offsets[start : end + 1]
                )
                is_candidate[start:end] = pair_mask.any(axis=1)
        return is_candidate

    def links(self, batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                start + self._tile_links(batch["text"][start:end])
                for start, end in pairwise(offsets)
            ]
        )

    def _tile_links(self, texts: pa.Array) -> np.ndarray:
        """Cluster texts by exact Jaccard similarity. Shingles are dictionary-encoded to rule out hash collisions."""
        vocabulary, columns, offsets = _build_shingles(texts, self.width)
        shingle_ids = columns[0]
        for column in columns[1:]:
            shingle_ids = _dictionary_encode(
                shingle_ids.astype(np.int64) * (len(vocabulary) + 1) + column
            )
        shingle_sets = [
            _distinct(shingle_ids[start:end]) for start, end in pairwise(offsets)
        ]
        sizes = np.array(list(map(len, shingle_sets)))
        overlaps = _count_pairwise_overlaps(
            np.concatenate(shingle_sets), lengths_to_offsets(sizes)
        ).astype(np.int64)
        return _label_connected_components(
            100 * overlaps >= self.percent * (sizes[:, None] + sizes - overlaps)
        )

    def _may_be_similar(self, sketches: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_full = np.diff(offsets) == self.sketch_size
        upper_bounds = np.where(
            is_full, sketches[offsets[1:] - 1], np.iinfo(np.int64).max
        )
        n_sampled = [
            np.searchsorted(sketches[start:end], upper_bounds, side="right")
            for start, end in pairwise(offsets)
        ]
        n_sampled = np.array(n_sampled, np.int32)
        overlaps = _count_pairwise_overlaps(sketches, offsets)
        return (
            overlaps
            >= _min_overlap_thresholds(self.percent, self.sketch_size)[
                n_sampled + n_sampled.T - overlaps
            ]
        )


def _build_shingles(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, the 1-based word ids at each shingle position (0 for padding), and per-text offsets."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = split.flatten()
    non_empty = np.flatnonzero(pc.binary_length(tokens).to_numpy())
    words = tokens.take(non_empty).cast(pa.large_binary()).dictionary_encode()
    word_offsets = np.searchsorted(non_empty, split.offsets.to_numpy())
    n_words = np.diff(word_offsets)

    # Pad each text so that one with fewer than `width` words yields a single, shorter shingle.
    starts = word_offsets[:-1] + width * np.arange(len(texts))
    word_ids = np.zeros(len(words) + width * len(texts), np.int32)
    word_ids[concat_ranges(starts, n_words)] = words.indices.to_numpy() + 1
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingle_starts = concat_ranges(starts, n_windows)
    return (
        words.dictionary,
        [word_ids[shingle_starts + position] for position in range(width)],
        lengths_to_offsets(n_windows),
    )


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


@cache
def _min_overlap_thresholds(percent: int, sketch_size: int) -> np.ndarray:
    """Return the minimum overlap a candidate pair needs for each sample size.

    A sample smaller than a sketch is the whole union, so its threshold is exact. Others use a binomial tail bound.
    """
    similarity = percent / 100
    thresholds = [-(-percent * size // 100) for size in range(sketch_size)]
    for size in range(sketch_size, 2 * sketch_size + 1):
        pmf = [
            comb(size, overlap)
            * similarity**overlap
            * (1 - similarity) ** (size - overlap)
            for overlap in range(size)
        ]
        thresholds.append(
            max(
                np.searchsorted(
                    np.cumsum(pmf), FALSE_NEGATIVE_PROBABILITY, side="right"
                ),
                1,
            )
        )
    return np.array(thresholds, np.int32)


def _find_tiles_to_compare(
    earlier_hashes: np.ndarray, earlier_offsets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the tiles with no earlier hash common to all rows. In the others, every pair is already covered."""
    keys, n_rows = np.unique(
        offsets_to_row_indices(earlier_offsets[offsets]) << 32
        | _dictionary_encode(earlier_hashes),
        return_counts=True,
    )
    tiles = keys >> 32
    return np.setdiff1d(
        np.arange(len(offsets) - 1), tiles[n_rows == np.diff(offsets)[tiles]]
    )


def _count_pairwise_overlaps(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the intersection size for each pair of different sets delimited by `offsets`."""
    _, value_ids, counts = np.unique(
        values[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    entries = np.flatnonzero(is_shared[value_ids])
    rows = offsets_to_row_indices(offsets)[entries]
    columns = (np.cumsum(is_shared) - 1)[value_ids[entries]]
    n_rows = len(offsets) - 1
    n_columns = is_shared.sum()
    overlaps = np.zeros((n_rows, n_rows), np.int32)
    batch_size = _MAX_CELLS_PER_BATCH // n_rows
    for start in range(0, n_columns, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros((n_rows, min(batch_size, n_columns - start)), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
