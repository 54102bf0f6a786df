"""Wavelet matrix used as the storage layout for a shard of token ids.

There is one bit plane per bit of the ids, most significant first. Between planes the ids are stably
partitioned, zeros before ones, so rank (counting bits) traces an id down the planes and select (finding
the n-th bit) traces it back up. The planes use as many bits as the ids, and the directory that speeds up
rank and select adds 1/16 overhead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, BLOCK_BITS, 64)
_SELECT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class BitPlane:
    """Bit vector in `blocks` of 64-bit words, with the count of `ones_before` each block. The last block is never full."""

    blocks: np.ndarray
    ones_before: np.ndarray
    length: int

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        padded = np.concatenate(
            [bits, np.zeros(BLOCK_BITS - len(bits) % BLOCK_BITS, bool)]
        )
        blocks = (
            np.packbits(padded, bitorder="little")
            .view("<u8")
            .reshape(-1, len(_WORD_STARTS))
        )
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (popcounts.cumsum() - popcounts).astype("<u4"), len(bits))

    @property
    def n_zeros(self) -> int:
        return (
            self.length
            - int(self.ones_before[-1])
            - int(np.bitwise_count(self.blocks[-1]).sum())
        )

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        shifts = np.clip(_WORD_STARTS + 64 - bit_offset[:, None], 0, 64).astype(
            np.uint64
        )
        return self.ones_before[block] + np.bitwise_count(
            self.blocks[block] << shifts
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each 0-based n in `ranks`."""
        block_ranks = (
            self.ones_before
            if bit
            else np.arange(len(self.blocks)) * BLOCK_BITS - self.ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        matches = (
            np.unpackbits(self.blocks[block].view(np.uint8), axis=1, bitorder="little")
            == bit
        )
        bit_offset = (
            matches.cumsum(axis=1, dtype=np.int16)
            > (ranks - block_ranks[block])[:, None]
        ).argmax(axis=1)
        return block * BLOCK_BITS + bit_offset

    def down(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map `positions` with the given `bits` to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray, n_planes: int) -> WaveletMatrix:
        planes = []
        for shift in reversed(range(n_planes)):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    @classmethod
    def from_bytes(cls, planes: bytes, directory: bytes, length: int) -> WaveletMatrix:
        ones_before = np.frombuffer(directory, "<u4").reshape(
            -1, length // BLOCK_BITS + 1
        )
        blocks = np.frombuffer(planes, "<u8").reshape(*ones_before.shape, -1)
        return cls([BitPlane(*plane, length) for plane in zip(blocks, ones_before)])

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialize the planes and their rank directory."""
        return b"".join(plane.blocks for plane in self.planes), b"".join(
            plane.ones_before for plane in self.planes
        )

    def ids(self) -> np.ndarray:
        """Decode all ids by inverting each plane's permutation, starting from the last plane."""
        ids = np.zeros(
            self.planes[0].length, np.min_scalar_type((1 << len(self.planes)) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            permuted = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = permuted[: plane.n_zeros]
            ids[np.flatnonzero(bits)] = permuted[plane.n_zeros :] | 1 << shift
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = plane.down(positions, bits)
        return ids

    def count(self, token: int) -> int:
        return len(self._run_of(token))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        run = self._run_of(token)
        positions = np.arange(run.start, run.stop)
        for batch in np.split(
            positions, range(_SELECT_BATCH_SIZE, len(run), _SELECT_BATCH_SIZE)
        ):
            for shift, plane in enumerate(reversed(self.planes)):
                bit = token >> shift & 1
                batch[:] = plane.select(bit, batch - bit * plane.n_zeros)
        return positions

    def _run_of(self, token: int) -> range:
        """Return the range that `token` occupies after the last plane, where its occurrences are contiguous."""
        if token >> len(self.planes):
            return range(0)
        bounds = np.array([0, self.planes[0].length])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.down(bounds, token >> shift & 1)
        return range(*bounds)
