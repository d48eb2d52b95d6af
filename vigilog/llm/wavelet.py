"""Wavelet matrix (Claude, Navarro and Ordonez, 2015): an id sequence stored as bit planes with rank and select."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

BLOCK_BITS = 512
WORD_OFFSETS = np.arange(0, BLOCK_BITS, 64)

# Planes are partitioned in chunks of this many elements, so that each chunk fits in the CPU cache.
CHUNK_SIZE = 2**16


def _plane_size_bytes(length: int) -> int:
    return (length // BLOCK_BITS + 1) * BLOCK_BITS // 8


@dataclass(frozen=True)
class BitPlane:
    """A little-endian bit vector in 512-bit blocks. The count of ones before each block is computed lazily."""

    packed: np.ndarray
    length: int

    @cached_property
    def _blocks(self) -> np.ndarray:
        return self.packed.view("<u8").reshape(-1, len(WORD_OFFSETS))

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.append(
            0, np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64).cumsum()
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return self.packed[positions // 8] >> positions % 8 & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        masks = ~(
            ~np.uint64(0)
            << np.clip(bit_offset[:, None] - WORD_OFFSETS, 0, 64).astype(np.uint64)
        )
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based ranks."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * BLOCK_BITS - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        first_in_block = np.searchsorted(matches, inverse * BLOCK_BITS)
        return (
            block * BLOCK_BITS
            + matches[first_in_block + ranks - block_ranks[block]] % BLOCK_BITS
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, which is stably partitioned by this plane's bits, zeros first."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids encoded by their index in `alphabet`, with one plane per code bit, most significant first.

    The alphabet lists the distinct ids in descending order of frequency, so the upper planes are sparse and
    compress well.
    """

    alphabet: np.ndarray
    packed: np.ndarray
    length: int

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        chunk_starts = range(0, len(ids), CHUNK_SIZE)
        counts = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        for start in chunk_starts:
            counts += np.bincount(
                ids[start : start + CHUNK_SIZE], minlength=len(counts)
            )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))

        codes = id_to_code[ids]
        depth = max(len(alphabet) - 1, 1).bit_length()
        planes = np.zeros((depth, _plane_size_bytes(len(ids))), np.uint8)
        partitioned = np.empty_like(codes)
        for plane, shift in zip(planes, reversed(range(depth))):
            write_views = np.split(
                partitioned, [counts[(id_to_code & 1 << shift) == 0].sum()]
            )
            for start in chunk_starts:
                chunk = codes[start : start + CHUNK_SIZE]
                bits = (chunk & 1 << shift) != 0
                plane[start // 8 : (start + len(bits) + 7) // 8] = np.packbits(
                    bits, bitorder="little"
                )
                for bit, selected in enumerate(
                    (chunk.compress(~bits), chunk.compress(bits))
                ):
                    write_views[bit][: len(selected)], write_views[bit] = (
                        selected,
                        write_views[bit][len(selected) :],
                    )
            codes, partitioned = partitioned, codes
        return cls(alphabet.astype(ids.dtype), planes.ravel(), len(ids))

    @cached_property
    def _planes(self) -> list[BitPlane]:
        return [
            BitPlane(plane, self.length)
            for plane in self.packed.reshape(-1, _plane_size_bytes(self.length))
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions without decoding the whole sequence."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def _trace(
        self, token_id: int, start: int, stop: int
    ) -> tuple[list[tuple[BitPlane, int]], np.ndarray]:
        """Return an id's bit in each plane and the range its occurrences in `start:stop` map to after the last plane."""
        codes = np.flatnonzero(self.alphabet == token_id)
        if not len(codes):
            return [], np.zeros(2, np.int64)
        shifts = reversed(range(len(self._planes)))
        path = [
            (plane, codes[0] >> shift & 1) for plane, shift in zip(self._planes, shifts)
        ]
        bounds = [start, stop]
        for plane, bit in path:
            bounds = plane.descend(bit, np.asarray(bounds))
        return path, bounds

    def count(self, token_id: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of an id in a range, using two rank queries per plane."""
        _, (lower, upper) = self._trace(
            token_id, start, self.length if stop is None else stop
        )
        return int(upper - lower)

    def locate(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order, using one select query per occurrence and plane."""
        path, bounds = self._trace(token_id, 0, self.length)
        positions = np.arange(*bounds)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full id sequence by inverting each plane's partitioning, from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        restored = np.empty_like(codes)
        for shift, plane in enumerate(reversed(self._planes)):
            codes[plane.zeros :] |= 1 << shift
            read_views = np.split(codes, [plane.zeros])
            for start in range(0, self.length, CHUNK_SIZE):
                chunk = restored[start : start + CHUNK_SIZE]
                bits = np.unpackbits(
                    plane.packed[start // 8 :], count=len(chunk), bitorder="little"
                ).view(bool)
                for bit, positions in enumerate(
                    (np.flatnonzero(~bits), np.flatnonzero(bits))
                ):
                    chunk[positions], read_views[bit] = (
                        read_views[bit][: len(positions)],
                        read_views[bit][len(positions) :],
                    )
            codes, restored = restored, codes
        return self.alphabet[codes]
