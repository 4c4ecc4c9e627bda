"""Content-defined anchors (minimizers) for matching identical substrings.

A window is a substring of `length` bytes. Its anchor is the `anchor_length`-byte substring inside
it with the minimum hash, the leftmost on a tie (Schleimer et al., "Winnowing", SIGMOD 2003). This
depends only on the window's bytes, so identical windows have the same anchor at the same offset.
Adjacent windows usually share an anchor and are grouped into a run.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

WINDOWS_PER_SLICE = 1 << 15

# The 64-bit golden ratio constant. It is odd, and therefore invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Windows starting in [`start`, `end`) share the anchor at `position`, with hash `anchor`."""

    start: np.ndarray
    end: np.ndarray
    position: np.ndarray
    anchor: np.ndarray


class AnchorSelector:
    def __init__(self, length: int, anchor_length: int):
        self.length = length
        self.anchor_length = anchor_length
        size = WINDOWS_PER_SLICE + length
        self._powers = np.cumprod(np.full(size + 1, HASH_BASE, np.uint64))[1:]
        self._inverses = np.cumprod(
            np.full(size, pow(HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._places = np.arange(size, dtype=np.int64)
        self._place_mask = (1 << size.bit_length()) - 1

    def __reduce__(self) -> tuple:
        return AnchorSelector, (self.length, self.anchor_length)

    def runs(self, data: bytes) -> Iterator[AnchorRuns]:
        """Yield runs that cover every window of the text exactly once, one slice at a time."""
        for offset in range(0, len(data) - self.length + 1, WINDOWS_PER_SLICE):
            chunk = np.frombuffer(
                data[offset : offset + WINDOWS_PER_SLICE + self.length - 1], np.uint8
            )
            hashes = self._hashes(chunk)
            minimizers = self._sliding_least(
                hashes & ~self._place_mask | self._places[: len(hashes)]
            )
            change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            boundaries = np.concatenate([[0], change_points, [len(minimizers)]])
            positions = minimizers[boundaries[:-1]] & self._place_mask
            boundaries += offset
            yield AnchorRuns(
                boundaries[:-1], boundaries[1:], positions + offset, hashes[positions]
            )

    def _hashes(self, chunk: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash, modulo 2**64, of every `anchor_length`-byte substring."""
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        shifted_hashes = (
            prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        )
        return (shifted_hashes * self._inverses[: len(shifted_hashes)]).view(np.int64)

    def _sliding_least(self, values: np.ndarray) -> np.ndarray:
        window_size = self.length - self.anchor_length + 1
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            values = np.minimum(values[:-step], values[step:])
            covered += step
        return values
