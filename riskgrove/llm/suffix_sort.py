"""Suffix merge sort that compares by hash and then verifies the order against the raw bytes.

Two suffixes are compared by binary search over the polynomial hashes of their prefixes, which finds
their longest common prefix (LCP) in logarithmic time. The next byte determines the order. All
comparisons within a merge step are vectorised.
"""

import random

import numpy as np

MODULUS = 2**31 - 1
MAX_ATTEMPTS = 32


class HashedSuffixes:
    """Suffixes stored as rows of a byte matrix, with `lengths` giving the valid bytes per row."""

    def __init__(self, text: np.ndarray, lengths: np.ndarray, base: int, modulus: int):
        self.text = text
        self.lengths = lengths
        self.modulus = modulus
        powers = np.array(
            [pow(base, exponent, modulus) for exponent in range(text.shape[1])]
        )
        self.prefixes = np.zeros((len(text), text.shape[1] + 1), np.int64)
        np.cumsum(text * powers, axis=1, out=self.prefixes[:, 1:])

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, based on prefix hashes."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.lengths[a], self.lengths[b])
        for _ in range(self.text.shape[1].bit_length()):
            middle = (low + high + 1) >> 1
            hashes_match = (
                self.prefixes[a, middle] - self.prefixes[b, middle]
            ) % self.modulus == 0
            low = np.where(hashes_match, middle, low)
            high = np.where(hashes_match, high, middle - 1)
        return low

    def true_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each pair by comparing bytes, in linear time."""
        prefix_matches = np.logical_and.accumulate(self.text[a] == self.text[b], axis=1)
        return np.minimum(
            prefix_matches.sum(axis=1), np.minimum(self.lengths[a], self.lengths[b])
        )

    def precedes(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether `a` sorts before `b`. Prefixes sort first, and ties keep input order."""
        byte_a = self._byte_at(a, lcp)
        byte_b = self._byte_at(b, lcp)
        return np.where(byte_a == byte_b, a < b, byte_a < byte_b)

    def _byte_at(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        byte_values = self.text[
            rows, np.minimum(offsets, self.text.shape[1] - 1)
        ].astype(np.int16)
        return np.where(offsets < self.lengths[rows], byte_values, -1)


def sort_suffixes(
    text: np.ndarray, lengths: np.ndarray, buckets: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (bytes each entry shares with the previous one).

    Row `i` of `text` holds a suffix of `lengths[i]` bytes. `buckets` must be sorted. Suffixes are
    ordered within each bucket, and the first entry of a bucket has an LCP of 0. Adjacent entries
    are verified byte by byte. If a hash collision corrupted the result, the sort is retried with a
    different base.
    """
    non_first_indices = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
    for attempt in range(MAX_ATTEMPTS):
        base = random.Random(attempt).randrange(2, modulus)
        suffixes = HashedSuffixes(text, lengths, base, modulus)
        order = _merge_sort(suffixes, buckets)
        a = order[non_first_indices - 1]
        b = order[non_first_indices]
        lcp_array = np.zeros(len(order), np.int64)
        lcp_array[non_first_indices] = lcp = suffixes.extension(a, b)
        is_verified = lcp == suffixes.true_extension(a, b)
        if (is_verified & suffixes.precedes(a, b, lcp)).all():
            return order, lcp_array
    raise RuntimeError(f"suffix hashes collided under {MAX_ATTEMPTS} different bases")


def _merge_sort(suffixes: HashedSuffixes, buckets: np.ndarray) -> np.ndarray:
    """Merge sort each bucket bottom-up, positioning each entry by its rank in the paired run."""
    positions = np.arange(len(buckets))
    bucket_start, bucket_end = (
        np.searchsorted(buckets, buckets, side) for side in ("left", "right")
    )
    order, width = positions.copy(), 1
    while len(
        positions := positions[bucket_end[positions] - bucket_start[positions] > width]
    ):
        run, offset = np.divmod(positions - bucket_start[positions], width)
        paired_start = np.minimum(
            bucket_start[positions] + (run ^ 1) * width, bucket_end[positions]
        )
        entries = order[positions]
        low = paired_start.copy()
        high = np.minimum(paired_start + width, bucket_end[positions])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            a, b = order[middle], entries[active]
            is_before = suffixes.precedes(a, b, suffixes.extension(a, b))
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        order[
            bucket_start[positions] + (run & ~1) * width + offset + low - paired_start
        ] = entries
        width *= 2
    return order
