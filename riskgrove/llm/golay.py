"""Fuzzy-match blocking keys for 64-bit fingerprints, based on the perfect Golay (23, 12, 7) code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, whose 12 message bits form
the word's index. A word's nearby indices are its own index and those of its one-bit neighbours,
giving one or six distinct values (Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme
for a Fault-Tolerant Indexing", 2000). Words at distance 2 share a neighbour, and therefore a nearby
index.

Each fingerprint is split into three segments. For a pair at distance 3 there are two cases:

- One segment is identical and the next one (wrapping around) differs in at most two bits. The pair
  matches on a key combining the bits of the first segment with a nearby index of the second.
- Each segment differs in exactly one bit, so the fingerprints have opposite parity. In each
  segment, one fingerprint's own index is a nearby index of the other. The pair matches on a key of
  three indices, where even-parity fingerprints vary the first and odd-parity ones the other two.

This produces about 33 keys per fingerprint, each 33 to 36 bits long.
"""

from functools import reduce
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
MAX_NEARBY_CODEWORDS = 6
SEGMENT_BITS = (21, 21, 22)

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

# Candidate values for one key component, with one row per fingerprint, padded with -1.
Choices = np.ndarray


class GolayCode:
    """Syndrome decoder that uses a word's polynomial remainder to look up its error pattern."""

    def __init__(self):
        bit_masks = [1 << position for position in range(WORD_BITS)]
        error_patterns = [
            sum(masks)
            for weight in range(4)
            for masks in combinations(bit_masks, weight)
        ]
        self._checks = np.array(
            [_compute_syndrome(i << CHECK_BITS) for i in range(1 << INDEX_BITS)]
        )
        self._errors = np.array(sorted(error_patterns, key=_compute_syndrome))

        # The code is linear, so the XOR offsets to nearby codewords depend only on the syndrome.
        self._steps = np.full((len(self._errors), MAX_NEARBY_CODEWORDS), -1)
        neighbours = np.arange(len(self._errors))[:, None] ^ np.array([0, *bit_masks])
        for syndrome, indices in enumerate(map(np.unique, self.index(neighbours))):
            self._steps[syndrome, : len(indices)] = indices

    def index(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (words ^ self._errors[self._syndrome(words)]) >> CHECK_BITS

    def nearby(self, words: np.ndarray) -> Choices:
        offsets = self._steps[self._syndrome(words)]
        return np.where(offsets < 0, -1, (words >> CHECK_BITS)[:, None] ^ offsets)

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of blocking keys and their fingerprints.

        Fingerprints within `MAX_DISTANCE` bits of each other share at least one key.
        """
        starts = np.cumsum([0, *SEGMENT_BITS])
        segments = [
            fingerprints >> start & (1 << size) - 1
            for start, size in zip(starts, SEGMENT_BITS)
        ]
        words = [
            segment << WORD_BITS - size for segment, size in zip(segments, SEGMENT_BITS)
        ]
        own_indices = [self.index(word)[:, None] for word in words]
        nearby_indices = [self.nearby(word) for word in words]
        odd_parity = (np.bitwise_count(fingerprints.view(np.uint64)) % 2 == 1)[:, None]

        key_families = [
            (i, [segments[i][:, None], nearby_indices[(i + 1) % 3]]) for i in range(3)
        ]
        key_families.append(
            (
                3,
                [
                    np.where(odd_parity, -1, nearby_indices[0]),
                    own_indices[1],
                    own_indices[2],
                ],
            )
        )
        key_families.append(
            (
                3,
                [
                    np.where(odd_parity, own_indices[0], -1),
                    nearby_indices[1],
                    nearby_indices[2],
                ],
            )
        )
        keys = np.hstack(
            [reduce(_append_indices, parts) << 2 | tag for tag, parts in key_families]
        )
        rows, columns = np.nonzero(keys >= 0)
        return keys[rows, columns], fingerprints[rows]

    def _syndrome(self, words: np.ndarray) -> np.ndarray:
        return self._checks[words >> CHECK_BITS] ^ words & (1 << CHECK_BITS) - 1


def _compute_syndrome(word: int) -> int:
    while word >> CHECK_BITS:
        word ^= (
            GENERATOR_POLYNOMIAL
            << word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


def _append_indices(heads: Choices, indices: Choices) -> Choices:
    """Append every index to every key prefix, per row. Padding in either gives a negative value."""
    combined = heads[:, :, None] << INDEX_BITS | indices[:, None, :]
    return combined.reshape(len(heads), heads.shape[1] * indices.shape[1])
