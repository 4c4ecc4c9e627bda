"""Longest common subsequence (LCS) in linear space (Hirschberg, CACM 1975)."""

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(
    first: Sequence[int], second: Sequence[int]
) -> list[int]:
    """Return the ascending indices in `first` of a longest common subsequence with `second`."""
    common = set(first).intersection(second)
    if not common:
        return []
    positions = [position for position, value in enumerate(first) if value in common]
    a = np.array([first[position] for position in positions])
    b = np.array([value for value in second if value in common])
    return [positions[index] for index in _hirschberg_align(a, b, 0)]


def _hirschberg_align(a: np.ndarray, b: np.ndarray, offset: int) -> list[int]:
    """Match the common prefix and suffix, then recurse on halves of `a` and the best split of `b`."""
    prefix_len = _common_prefix_length(a, b)
    suffix_len = _common_prefix_length(a[prefix_len:][::-1], b[prefix_len:][::-1])
    start = offset + prefix_len
    end = offset + len(a) - suffix_len
    a = a[prefix_len : len(a) - suffix_len]
    b = b[prefix_len : len(b) - suffix_len]
    if not len(a) or not len(b):
        inner_matches = []
    elif len(a) == 1:
        inner_matches = [start] if a[0] in b else []
    else:
        mid = len(a) // 2
        split = np.argmax(
            _compute_lcs_lengths(a[:mid], b)
            + _compute_lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
        )
        inner_matches = _hirschberg_align(
            a[:mid], b[:split], start
        ) + _hirschberg_align(a[mid:], b[split:], start + mid)
    return [*range(offset, start), *inner_matches, *range(end, end + suffix_len)]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    return int(np.argmin(np.append(a[:size] == b[:size], False)))


def _compute_lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the LCS length of `a` and each prefix of `b`."""
    row = np.zeros(len(b) + 1, np.int32)
    for value in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == value)))
    return row
