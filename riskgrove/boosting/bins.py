"""Discretize each feature into at most 256 bins, so that a training value fits in one byte.

Bin edges come from exact counts over all rows. Unlike a sample or a quantile sketch, these do not
depend on row order or partitioning, so a fit is reproducible and resumable. If outliers make the
initial counts too coarse, the oversized buckets are recounted at a finer resolution.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from riskgrove.boosting.trees import Tree

MAX_BINS = 256
MAX_BUCKETS = 16 * MAX_BINS
MAX_COUNTS_BYTES = 16 * MAX_BUCKETS


class ValueCounts(NamedTuple):
    """Counts of sorted float32 values, bucketed by all but their lowest `shift` bits.

    `shift` is the smallest value that gives at most MAX_BUCKETS buckets, regardless of merge order.
    """

    shift: int
    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray


def count_values(values: np.ndarray) -> ValueCounts:
    distinct, row_counts = np.unique(values, return_counts=True)
    return _coarsen_counts(ValueCounts(0, distinct, distinct, row_counts))


def merge_counts(first: ValueCounts, second: ValueCounts) -> ValueCounts:
    low, high, rows = (np.concatenate(pair) for pair in zip(first[1:], second[1:]))
    order = low.argsort(kind="stable")
    shift = max(first.shift, second.shift)
    return _coarsen_counts(ValueCounts(shift, low[order], high[order], rows[order]))


def find_oversized_buckets(counts: ValueCounts) -> ValueCounts:
    """Return the buckets that span multiple values and hold over 1/MAX_BINS of the rows.

    There are fewer than MAX_BINS of them, so recounting only their values gains at least four bits
    of resolution.
    """
    is_oversized = (counts.low < counts.high) & (
        counts.rows > counts.rows.sum() / MAX_BINS
    )
    return ValueCounts(counts.shift, *(field[is_oversized] for field in counts[1:]))


def is_in_buckets(values: np.ndarray, buckets: ValueCounts) -> np.ndarray:
    return buckets.low.searchsorted(values, "right") > buckets.high.searchsorted(
        values, "left"
    )


def refine_counts(counts: ValueCounts, refined: ValueCounts) -> ValueCounts:
    """Replace the oversized buckets in `counts` with `refined`, a recount of their values."""
    keep_mask = ~is_in_buckets(counts.low, find_oversized_buckets(counts))
    low, high, rows = (
        np.r_[old[keep_mask], new] for old, new in zip(counts[1:], refined[1:])
    )
    order = low.argsort()
    return ValueCounts(refined.shift, low[order], high[order], rows[order])


def _coarsen_counts(counts: ValueCounts) -> ValueCounts:
    bits = counts.low.view(np.uint32)
    shift = counts.shift
    while np.count_nonzero(np.diff(bits >> shift)) >= MAX_BUCKETS:
        shift += 1
    return _merge_buckets(counts._replace(shift=shift), bits >> shift)


def _merge_buckets(counts: ValueCounts, group_ids: np.ndarray) -> ValueCounts:
    starts = np.flatnonzero(np.r_[True, group_ids[1:] != group_ids[:-1]])
    high = np.maximum.reduceat(counts.high, starts)
    rows = np.add.reduceat(counts.rows, starts)
    return ValueCounts(counts.shift, counts.low[starts], high, rows)


class Bins:
    """The concatenated bins of all features, with the minimum and maximum value seen in each.

    A feature with at most `max_bins` distinct values gets one bin per value. Other features get
    equal-frequency bins as far as ties allow, provided that their counts have no oversized buckets
    (see `find_oversized_buckets`).
    """

    def __init__(self, features: Sequence[ValueCounts], max_bins: int):
        binned = []
        for counts in features:
            if len(counts.rows) > max_bins:
                middle_rank = counts.rows.cumsum() - counts.rows / 2
                counts = _merge_buckets(
                    counts, middle_rank * max_bins // counts.rows.sum()
                )
            binned.append(counts)
        sizes = [len(counts.rows) for counts in binned]
        self.starts = np.cumsum([0, *sizes])
        self.feature = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.low = np.concatenate([counts.low for counts in binned])
        self.high = np.concatenate([counts.high for counts in binned])

    def __len__(self) -> int:
        return len(self.feature)

    def span(self, feature: int) -> slice:
        return slice(self.starts[feature], self.starts[feature + 1])

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Return each training value's bin index, relative to the first bin of its feature."""
        codes = [
            self.high[self.span(f)].searchsorted(values)
            for f, values in enumerate(matrix)
        ]
        return np.array(codes, np.uint8)

    def encode_tree(self, tree: Tree) -> Tree:
        """Convert thresholds to bin indices, so encoded training rows reach the same leaves."""
        encoded = dict(tree)
        for node_id, node in tree.items():
            if node.feature is not None:
                upper_bounds = self.high[self.span(node.feature)]
                num_left_bins = int(
                    np.count_nonzero(upper_bounds <= np.float64(node.threshold))
                )
                encoded[node_id] = node._replace(threshold=num_left_bins - 1)
        return encoded

    def running_sum(self, values: np.ndarray) -> np.ndarray:
        """Return the cumulative sum of per-bin values, restarting at each feature."""
        cumulative = values.cumsum()
        return cumulative - np.r_[0, cumulative][self.starts[self.feature]]


class SharedCodes(NamedTuple):
    """Bin codes shared by several fits: one byte per value if they share bins, otherwise two.

    Each fit's code is monotonic in the value, so the sum of the codes uniquely determines them all.
    """

    joint: np.ndarray
    tables: dict[int, np.ndarray]

    @classmethod
    def of(cls, matrix: np.ndarray, bins_by_fit: Mapping[int, Bins]) -> "SharedCodes":
        codes = {bins: bins.encode(matrix) for bins in set(bins_by_fit.values())}
        joint = np.sum(list(codes.values()), axis=0, dtype=np.uint16)
        if len(codes) == 1 or not joint.size:
            return cls(joint.astype(np.uint8), {})
        tables = {
            fit_no: np.zeros((len(joint), joint.max() + 1), np.uint8)
            for fit_no in bins_by_fit
        }
        for fit_no, table in tables.items():
            np.put_along_axis(table, joint, codes[bins_by_fit[fit_no]], axis=1)
        return cls(joint, tables)

    def seen_by(self, fit_no: int) -> np.ndarray:
        """Return the given fit's bin codes, as produced by its `Bins.encode`."""
        if not self.tables:
            return self.joint
        return np.array(
            [table.take(sums) for table, sums in zip(self.tables[fit_no], self.joint)]
        )
