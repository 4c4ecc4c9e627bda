"""Find a node's best least-squares split, either among bin boundaries or among all thresholds."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, row_number

from riskgrove.boosting.bins import Bins
from riskgrove.boosting.blocks import (
    POSITIVE_RESIDUAL,
    RESIDUAL,
    ROWS,
    Blocks,
    FitState,
    read_blocks,
)

# A split's gain must exceed MIN_GAIN. Gains of at least TIE_GAIN_RATIO times the maximum are ties,
# broken by first feature and then lowest threshold, so rounding error does not affect the choice.
MIN_GAIN = 1e-12
TIE_GAIN_RATIO = 1 - 1e-9

# A node is keyed by its margin and its index among the leaves of that margin's growing tree.
NodeKey = tuple[int, int]


class Split(NamedTuple):
    """A candidate split. `left` holds the left child's row count, residual sum and weight sum."""

    feature: int
    threshold: float
    gain: float
    left: np.ndarray


class NodeHistogram:
    """One node's sums by statistic and bin, and the gain of splitting after each bin.

    Let `excess` be the left child's sum of residuals, centered on the node mean. Then the gain
    nL*nR/n * (meanL - meanR)^2 equals excess^2 * n/(nL*nR).
    """

    def __init__(self, sums: np.ndarray, bins: Bins):
        self.sums, self.bins = sums, bins
        self.total = sums[:3, bins.span(0)].sum(axis=1)
        self.rows, self.mean = self.total[ROWS], self.total[RESIDUAL] / self.total[ROWS]
        self.own_excess = sums[RESIDUAL] - self.mean * sums[ROWS]
        self.left_rows = bins.running_sum(sums[ROWS])
        self.left_excess = bins.running_sum(self.own_excess)
        can_split = (sums[ROWS] > 0) & (self.left_rows < self.rows)
        self.gains = can_split * self.left_excess**2 * self._spread(self.left_rows)

    def best_borders(self) -> np.ndarray:
        """Return the bins after which a split has the maximum gain, in tie-break order."""
        return np.flatnonzero(
            (self.gains > MIN_GAIN) & (self.gains >= TIE_GAIN_RATIO * self.gains.max())
        )

    def next_filled(self, bin_no: int) -> int:
        return bin_no + 1 + int(np.argmax(self.sums[ROWS, bin_no + 1 :] > 0))

    def sums_before(self, bin_no: int) -> np.ndarray:
        return self.sums[:3, self.bins.starts[self.bins.feature[bin_no]] : bin_no].sum(
            axis=1
        )

    def cut_after(self, bin_no: int, low: np.ndarray, high: np.ndarray) -> Split:
        """Return the split midway between this bin's max and the next non-empty bin's min."""
        threshold = (float(high[bin_no]) + float(low[self.next_filled(bin_no)])) / 2
        left = self.sums_before(bin_no) + self.sums[:3, bin_no]
        return Split(
            int(self.bins.feature[bin_no]), threshold, self.gains[bin_no], left
        )

    def bins_to_open(self) -> np.ndarray:
        """Return the bins to search by value: those that may hold a better split or adjoin the best."""
        upper_bound = self._gain_bound()
        is_candidate = (
            (self.sums[ROWS] > 1)
            & (upper_bound > MIN_GAIN)
            & (upper_bound >= TIE_GAIN_RATIO**2 * self.gains.max())
        )
        for boundary in self.best_borders():
            is_candidate[[boundary, self.next_filled(boundary)]] = True
        return np.flatnonzero(is_candidate & (self.bins.low < self.bins.high))

    def _gain_bound(self) -> np.ndarray:
        """Return an upper bound on the gain within each bin, even for residuals sorted by sign."""
        row_counts = self.sums[ROWS]
        positive_sums = self.sums[POSITIVE_RESIDUAL]
        negative_sums = self.sums[RESIDUAL] - positive_sums
        excess_before = self.left_excess - self.own_excess
        mean_offset = -self.mean * row_counts
        max_excess = excess_before + positive_sums + mean_offset.clip(min=0)
        min_excess = excess_before + negative_sums + mean_offset.clip(max=0)
        max_abs_excess = np.maximum(abs(max_excess), abs(min_excess))
        max_scale = np.maximum(
            self._spread(self.left_rows - row_counts + 1),
            self._spread(self.left_rows - 1),
        )
        # Residuals lie in [-1, 1], which caps the gain when one child has very few rows.
        return np.minimum(
            max_abs_excess**2 * max_scale, 2 * max_abs_excess * (1 + abs(self.mean))
        )

    def _spread(self, left_rows: np.ndarray) -> np.ndarray:
        return self.rows / (left_rows * (self.rows - left_rows)).clip(min=1)


def binned_splits(nodes: Mapping[NodeKey, NodeHistogram]) -> dict[NodeKey, Split]:
    """Return the best split at a bin boundary for every node that has one."""
    return {
        key: node.cut_after(boundary, node.bins.low, node.bins.high)
        for key, node in nodes.items()
        for boundary in node.best_borders()[:1]
    }


def exact_splits(
    nodes: Mapping[NodeKey, NodeHistogram], blocks: Blocks, fit_no: int, stage: FitState
) -> dict[NodeKey, Split]:
    """Return the best split among all thresholds for every node that has one.

    Gain bounds from the histograms prune most bins. Only rows in the remaining candidate bins are
    shuffled and sorted by value.
    """
    slots = [
        (key, bin_no) for key, node in nodes.items() for bin_no in node.bins_to_open()
    ]
    bin_mins = {key: stage.bins.low.copy() for key in nodes}
    bin_maxes = {key: stage.bins.high.copy() for key in nodes}
    in_bin_splits: dict[NodeKey, list[Split]] = {key: [] for key in nodes}

    slot_rows = (
        _find_best_cuts_per_slot(
            _select_candidate_bin_rows(blocks, fit_no, stage, nodes, slots)
        )
        if slots
        else []
    )
    for row in slot_rows:
        key, bin_no = slots[row["slot"]]
        if row["is_first"]:
            bin_mins[key][bin_no] = row["value"]
        if row["next_value"] is None:
            bin_maxes[key][bin_no] = row["value"]
        else:
            left = nodes[key].sums_before(bin_no) + [
                row["rows"],
                row["residual"],
                row["weight"],
            ]
            threshold = (row["value"] + row["next_value"]) / 2
            feature = int(stage.bins.feature[bin_no])
            in_bin_splits[key].append(Split(feature, threshold, row["gain"], left))

    best_splits = {}
    for key, node in nodes.items():
        boundary_splits = [
            node.cut_after(boundary, bin_mins[key], bin_maxes[key])
            for boundary in node.best_borders()
        ]
        candidates = in_bin_splits[key] + boundary_splits
        max_gain = max((split.gain for split in candidates), default=0.0)
        if max_gain > MIN_GAIN:
            tied = [
                split for split in candidates if split.gain >= TIE_GAIN_RATIO * max_gain
            ]
            best_splits[key] = min(
                tied, key=lambda split: (split.feature, split.threshold)
            )
    return best_splits


def _select_candidate_bin_rows(
    blocks: Blocks,
    fit_no: int,
    stage: FitState,
    nodes: Mapping[NodeKey, NodeHistogram],
    slots: Sequence[tuple[NodeKey, int]],
) -> DataFrame:
    """Return one row per training value in each slot (node, bin), with the sums before that bin."""
    num_margins, num_cells = (max(axis) + 1 for axis in zip(*nodes))
    slot_lookup = np.full((num_margins, num_cells + 1, len(stage.bins)), -1, np.int32)
    slot_stats = np.empty((4, len(slots)))
    for slot, (key, bin_no) in enumerate(slots):
        node = nodes[key]
        slot_lookup[key][bin_no] = slot
        rows_before = node.left_rows[bin_no] - node.sums[ROWS, bin_no]
        excess_before = node.left_excess[bin_no] - node.own_excess[bin_no]
        slot_stats[:, slot] = node.rows, node.mean, rows_before, excess_before
    features = np.unique(stage.bins.feature[[bin_no for _, bin_no in slots]])
    double_cols = [
        "value",
        "residual",
        "weight",
        "node_rows",
        "mean",
        "rows_before",
        "excess_before",
    ]

    def select_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, [fit_no]):
            if block.held_out:
                continue
            gradients = stage.gradients(block, stage.probabilities(block))
            for margin_lookup, (cell, residuals, weights) in zip(
                slot_lookup, gradients
            ):
                bin_nos = stage.bins.starts[features, None] + block.codes[features]
                slot_ids = margin_lookup[cell.clip(max=num_cells), bin_nos]
                feature_idx, row_idx = np.nonzero(slot_ids >= 0)
                slot = slot_ids[feature_idx, row_idx]
                values = block.values[features[feature_idx], row_idx]
                columns = [
                    slot,
                    values,
                    residuals[row_idx],
                    weights[row_idx],
                    *slot_stats.take(slot, axis=1),
                ]
                yield pa.record_batch(columns, names=["slot", *double_cols])

    schema = "slot int, " + ", ".join(f"{name} double" for name in double_cols)
    return blocks.table.mapInArrow(select_rows, schema)


def _find_best_cuts_per_slot(df: DataFrame) -> list[dict]:
    """Collect each slot's min value, max value and best splits with their cumulative sums."""
    slot_window = Window.partitionBy("slot").orderBy("value")
    cumulative_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = (
        df.groupBy("slot", "value", "node_rows", "mean", "rows_before", "excess_before")
        .agg(
            count("*").alias("rows"),
            *(F.sum(name).alias(name) for name in ("residual", "weight")),
        )
        .withColumns(
            {
                **{
                    name: F.sum(name).over(cumulative_window)
                    for name in ("rows", "residual", "weight")
                },
                "next_value": lead("value").over(slot_window),
                "is_first": row_number().over(slot_window) == 1,
            }
        )
    )
    gain = expr(
        """if(next_value IS NULL, 0, pow(excess_before + residual - mean * rows, 2) * node_rows
              / ((rows_before + rows) * (node_rows - rows_before - rows)))"""
    )
    is_best = (col("gain") >= TIE_GAIN_RATIO * F.max("gain").over(full_window)) & (
        col("gain") > F.max("gain").over(preceding_window)
    )
    scored_df = cumulative_df.withColumn("gain", gain).withColumn("is_best", is_best)
    return (
        scored_df.filter("is_first OR is_best OR next_value IS NULL")
        .toArrow()
        .to_pylist()
    )
