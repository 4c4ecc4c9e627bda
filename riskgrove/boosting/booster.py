"""Training state of one fit between passes over the data (Friedman's TreeBoost for log loss)."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np

from riskgrove.boosting.bins import Bins
from riskgrove.boosting.blocks import RESIDUAL, ROWS, WEIGHT, FitState, PassTotals
from riskgrove.boosting.params import FitResult, FitRequest
from riskgrove.boosting.splits import NodeHistogram, NodeKey, Split
from riskgrove.boosting.trees import Node, Tree, get_leaf_ids

# Rounds per segment. A segment ends with all trees complete and the stored leaf sums updated.
SEGMENT_ROUNDS = 20

# A node whose weights sum to less than this outputs 0.
MIN_WEIGHT = 1e-150

SplitSearch = Callable[[Mapping[NodeKey, NodeHistogram]], Mapping[NodeKey, Split]]


@dataclass
class GrowingRound:
    trees: list[Tree]
    depth: int = 0


@dataclass(frozen=True)
class GrowthState:
    """A fit's unfinished rounds and the state a task needs to grow their trees by one level."""

    rounds: list[GrowingRound]
    bins: Bins
    learning_rate: float
    classes: int

    def by_margin(self) -> list[tuple[Tree, ...]]:
        return list(zip(*(growing_round.trees for growing_round in self.rounds)))

    def deepened(
        self, histograms: list[np.ndarray], find_splits: SplitSearch
    ) -> list[GrowingRound]:
        """Return the rounds grown by one level, using the histograms from a pass over their trees."""
        # Reshape to one axis per growing tree, between the plane and bin axes.
        joint_histograms = [
            sums.reshape(
                len(sums), *(len(get_leaf_ids(tree)) for tree in trees), -1
            ).copy()
            for sums, trees in zip(histograms, self.by_margin())
        ]
        rounds = [
            GrowingRound(list(growing_round.trees), growing_round.depth)
            for growing_round in self.rounds
        ]
        for axis, growing_round in enumerate(rounds, start=1):
            self._deepen(growing_round, joint_histograms, axis, find_splits)
        return rounds

    def _deepen(
        self,
        growing_round: GrowingRound,
        joint_histograms: list[np.ndarray],
        axis: int,
        find_splits: SplitSearch,
    ) -> None:
        """Add a level to one round's trees, whose leaves are indexed by `axis` of the histograms."""
        other_axes = tuple(
            other for other in range(1, joint_histograms[0].ndim - 1) if other != axis
        )
        candidate_leaves: dict[NodeKey, NodeHistogram] = {}
        leaf_sums: list[list[np.ndarray]] = []
        for margin, tree in enumerate(growing_round.trees):
            sums_by_leaf = joint_histograms[margin].sum(axis=other_axes).swapaxes(0, 1)
            histograms = [NodeHistogram(sums, self.bins) for sums in sums_by_leaf]
            leaf_sums.append([histogram.total for histogram in histograms])
            self._anticipate(joint_histograms[margin], axis, leaf_sums[margin])
            for leaf_idx, node_id in enumerate(get_leaf_ids(tree)):
                # Skip leaves above the deepest level: an earlier pass found no split for them.
                if node_id >= 2**growing_round.depth:
                    candidate_leaves[margin, leaf_idx] = histograms[leaf_idx]

        splits = find_splits(candidate_leaves)
        growing_round.depth += 1
        for margin, (tree, sums) in enumerate(zip(growing_round.trees, leaf_sums)):
            tree_splits = [
                splits.get((margin, leaf_idx)) for leaf_idx in range(len(sums))
            ]
            growing_round.trees[margin] = self._grown(tree, sums, tree_splits)

    def _anticipate(
        self, joint_histogram: np.ndarray, axis: int, leaf_sums: list[np.ndarray]
    ) -> None:
        """Subtract a first-order estimate of this tree's effect from the residuals, in place.

        This keeps later trees from repeating the splits that earlier trees have already chosen.
        """
        steps = np.array([self._newton_step(sums) for sums in leaf_sums])
        steps = steps.reshape(-1, *[1] * (joint_histogram.ndim - axis - 1))
        joint_histogram[RESIDUAL] -= (
            self.learning_rate * steps * joint_histogram[WEIGHT]
        )

    def _grown(
        self, tree: Tree, leaf_sums: list[np.ndarray], splits: list[Split | None]
    ) -> Tree:
        """Return the tree with `splits` applied and all node values and row counts recomputed."""
        tree, node_sums = dict(tree), {}
        for node_id, total, split in zip(get_leaf_ids(tree), leaf_sums, splits):
            node_sums[node_id] = total
            if split is not None:
                tree[node_id] = Node(feature=split.feature, threshold=split.threshold)
                tree[2 * node_id] = tree[2 * node_id + 1] = Node()
                node_sums[2 * node_id], node_sums[2 * node_id + 1] = (
                    split.left,
                    total - split.left,
                )
        for node_id in sorted(tree.keys() - node_sums.keys(), reverse=True):
            node_sums[node_id] = node_sums[2 * node_id] + node_sums[2 * node_id + 1]
        return {
            node_id: node._replace(
                value=self._newton_step(node_sums[node_id]),
                rows=int(node_sums[node_id][ROWS]),
            )
            for node_id, node in sorted(tree.items())
        }

    def _newton_step(self, sums: np.ndarray) -> float:
        if sums[WEIGHT] < MIN_WEIGHT:
            return 0.0
        damping = 1.0 if self.classes == 2 else (self.classes - 1) / self.classes
        return float(damping * sums[RESIDUAL] / sums[WEIGHT])


class Booster:
    """Grows every unfinished tree by one level per pass, using that pass's totals."""

    def __init__(
        self, request: FitRequest, start: FitResult, bins: Bins, held_out_rows: int
    ):
        self.fit = start
        self.done = False
        self._request = request
        self._params = request.params
        self._bins = bins
        self._held_out_rows = held_out_rows
        self._first_round = self._stored_rounds = start.model.rounds
        self._last_round = self._first_round + self._params.n_estimators
        self._growing: list[GrowingRound] = []

    @property
    def growth(self) -> GrowthState:
        model = self.fit.model
        return GrowthState(
            self._growing, self._bins, model.learning_rate, len(model.classes)
        )

    def next_stage(self) -> FitState | None:
        """Return the state for the next pass, or None if the fit or its segment is complete."""
        if self.done:
            return None
        segment_end = min(self._stored_rounds + SEGMENT_ROUNDS, self._last_round)
        if (
            self.fit.model.rounds + len(self._growing) < segment_end
            and self._has_room()
        ):
            self._growing.append(
                GrowingRound([{1: Node()} for _ in self.fit.model.base_margins])
            )
        needs_final_loss = self.fit.model.rounds == self._last_round
        return self._stage() if self._growing or needs_final_loss else None

    def end_segment(self) -> FitState:
        """Return the state with the trees to add to the stored leaf sums, and mark them as added."""
        state = self._stage()
        self._stored_rounds = self.fit.model.rounds
        return state

    def absorb(
        self,
        totals: PassTotals,
        grown_rounds: list[GrowingRound] | None,
        find_splits: SplitSearch,
    ) -> None:
        """Update the fit with the results of the pass requested by `next_stage`.

        `grown_rounds` holds the rounds grown by one level. If it is None, they are grown here using
        `find_splits`.
        """
        if len(self.fit.train_loss) == self.fit.model.rounds - self._first_round:
            self._record_loss(totals)
        if self.done:
            return
        self._growing = (
            self.growth.deepened(totals.histograms, find_splits)
            if grown_rounds is None
            else grown_rounds
        )
        if self._growing[0].depth == self._params.max_depth:
            trees = (*self.fit.model.trees, *self._growing.pop(0).trees)
            self.fit = replace(self.fit, model=replace(self.fit.model, trees=trees))

    def _has_room(self) -> bool:
        return not self._growing or self._params.method == "staggered"

    def _stage(self) -> FitState:
        model = self.fit.model
        delta_model = replace(
            model, trees=model.trees[self._stored_rounds * len(model.base_margins) :]
        )
        return FitState(
            delta_model,
            self._bins,
            self._params.method == "exact",
            self.growth.by_margin(),
        )

    def _record_loss(self, totals: PassTotals) -> None:
        fit, request = self.fit, self._request
        held_out_loss = (
            (totals.held_out_loss / self._held_out_rows,) if self._held_out_rows else ()
        )
        self.fit = fit = replace(
            fit,
            train_loss=(*fit.train_loss, totals.train_loss / fit.train_rows),
            held_out_loss=fit.held_out_loss + held_out_loss,
        )
        num_rounds = fit.model.rounds
        is_resumable = num_rounds in (self._stored_rounds, self._last_round)
        if request.on_progress and is_resumable and num_rounds > self._first_round:
            request.on_progress(fit)
        stop_requested = request.should_stop is not None and request.should_stop(fit)
        self.done = stop_requested or num_rounds == self._last_round
