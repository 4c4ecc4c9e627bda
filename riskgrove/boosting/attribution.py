"""Per-feature effects on a binary classifier's margin, computed for one batch of rows."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from riskgrove.boosting.trees import Model, predict_leaf_ids, predict_tree


def compute_feature_contributions(model: Model, matrix: np.ndarray) -> np.ndarray:
    """Return margin contributions by row and feature, summed along each row's decision paths."""
    contributions = np.zeros((matrix.shape[1], len(model.features)))
    for tree in model.trees:
        path_contributions = np.zeros((max(tree) + 1, len(model.features)))
        for node_id in sorted(tree)[1:]:
            parent = tree[node_id // 2]
            delta = model.learning_rate * (tree[node_id].value - parent.value)
            path_contributions[node_id] = path_contributions[node_id // 2]
            path_contributions[node_id, parent.feature] += delta
        contributions += path_contributions.take(predict_leaf_ids(tree, matrix), axis=0)
    return contributions


def group_trees_by_threshold(model: Model, feature: int) -> dict[float, set[int]]:
    """Map the feature's split thresholds, in ascending order, to the indices of their trees.

    The thresholds divide the feature into intervals within which its value does not affect the
    prediction.
    """
    trees_by_threshold = defaultdict(set)
    for tree_idx, tree in enumerate(model.trees):
        for node in tree.values():
            if node.feature == feature:
                trees_by_threshold[node.threshold].add(tree_idx)
    return dict(sorted(trees_by_threshold.items()))


def iter_margins_by_interval(
    model: Model, matrix: np.ndarray, features: list[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (feature, interval, margins) with the feature set to that interval in every row.

    Between adjacent intervals, only the trees that split on their boundary are re-evaluated.
    """
    baseline_outputs = [predict_tree(tree, matrix) for tree in model.trees]
    baseline_sum = sum(baseline_outputs, np.zeros(matrix.shape[1]))
    perturbed = matrix.copy()
    for feature in features:
        trees_by_threshold = group_trees_by_threshold(model, feature)
        outputs = list(baseline_outputs)
        leaf_sum = baseline_sum.copy()
        stale_trees = set().union(*trees_by_threshold.values())
        for interval, upper_bound in enumerate([*trees_by_threshold, math.inf]):
            perturbed[feature] = upper_bound
            for tree_idx in sorted(stale_trees):
                leaf_sum -= outputs[tree_idx]
                outputs[tree_idx] = predict_tree(model.trees[tree_idx], perturbed)
                leaf_sum += outputs[tree_idx]
            yield feature, interval, model.margins_from(leaf_sum[None])
            stale_trees = trees_by_threshold.get(upper_bound, set())
        perturbed[feature] = matrix[feature]
