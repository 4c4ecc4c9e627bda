"""Brute-force reference implementations used to verify the library's results."""

import numpy as np

from riskgrove.boosting.trees import Model


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def log_loss_per_row(margin: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return -np.log(np.where(labels == 1, sigmoid(margin), 1 - sigmoid(margin)))


def round_to_float32(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return x.astype(np.float32).astype(float)


def find_best_split(x: np.ndarray, residuals: np.ndarray) -> tuple[int, float] | None:
    """Find the best split by testing every midpoint between adjacent values of each feature."""
    n, candidates = len(x), []
    for feature, values in enumerate(x.T):
        order = values.argsort()
        values = values[order]
        prefix_sums = residuals[order].cumsum()
        n_left = np.flatnonzero(values[:-1] < values[1:]) + 1
        mean_diff = prefix_sums[n_left - 1] / n_left - (
            prefix_sums[-1] - prefix_sums[n_left - 1]
        ) / (n - n_left)
        thresholds = (values[n_left - 1] + values[n_left]) / 2
        gains = n_left * (n - n_left) / n * mean_diff**2
        candidates.append(np.c_[gains, np.full(len(n_left), feature), thresholds])
    gains, features, thresholds = np.concatenate(candidates).T
    if gains.max(initial=0) <= 1e-12:
        return None
    best_index = np.argmax(gains >= gains.max() * (1 - 1e-9))
    return int(features[best_index]), float(thresholds[best_index])


def fit_boosted_trees(
    x: np.ndarray,
    labels: np.ndarray,
    n_rounds: int,
    learning_rate: float = 0.1,
    depth: int = 3,
):
    """Fit gradient-boosted trees and return their nodes and the final margins.

    Each node is a tuple of (tree index, node number, feature, threshold, value, row count).
    """
    x = round_to_float32(x)
    classes = np.unique(labels)
    targets = np.array([labels == label for label in classes], float)
    priors = targets.mean(axis=1, keepdims=True)
    if len(classes) == 2:
        targets = targets[1:]
        base_margins = np.log(priors[1:] / priors[0])
        damping = 1
    else:
        base_margins = np.log(priors)
        damping = 1 - 1 / len(classes)
    margins = base_margins + np.zeros_like(targets)
    nodes = []
    for round_index in range(n_rounds):
        odds = np.exp(margins)
        probabilities = odds / (1 + odds if len(classes) == 2 else odds.sum(axis=0))
        for k, (target, p) in enumerate(zip(targets, probabilities)):
            stack = [(1, np.arange(len(x)))]
            while stack:
                node_no, rows = stack.pop()
                residuals = (target - p)[rows]
                value = float(damping * residuals.sum() / (p * (1 - p))[rows].sum())
                split = (
                    find_best_split(x[rows], residuals) if node_no < 2**depth else None
                )
                tree_index = round_index * len(targets) + k
                nodes.append(
                    (tree_index, node_no, *(split or (None, None)), value, len(rows))
                )
                if split is None:
                    margins[k, rows] += learning_rate * value
                else:
                    left_mask = x[rows, split[0]] <= split[1]
                    stack += [
                        (2 * node_no, rows[left_mask]),
                        (2 * node_no + 1, rows[~left_mask]),
                    ]
    return nodes, margins


def flatten_model_nodes(model: Model) -> list[tuple]:
    """Return a model's nodes in the same format as `fit_boosted_trees`."""
    return [
        (tree_index, node_no, node.feature, node.threshold, node.value, node.rows)
        for tree_index, tree in enumerate(model.trees)
        for node_no, node in tree.items()
    ]


def rows_by_node(tree: dict, x: np.ndarray) -> dict[int, np.ndarray]:
    node_rows = {1: np.arange(len(x))}
    for node_no, node in sorted(tree.items()):
        if node.feature is not None:
            rows = node_rows[node_no]
            left_mask = round_to_float32(x[rows, node.feature]) <= node.threshold
            node_rows[2 * node_no], node_rows[2 * node_no + 1] = (
                rows[left_mask],
                rows[~left_mask],
            )
    return node_rows


def predict_margin(model: Model, x: np.ndarray) -> np.ndarray:
    """Compute the margins of a binary classifier."""
    margins = np.full(len(x), model.base_margins[0])
    for tree in model.trees:
        for node_no, rows in rows_by_node(tree, x).items():
            if tree[node_no].feature is None:
                margins[rows] += model.learning_rate * tree[node_no].value
    return margins


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(negatives))
