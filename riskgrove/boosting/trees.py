"""Regression trees and their ensemble, evaluated on one batch of rows at a time.

A batch is a matrix with one row per feature, so every comparison reads contiguous memory.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from riskgrove.functions.probability import CLIP_EPSILON

# Node IDs must fit in a byte.
MAX_DEPTH = 7


class Node(NamedTuple):
    """A tree node. `value` is the output if traversal ends here. Leaves have no feature or threshold."""

    value: float = 0.0
    feature: int | None = None
    threshold: float | None = None
    rows: int | None = None


# Nodes keyed by ID. The root is 1. A row at or below the threshold goes from n to 2n, else to 2n+1.
Tree = dict[int, Node]


def build_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack float32 columns as float64, so thresholds compare unrounded. Nulls become NaN."""
    return np.array(
        [values.to_numpy(zero_copy_only=False) for values in columns], np.float64
    )


def get_leaf_ids(tree: Tree) -> list[int]:
    return sorted(node_id for node_id, node in tree.items() if node.feature is None)


def predict_leaf_ids(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    """Return the ID of the leaf that each row reaches."""

    def traverse(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if node.feature is None:
            return np.uint8(node_id)
        left = traverse(2 * node_id)
        right = traverse(2 * node_id + 1)
        goes_right = (matrix[node.feature] > node.threshold).view(np.uint8)
        # Branchless selection is several times faster than np.where on unpredictable conditions.
        return left ^ (goes_right * (left ^ right))

    return traverse(1) if len(tree) > 1 else np.ones(matrix.shape[1], np.uint8)


def predict_tree(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    values = np.zeros(max(tree) + 1)
    values[list(tree)] = [node.value for node in tree.values()]
    # Every ID is in range; `wrap` is only used to skip the slower bounds check.
    return values.take(predict_leaf_ids(tree, matrix), mode="wrap")


def add_tree_outputs(
    leaf_sums: np.ndarray, trees: Sequence[Tree], matrix: np.ndarray
) -> np.ndarray:
    """Return `leaf_sums` (one row per margin) plus the outputs of complete rounds of `trees`."""
    leaf_sums = leaf_sums.copy()
    for index, tree in enumerate(trees):
        leaf_sums[index % len(leaf_sums)] += predict_tree(tree, matrix)
    return leaf_sums


def class_probabilities(margins: np.ndarray) -> np.ndarray:
    """Return one row of probabilities per class: sigmoid for one margin, softmax for several."""
    if len(margins) == 1:
        with np.errstate(over="ignore"):
            positive_prob = 1.0 / (1.0 + np.exp(-margins))
        return np.concatenate([1.0 - positive_prob, positive_prob])
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def predict_classes(margins: np.ndarray) -> np.ndarray:
    """Return the index of each row's most probable class. Ties go to the lowest index."""
    return (margins[0] > 0 if len(margins) == 1 else margins.argmax(axis=0)).astype(
        np.int32
    )


def total_loss(probabilities: np.ndarray, targets: np.ndarray) -> float:
    """Return the log loss summed over all rows, where `targets` holds the true class indices."""
    true_class_probs = sum(
        probs * (targets == index) for index, probs in enumerate(probabilities)
    )
    return -float(
        np.log(np.clip(true_class_probs, CLIP_EPSILON, 1 - CLIP_EPSILON)).sum()
    )


@dataclass(frozen=True)
class Model:
    """A fitted ensemble. Binary models have one margin; multiclass models have one per class.

    `trees` is ordered by round, then by margin. Each margin is its base margin plus
    `learning_rate` times the sum of its trees' outputs.
    """

    features: tuple[str, ...]
    classes: tuple
    base_margins: tuple[float, ...]
    learning_rate: float
    trees: tuple[Tree, ...] = ()
    class_type: str = "string"
    params: Mapping[str, Any] = field(default_factory=dict)

    @property
    def rounds(self) -> int:
        return len(self.trees) // len(self.base_margins)

    @property
    def is_binary(self) -> bool:
        return len(self.classes) == 2

    def first_rounds(self, rounds: int) -> "Model":
        """Return the model truncated to its first `rounds` boosting rounds."""
        return replace(self, trees=self.trees[: rounds * len(self.base_margins)])

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        initial_sums = np.zeros((len(self.base_margins), matrix.shape[1]))
        return self.margins_from(add_tree_outputs(initial_sums, self.trees, matrix))

    def margins_from(self, leaf_sums: np.ndarray) -> np.ndarray:
        return np.array(self.base_margins)[:, None] + self.learning_rate * leaf_sums

    def node_records(self) -> Iterator[dict[str, Any]]:
        """Yield one flat record per tree node. The inverse of `trees_from_records`."""
        for index, tree in enumerate(self.trees):
            round_index, margin_no = divmod(index, len(self.base_margins))
            for node_id, node in sorted(tree.items()):
                yield {
                    "round_no": round_index + 1,
                    "margin_no": margin_no,
                    "node_no": node_id,
                    "feature": (
                        None if node.feature is None else self.features[node.feature]
                    ),
                    "threshold": node.threshold,
                    "node_value": node.value,
                    "row_count": node.rows,
                }


def trees_from_records(
    records: Sequence[Mapping], features: Sequence[str]
) -> tuple[Tree, ...]:
    """Rebuild a model's trees from node records. A node missing a feature or threshold is a leaf."""
    feature_indices = {name: index for index, name in enumerate(features)}
    trees: dict[tuple[int, int], Tree] = {}
    for record in sorted(records, key=lambda record: record["node_no"]):
        tree = trees.setdefault((record["round_no"], record["margin_no"]), {})
        node = Node(record["node_value"], rows=record.get("row_count"))
        if record["feature"] is not None and record["threshold"] is not None:
            node = node._replace(
                feature=feature_indices[record["feature"]],
                threshold=record["threshold"],
            )
        node_id = record["node_no"]
        if node_id == 1 or tree.get(node_id // 2, Node()).feature is not None:
            tree[node_id] = node
    return tuple(trees[key] for key in sorted(trees))
