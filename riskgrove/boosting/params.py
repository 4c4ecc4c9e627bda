"""Hyperparameters and the request and result types for training."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from riskgrove.boosting.bins import MAX_BINS
from riskgrove.boosting.trees import MAX_DEPTH, Model

METHODS = ("staggered", "greedy", "exact")

# Leaves of concurrently growing trees combine into 8 cells at this depth, but 64 at the next.
MAX_STAGGERED_DEPTH = 3


@dataclass(frozen=True)
class Params:
    """Training hyperparameters. All methods use every row and an exact Newton step for each leaf.

    The methods differ in how they find splits, and therefore in the number of passes per round:

    - `exact` finds the best of all thresholds: up to two passes and a small shuffle per level.
    - `greedy` finds the best bin boundary: one pass per level. It is equivalent to `exact` when no
      feature has more than `max_bins` distinct values.
    - `staggered` starts a round's trees while the previous two rounds' trees are still growing.
      Their upper splits use residuals that estimate the effect of the unfinished trees. It takes
      one pass per round and reaches about the same loss as `greedy`. Above depth 3, `method` is
      overwritten with `greedy`, so models and runs record the method actually used.
    """

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    max_bins: int = MAX_BINS
    method: str = "staggered"

    def __post_init__(self) -> None:
        if self.n_estimators < 1:
            raise ValueError(
                f"n_estimators must be at least 1, not {self.n_estimators}"
            )
        if not 0 < self.learning_rate < math.inf:
            raise ValueError(
                f"learning_rate must be positive, not {self.learning_rate}"
            )
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must be from 1 to {MAX_DEPTH}, not {self.max_depth}"
            )
        if not 2 <= self.max_bins <= MAX_BINS:
            raise ValueError(
                f"max_bins must be from 2 to {MAX_BINS}, not {self.max_bins}"
            )
        if self.method not in METHODS:
            raise ValueError(
                f"method must be one of {', '.join(METHODS)}, not {self.method!r}"
            )
        if self.method == "staggered" and self.max_depth > MAX_STAGGERED_DEPTH:
            object.__setattr__(self, "method", "greedy")


@dataclass(frozen=True)
class FitResult:
    """A model, its training row count per class, and the mean log loss after each added round.

    Each loss history starts with the loss of the initial model. `held_out_loss` is empty if no rows
    were held out.
    """

    model: Model
    class_rows: tuple[int, ...]
    train_loss: tuple[float, ...] = ()
    held_out_loss: tuple[float, ...] = ()

    @property
    def train_rows(self) -> int:
        return sum(self.class_rows)


@dataclass(frozen=True)
class FitRequest:
    """The configuration for training one model.

    `start` is an optional warm-start model: rounds are added at its learning rate, and its classes
    map to the sorted labels. `should_stop` is an early-stopping callback, called after every round.
    `on_progress` is called at the rounds from which resuming would reproduce this fit exactly.
    """

    params: Params = Params()
    start: Model | None = None
    should_stop: Callable[[FitResult], bool] | None = None
    on_progress: Callable[[FitResult], None] | None = None
