"""Checkpointed training, so that a new attempt resumes where the previous one stopped."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskgrove.boosting.fit import fit
from riskgrove.boosting.params import FitResult, Params
from riskgrove.sources.files import Files, generate_unique_name
from riskgrove.sources.model_files import load_model, save_model

PROGRESS_FILE = "progress.json"


class FitProgress(NamedTuple):
    """The cumulative fit result from round 0, with the 1-based attempt number of each loss."""

    fit: FitResult
    attempts: tuple[int, ...]


def fit_resumable(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: Params,
    folder: str,
    should_stop: Callable[[FitResult], bool] | None = None,
) -> FitProgress:
    """Fit a model, resuming from the latest checkpoint in `folder` if there is one.

    The final result matches that of an uninterrupted fit. `should_stop` can end an attempt early,
    for example before a timeout. Training then continues to the next checkpoint, so no completed
    round is repeated. Resuming with different parameters or training data raises an error. A fit
    that is already complete is returned from its checkpoint.
    """
    spark = df.sparkSession
    checkpoint = _load_latest_checkpoint(spark, folder, params)
    if checkpoint and checkpoint.fit.model.rounds == params.n_estimators:
        return checkpoint

    def merge_progress(current: FitResult) -> FitProgress:
        if checkpoint is None:
            return FitProgress(current, (1,) * len(current.train_loss))
        loss_matches = math.isclose(
            current.train_loss[0], checkpoint.fit.train_loss[-1], rel_tol=1e-9
        )
        if not loss_matches or current.class_rows != checkpoint.fit.class_rows:
            raise ValueError(f"the fit in {folder} was begun on other rows")
        new_losses = current.train_loss[1:]
        attempts = checkpoint.attempts + (checkpoint.attempts[-1] + 1,) * len(
            new_losses
        )
        return FitProgress(
            replace(current, train_loss=checkpoint.fit.train_loss + new_losses),
            attempts,
        )

    stop_requested, checkpointed_rounds = False, None

    def save_progress(current: FitResult) -> None:
        nonlocal checkpointed_rounds
        _save_checkpoint(spark, folder, params, merge_progress(current))
        checkpointed_rounds = current.model.rounds

    def should_stop_at_checkpoint(current: FitResult) -> bool:
        nonlocal stop_requested
        cumulative_result = merge_progress(current).fit
        stop_requested = stop_requested or (
            should_stop is not None and should_stop(cumulative_result)
        )
        return stop_requested and checkpointed_rounds == current.model.rounds

    initial_model = checkpoint.fit.model if checkpoint else None
    remaining_params = replace(
        params,
        n_estimators=params.n_estimators
        - (initial_model.rounds if initial_model else 0),
    )
    fit_result = fit(
        df,
        features,
        label,
        remaining_params,
        start=initial_model,
        should_stop=should_stop_at_checkpoint,
        on_progress=save_progress,
    )
    return merge_progress(fit_result)


def _save_checkpoint(
    spark: SparkSession, folder: str, params: Params, progress: FitProgress
) -> None:
    """Save a checkpoint, writing the progress file last as its commit marker."""
    checkpoint_path = (
        f"{folder}/{generate_unique_name(f'round-{progress.fit.model.rounds:08d}')}"
    )
    save_model(spark, progress.fit.model, checkpoint_path)
    state = {
        "params": asdict(params),
        "class_rows": progress.fit.class_rows,
        "train_loss": progress.fit.train_loss,
        "attempts": progress.attempts,
    }
    Files(spark, folder).create(
        f"{checkpoint_path}/{PROGRESS_FILE}", json.dumps(state).encode()
    )


def _load_latest_checkpoint(
    spark: SparkSession, folder: str, params: Params
) -> FitProgress | None:
    files = Files(spark, folder)
    for name in reversed(files.names(folder)):
        if name.startswith("round-") and files.exists(
            f"{folder}/{name}/{PROGRESS_FILE}"
        ):
            state = json.loads(files.read(f"{folder}/{name}/{PROGRESS_FILE}"))
            if state["params"] != asdict(params):
                raise ValueError(f"the fit in {folder} was begun with other settings")
            model = load_model(spark, f"{folder}/{name}")
            fit_result = FitResult(
                model, tuple(state["class_rows"]), tuple(state["train_loss"])
            )
            return FitProgress(fit_result, tuple(state["attempts"]))
    return None
