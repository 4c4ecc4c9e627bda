"""Hyperparameter tuning and validation for binary classifiers."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskgrove.boosting.fit import fit, fit_many
from riskgrove.boosting.params import FitRequest, Params
from riskgrove.functions import scoring
from riskgrove.functions.columns import constant_array
from riskgrove.operators.evaluation import (
    encode_binary_label,
    binary_classification_metrics,
    evaluate_models,
)
from riskgrove.operators.split import DEFAULT_SEED, assign_folds, train_test_split
from riskgrove.plans.training import prefix_metrics
from riskgrove.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from riskgrove.sources.model_files import save_model_idempotent
from riskgrove.sources.registry import stable_id
from riskgrove.sources.runs import RunRecord
from riskgrove.sources.tables import collect_bounded, create_local_df


def count_rounds_without_improvement(losses: Sequence[float], tolerance: float) -> int:
    """Count the rounds since the loss last improved on its minimum by more than `tolerance`."""
    best_loss, stalled_rounds = losses[0], 0
    for loss in losses[1:]:
        stalled_rounds = 0 if loss < best_loss - tolerance else stalled_rounds + 1
        best_loss = min(best_loss, loss)
    return stalled_rounds


def fit_with_early_stopping(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    model_folder: str,
    params: Params = Params(),
    validation_size: float = 0.1,
    patience: int = 10,
    tolerance: float = 1e-4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train until the validation loss has not improved for `patience` rounds.

    Saves the model, truncated to its best round, to `model_folder`. Returns the loss per round.
    """
    split = train_test_split(df, validation_size, seed)
    fit_result = fit(
        split.rows,
        features,
        label,
        params,
        held_out=col("split") == "test",
        should_stop=lambda result: count_rounds_without_improvement(
            result.held_out_loss, tolerance
        )
        >= patience,
    )
    losses = fit_result.held_out_loss
    best_round = losses.index(min(losses))
    save_model_idempotent(
        df.sparkSession, fit_result.model.first_rounds(best_round), model_folder
    )
    return create_local_df(
        df.sparkSession,
        (
            (round_no, split.train_rows, split.test_rows, loss, round_no == best_round)
            for round_no, loss in enumerate(losses)
        ),
        "round_no int, train_rows bigint, validation_rows bigint, "
        "validation_log_loss double, is_best boolean",
    )


def search_learning_rate(
    workspace: Workspace,
    run_id: int,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    rates: Sequence[float] = (0.05, 0.1, 0.25),
    params: Params = Params(),
    test_size: float = 0.25,
    seed: int = DEFAULT_SEED,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Fit one model per learning rate and log a run for each.

    The models are trained together on a single copy of the same split. The one with the lowest
    test loss is saved in the run folder, with ties broken by the lowest learning rate.
    """
    requests = [
        FitRequest(replace(params, learning_rate=rate)) for rate in sorted(set(rates))
    ]
    run_ids = [stable_id(run_id, request.params.learning_rate) for request in requests]
    trials, rows = range(len(requests)), []
    with workspace.recording("search_learning_rate", experiment, *run_ids) as records:
        split = train_test_split(df, test_size, seed)
        fit_results = fit_many(split.train, features, label, requests)
        scores_df = evaluate_models(
            split.test, [result.model for result in fit_results], label
        )
        scores = {
            row["model_no"]: row
            for row in collect_bounded(scores_df, len(fit_results), "models")
        }
        best_trial = min(trials, key=lambda trial: scores[trial]["log_loss"])
        save_model_idempotent(
            workspace.spark, fit_results[best_trial].model, workspace.run_folder(run_id)
        )

        for trial in trials:
            trial_params, test_scores = requests[trial].params, scores[trial]
            train_loss = fit_results[trial].train_loss[-1]
            metrics = {
                "training_log_loss": train_loss,
                **prefix_metrics("test", test_scores),
            }
            records.append(RunRecord(run_ids[trial], asdict(trial_params), metrics))
            metric_values = (
                train_loss,
                test_scores["log_loss"],
                test_scores["accuracy"],
                test_scores["roc_auc"],
            )
            split_sizes = (split.train_rows, split.test_rows)
            rows.append(
                (
                    trial_params.learning_rate,
                    *split_sizes,
                    *metric_values,
                    trial == best_trial,
                )
            )
    return create_local_df(
        workspace.spark,
        rows,
        "learning_rate double, train_rows bigint, test_rows bigint, train_log_loss double, "
        "test_log_loss double, accuracy double, roc_auc double, is_best boolean",
    )


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: Params = Params(),
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-fold cross-validation and return the metrics for each fold.

    The models are trained together on a single copy of the data. To avoid leakage, each fold is
    excluded from both the tree fitting and the feature binning of the model that scores it.
    """
    folds_df = assign_folds(df, folds, seed)
    fold_index = col("fold") - 1
    train_folds = [set(range(folds)) - {test_fold} for test_fold in range(folds)]
    requests = [FitRequest(params)] * folds
    fit_results = fit_many(
        folds_df, features, label, requests, fold_index, groups_of=train_folds
    )

    models = [result.model for result in fit_results]
    margin = scoring.predict_routed(models, fold_index)["margin"]
    scored_df = folds_df.select(
        "fold", encode_binary_label(label, models), margin.alias("margin")
    )
    train_row_counts = constant_array(
        (result.train_rows for result in fit_results), "bigint"
    )
    return binary_classification_metrics(scored_df, ["fold"]).select(
        "fold",
        train_row_counts[fold_index].alias("train_rows"),
        col("row_count").alias("test_rows"),
        "defaults",
        "accuracy",
        "log_loss",
        "roc_auc",
    )
