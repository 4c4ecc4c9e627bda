"""Refresh binary models: continue training, retrain and promote, or fit one model per group."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, isnotnull

from riskgrove.boosting.fit import fit, fit_many
from riskgrove.boosting.params import FitResult, FitRequest, Params
from riskgrove.functions.columns import column
from riskgrove.operators.evaluation import evaluate_models
from riskgrove.operators.split import DEFAULT_SEED, train_test_split
from riskgrove.plans.resumable import fit_resumable
from riskgrove.plans.training import prefix_metrics
from riskgrove.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from riskgrove.sources.catalog import MAX_MODELS, RegisteredModel
from riskgrove.sources.files import escape_path_segment
from riskgrove.sources.model_files import save_model_idempotent
from riskgrove.sources.registry import ModelRegistry
from riskgrove.sources.runs import RunRecord
from riskgrove.sources.tables import collect_bounded, create_local_df


def continue_training(
    workspace: Workspace,
    run_id: int,
    df: DataFrame,
    label: str,
    model_name: str,
    params: Params = Params(n_estimators=20),
    experiment: str = DEFAULT_EXPERIMENT,
) -> FitResult:
    """Add `params.n_estimators` boosting rounds to the latest version and register a new version."""
    with workspace.recording("continue_training", experiment, run_id) as records:
        current = _get_baseline_version(workspace.registry, model_name, run_id)
        fit_result = fit(df, current.model.features, label, params, start=current.model)
        version = workspace.registry.register(fit_result.model, model_name, run_id)
        run_params = {**fit_result.model.params, "continued_version": current.version}
        metrics = {
            "training_samples": fit_result.train_rows,
            "training_log_loss": fit_result.train_loss[-1],
            "model_version": version,
        }
        records.append(RunRecord(run_id, run_params, metrics))
    return fit_result


def retrain_and_promote(
    workspace: Workspace,
    run_id: int,
    df: DataFrame,
    label: str,
    model_name: str,
    params: Params = Params(),
    test_size: float = 0.25,
    seed: int = DEFAULT_SEED,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Fit a candidate and register it only if its holdout log loss is below the latest version's."""
    with workspace.recording("retrain_and_promote", experiment, run_id) as records:
        current = _get_baseline_version(workspace.registry, model_name, run_id)
        split = train_test_split(df, test_size, seed)
        checkpoint_dir = f"{workspace.run_folder(run_id)}/progress"
        features = current.model.features
        candidate = fit_resumable(
            split.train, features, label, params, checkpoint_dir
        ).fit.model

        evaluation_df = evaluate_models(split.test, [current.model, candidate], label)
        current_metrics, candidate_metrics = collect_bounded(
            evaluation_df.orderBy("model_no"), 2, "models"
        )
        is_promoted = candidate_metrics["log_loss"] < current_metrics["log_loss"]
        version = current.version + 1
        if is_promoted:
            version = workspace.registry.register(candidate, model_name, run_id)

        run_params = {
            **asdict(params),
            "test_size": test_size,
            "current_version": current.version,
        }
        metrics = {
            **prefix_metrics("current", current_metrics),
            **prefix_metrics("candidate", candidate_metrics),
        }
        records.append(RunRecord(run_id, run_params, metrics))
    results = [
        ("current", current.version, current_metrics, not is_promoted),
        ("candidate", version, candidate_metrics, is_promoted),
    ]
    return create_local_df(
        workspace.spark,
        (
            (
                role,
                model_version,
                row["row_count"],
                row["accuracy"],
                row["log_loss"],
                row["roc_auc"],
                is_serving,
            )
            for role, model_version, row, is_serving in results
        ),
        "role string, model_version int, test_rows bigint, accuracy double, log_loss double, "
        "roc_auc double, serving boolean",
    )


def fit_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label: str,
    output_dir: str,
    params: Params = Params(),
) -> DataFrame:
    """Fit a model per value of the string column `group_col` and save it to `<output_dir>/<value>`.

    Labels must be 0 or 1, and a group with only one class is `skipped`. Training is distributed,
    so a group does not need to fit in a single task.
    """
    counts_df = (
        df.filter(isnotnull(group_col))
        .groupBy(group_col)
        .agg(
            count("*").alias("rows"),
            count_if(column(label) == 1).alias("defaults"),
            count_if(column(label) == 0).alias("others"),
        )
    )
    group_counts = collect_bounded(counts_df, MAX_MODELS, "groups to fit")
    if any(row["defaults"] + row["others"] < row["rows"] for row in group_counts):
        raise ValueError(f"{label!r} has values other than 0 and 1")
    trainable_groups = sorted(
        row[group_col] for row in group_counts if 0 < row["defaults"] < row["rows"]
    )
    group_index_df = create_local_df(
        df.sparkSession, enumerate(trainable_groups), f"_fit_no int, {group_col} string"
    )
    # Safe to broadcast: there are at most MAX_MODELS groups.
    indexed_df = df.join(broadcast(group_index_df), group_col)
    fit_results = fit_many(
        indexed_df,
        features,
        label,
        [FitRequest(params)] * len(trainable_groups),
        col("_fit_no"),
    )

    summary_by_group = {}
    for group_name, fit_result in zip(trainable_groups, fit_results):
        save_model_idempotent(
            df.sparkSession,
            fit_result.model,
            f"{output_dir}/{escape_path_segment(group_name)}",
        )
        summary_by_group[group_name] = (
            "fitted",
            fit_result.model.base_margins[0],
            fit_result.train_loss[-1],
        )
    summary_rows = []
    for row in group_counts:
        status, base_margin, loss = summary_by_group.get(
            row[group_col], ("skipped", None, None)
        )
        summary_rows.append(
            (row[group_col], status, row["rows"], row["defaults"], base_margin, loss)
        )
    return create_local_df(
        df.sparkSession,
        summary_rows,
        f"{group_col} string, status string, train_rows bigint, defaults bigint, "
        "base_margin double, log_loss double",
    )


def _get_baseline_version(
    registry: ModelRegistry, model_name: str, run_id: int
) -> RegisteredModel:
    """Return the latest version or, if a restarted run already registered one, its predecessor."""
    run_version = registry.version_of_run(model_name, run_id)
    if run_version is None:
        return registry.get(model_name)
    return registry.get(
        model_name,
        max(
            version
            for version in registry.versions(model_name)
            if version < run_version
        ),
    )
