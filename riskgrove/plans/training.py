"""Train a model from CSV files or a table, evaluate it on a test set, and register it."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from riskgrove.boosting.params import FitResult, Params
from riskgrove.boosting.trees import Model
from riskgrove.functions.columns import all_finite, column, quoted
from riskgrove.operators.assessment import ModelEvaluation
from riskgrove.operators.classification import full_report
from riskgrove.operators.csv_checks import validate_lines
from riskgrove.operators.features import validate_training_schema
from riskgrove.operators.split import DEFAULT_SEED, train_test_split
from riskgrove.plans.resumable import fit_resumable
from riskgrove.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from riskgrove.schema import ACCOUNT_COLUMNS, DEFAULTS_MODEL, KEY, TrainingColumns
from riskgrove.sources.csv_read import CsvFiles, read_split_folders
from riskgrove.sources.files import escape_path_segment
from riskgrove.sources.model_files import has_model, save_model_idempotent
from riskgrove.sources.runs import RunRecord
from riskgrove.sources.scratch import checkpoint, materialize
from riskgrove.sources.tables import collect_bounded

RECORDED_METRICS = ("accuracy", "precision", "recall", "f1", "log_loss", "roc_auc")


class TrainingResult(NamedTuple):
    """The fit result, registered model version, evaluation by `split`, and logged metrics."""

    fit: FitResult
    version: int
    assessment: ModelEvaluation
    metrics: Mapping[str, float | None]

    @property
    def report(self) -> DataFrame:
        """The classification report for the test set."""
        return full_report(self.assessment.cells.filter(col("split") == "test"))

    def report_with(self, **counts: str) -> DataFrame:
        """Return the report with extra count columns, given as `column_name=metric_name`."""
        count_columns = {
            name: lit(self.metrics[key]).cast("bigint") for name, key in counts.items()
        }
        return self.report.withColumns(count_columns)


def train(
    workspace: Workspace,
    run_id: int,
    train_data: str,
    test_data: str,
    model: str,
    registered_model_name: str = DEFAULTS_MODEL,
    params: Params = Params(),
    columns: TrainingColumns = ACCOUNT_COLUMNS,
    experiment: str = DEFAULT_EXPERIMENT,
) -> TrainingResult:
    """Fit on `train_data`, evaluate on `test_data`, register the model, and save it to `model`.

    Invalid lines, including those with a label other than 0 or 1, are quarantined. Rerunning with
    the same `run_id` resumes training and does not register a duplicate version.
    """
    with workspace.recording("train", experiment, run_id) as records:
        is_restart = (
            workspace.registry.version_of_run(registered_model_name, run_id) is not None
        )
        if has_model(workspace.spark, model) and not is_restart:
            raise FileExistsError(f"{model} already holds the model of another run")
        files = read_split_folders(workspace.spark, train_data, test_data)
        valid_df = _select_valid_rows(
            _parse_and_quarantine_lines(workspace, run_id, files, columns),
            columns,
            "split",
        )
        job = _TrainingJob(workspace, run_id, records, registered_model_name, model)
        return _fit_and_publish(
            job, valid_df, columns.features, columns.label, params, {}, {}
        )


def train_end_to_end(
    workspace: Workspace,
    run_id: int,
    data: CsvFiles,
    registered_model_name: str = DEFAULTS_MODEL,
    test_train_ratio: float = 0.25,
    params: Params = Params(),
    seed: int = DEFAULT_SEED,
    columns: TrainingColumns = ACCOUNT_COLUMNS,
    experiment: str = DEFAULT_EXPERIMENT,
) -> TrainingResult:
    """Like `train`, but read the raw exports and split their valid rows into train and test sets.

    The model is saved under its registered name in the run folder.
    """
    with workspace.recording("train_end_to_end", experiment, run_id) as records:
        lines_df = _parse_and_quarantine_lines(workspace, run_id, data, columns, KEY)
        split = train_test_split(
            _select_valid_rows(lines_df, columns, KEY), test_train_ratio, seed
        )
        is_data_row = isnull("reason") | col("reason").isin("bad_feature", "bad_label")
        return _fit_and_publish(
            _TrainingJob(workspace, run_id, records, registered_model_name),
            split.rows,
            columns.features,
            columns.label,
            params,
            settings={"test_train_ratio": test_train_ratio, "seed": seed},
            counts={"num_samples": lines_df.filter(is_data_row).count()},
        )


def train_on_table(
    workspace: Workspace,
    run_id: int,
    df: DataFrame,
    label: str,
    registered_model_name: str,
    test_train_ratio: float = 0.25,
    params: Params = Params(),
    seed: int = DEFAULT_SEED,
    features: Sequence[str] | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
) -> TrainingResult:
    """Like `train_end_to_end`, but train on a typed DataFrame with a binary or multiclass label.

    `features` defaults to all columns except the label and the first column (the row key). Rows
    with a null label or a non-finite feature are quarantined; any non-null label is accepted.
    """
    with workspace.recording("train_on_table", experiment, run_id) as records:
        features = features or [name for name in df.columns[1:] if name != label]
        validate_training_schema(df, features, label)
        reason = when(~all_finite(features).eqNullSafe(True), "bad_feature")
        reason = reason.when(column(label).isNull(), "bad_label")
        validated_df = df.select(reason.alias("reason"), struct("*").alias("row"))
        workspace.quarantine(run_id).replace(validated_df.filter(isnotnull("reason")))

        valid_df = df.filter(reason.isNull()).select(*map(quoted, [*features, label]))
        return _fit_and_publish(
            _TrainingJob(workspace, run_id, records, registered_model_name),
            train_test_split(valid_df, test_train_ratio, seed).rows,
            features,
            label,
            params,
            settings={
                "label": label,
                "test_train_ratio": test_train_ratio,
                "seed": seed,
            },
            counts={},
        )


def fit_and_record(
    workspace: Workspace,
    run_id: int,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: Params = Params(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> tuple[Model, DataFrame]:
    """Fit on the full DataFrame and log the model, metrics and artifacts to the run.

    Returns the model and its `ModelEvaluation.scores` on the training data.
    """
    with workspace.recording("fit", experiment, run_id) as records:
        run_folder = workspace.run_folder(run_id)
        model = fit_resumable(
            df, features, label, params, f"{run_folder}/progress"
        ).fit.model
        evaluation = ModelEvaluation(df, model, label)
        scores_df = checkpoint(evaluation.scores())
        save_model_idempotent(workspace.spark, model, run_folder)
        workspace.artifacts(run_id).replace(evaluation.artifacts())
        metrics = prefix_metrics("training", scores_df.first().asDict())
        records.append(
            RunRecord(
                run_id, asdict(params), {"num_features": len(features), **metrics}
            )
        )
    return model, scores_df


def prefix_metrics(prefix: str, scores: Mapping[str, Any]) -> dict[str, float | None]:
    """Map a row of scores to prefixed run metric names, such as `training_roc_auc`."""
    metrics = {f"{prefix}_{name}": scores.get(name) for name in RECORDED_METRICS}
    return {f"{prefix}_samples": scores.get("row_count", 0), **metrics}


class _TrainingJob(NamedTuple):
    """Training run context. `model_folder` defaults to `<run folder>/<model name>`."""

    workspace: Workspace
    run_id: int
    records: list[RunRecord]
    model_name: str
    model_folder: str | None = None


def _parse_and_quarantine_lines(
    workspace: Workspace,
    run_id: int,
    files: CsvFiles,
    columns: TrainingColumns,
    key: str | None = None,
) -> DataFrame:
    """Parse and validate the lines, materialize the result, and quarantine the rejected lines."""
    rejected_text = when(isnotnull("reason"), col("line"))
    lines_df = materialize(
        validate_lines(files, columns, key).withColumn("line", rejected_text)
    )
    rejected_df = lines_df.filter(isnotnull("reason"))
    workspace.quarantine(run_id).replace(
        rejected_df.select(*files.file_key, "line_no", "reason", "feature", "line")
    )
    return lines_df


def _select_valid_rows(
    lines_df: DataFrame, columns: TrainingColumns, extra_col: str
) -> DataFrame:
    label = column(columns.label).cast("int").alias(columns.label)
    return lines_df.filter(isnull("reason")).select(
        extra_col, *map(quoted, columns.features), label
    )


def _fit_and_publish(
    job: _TrainingJob,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: Params,
    settings: Mapping[str, Any],
    counts: Mapping[str, int],
) -> TrainingResult:
    workspace = job.workspace
    run_folder = job.workspace.run_folder(job.run_id)
    is_train = col("split") == "train"
    fit_result = fit_resumable(
        df.filter(is_train), features, label, params, f"{run_folder}/progress"
    ).fit
    evaluation = ModelEvaluation(df, fit_result.model, label, by=["split"])
    scores = {
        row["split"]: row for row in collect_bounded(evaluation.scores(), 2, "sides")
    }
    workspace.artifacts(job.run_id).replace(evaluation.artifacts())

    version = workspace.registry.register(fit_result.model, job.model_name, job.run_id)
    model_folder = (
        job.model_folder or f"{run_folder}/{escape_path_segment(job.model_name)}"
    )
    save_model_idempotent(workspace.spark, fit_result.model, model_folder)
    metrics = {
        **counts,
        "num_features": len(features),
        **prefix_metrics("training", scores["train"]),
        **prefix_metrics("test", scores.get("test", {})),
        "model_version": version,
    }
    run_params = {**asdict(params), **settings, "registered_model_name": job.model_name}
    job.records.append(RunRecord(job.run_id, run_params, metrics))
    return TrainingResult(fit_result, version, evaluation, metrics)
