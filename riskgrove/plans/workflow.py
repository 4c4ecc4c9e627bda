"""Two-step pipeline that prepares a dataset version as CSV folders and trains a model on them."""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskgrove.boosting.params import Params
from riskgrove.operators.split import DEFAULT_SEED
from riskgrove.plans.prepare import prepare
from riskgrove.plans.training import train
from riskgrove.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from riskgrove.schema import (
    ACCOUNT_COLUMNS,
    DEFAULTS_MODEL,
    EXPORT_HEADER_ROW,
    TrainingColumns,
)
from riskgrove.sources.csv_read import CsvFiles
from riskgrove.sources.registry import stable_id


class WorkflowOutputs(NamedTuple):
    """The pipeline's output folders, and a summary with one row of counts and metrics per split."""

    train_data: str
    test_data: str
    model: str
    summary: DataFrame


def prep_then_train(
    workspace: Workspace,
    dataset_name: str,
    dataset_version: str,
    export_lines: DataFrame | None = None,
    test_train_ratio: float = 0.25,
    registered_model_name: str = DEFAULTS_MODEL,
    params: Params = Params(),
    seed: int = DEFAULT_SEED,
    columns: TrainingColumns = ACCOUNT_COLUMNS,
    experiment: str = DEFAULT_EXPERIMENT,
) -> WorkflowOutputs:
    """Split a dataset version into train and test folders, then train a model from them.

    `export_lines`, as returned by `read_lines`, is registered as the version unless it already
    exists. Versions are immutable, so each step's run ID is derived from its parameters. Steps
    with a logged run are skipped, such as on a restart or when only training parameters change.
    """
    if export_lines is not None:
        workspace.datasets.register(
            export_lines, dataset_name, dataset_version, "Account exports"
        )
    prep_run_id = stable_id(
        experiment, dataset_name, dataset_version, test_train_ratio, seed, columns
    )
    train_run_id = stable_id(prep_run_id, registered_model_name, asdict(params))
    train_data, test_data = (
        f"{workspace.run_folder(prep_run_id)}/{s}" for s in ("train", "test")
    )
    model_folder = workspace.run_folder(train_run_id)

    if not workspace.runs.has_run(prep_run_id):
        lines_df = workspace.datasets.read(dataset_name, dataset_version)
        file_key = [
            name for name in lines_df.columns if name not in ("line_no", "line")
        ]
        prepare(
            workspace,
            prep_run_id,
            CsvFiles(lines_df, file_key, EXPORT_HEADER_ROW),
            train_data,
            test_data,
            test_train_ratio,
            seed,
            columns,
            experiment,
        )
    if not workspace.runs.has_run(train_run_id):
        train(
            workspace,
            train_run_id,
            train_data,
            test_data,
            model_folder,
            registered_model_name,
            params,
            columns,
            experiment,
        )
    return WorkflowOutputs(
        train_data,
        test_data,
        model_folder,
        _summarize_runs(workspace, prep_run_id, train_run_id),
    )


def _summarize_runs(workspace: Workspace, *run_ids: int) -> DataFrame:
    records_df = workspace.runs.read().filter(col("run_id").isin(*run_ids))

    def metric_sql(name: str) -> str:
        return f"max(metric_value) FILTER (WHERE name = '{name}')"

    split_structs = [f"""struct(
            '{split}' AS split,
            bigint({metric_sql(f'{split}_rows')}) AS row_count,
            bigint({metric_sql(f'{prefix}_samples')}) AS usable_rows,
            {metric_sql(f'{prefix}_accuracy')} AS accuracy,
            {metric_sql(f'{prefix}_log_loss')} AS log_loss,
            int({metric_sql('model_version')}) AS model_version
        )""" for split, prefix in (("train", "training"), ("test", "test"))]
    return records_df.selectExpr(f"inline(array({', '.join(split_structs)}))")
