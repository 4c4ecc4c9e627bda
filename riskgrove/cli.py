"""Command-line interface for the jobs: `python -m riskgrove <command> --help`."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskgrove import schema
from riskgrove.boosting.params import METHODS, Params
from riskgrove.operators.requests import score_requests
from riskgrove.operators.split import DEFAULT_SEED
from riskgrove.operators.tracking import run_summary
from riskgrove.plans import each_export, training, workflow
from riskgrove.plans.prepare import prepare
from riskgrove.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from riskgrove.session import get_session
from riskgrove.sources.batch_table import BatchTable
from riskgrove.sources.csv_read import read_export_lines, read_exports
from riskgrove.streaming.base import read_parquet_stream
from riskgrove.streaming.evaluation import OutcomeMatching, RunScores
from riskgrove.streaming.ingest import AccountSplit, ExportIngest, read_export_stream
from riskgrove.streaming.scoring import DailyScores, LatestScores, RequestScoring

Arguments = argparse.Namespace

# Maps each streaming job to its class and Parquet source schemas. None denotes a CSV export source.
STREAMS = {
    "ingest": (ExportIngest, [None]),
    "split": (AccountSplit, [schema.ACCOUNTS_SCHEMA]),
    "score": (RequestScoring, [schema.REQUESTS_SCHEMA]),
    "latest": (LatestScores, [schema.REQUESTS_SCHEMA]),
    "daily": (DailyScores, [schema.REQUESTS_SCHEMA]),
    "outcomes": (OutcomeMatching, [schema.REQUESTS_SCHEMA, schema.OUTCOMES_SCHEMA]),
    "runs": (RunScores, [schema.HOLDOUT_SCHEMA]),
}

OPTIONS = {
    "workspace": {
        "required": True,
        "help": "folder of dataset versions, models and run records",
    },
    "data": {"required": True, "help": "an account export, or a folder of them"},
    "train_data": {"required": True, "help": "CSV folder of the training rows"},
    "test_data": {"required": True, "help": "CSV folder of the test rows"},
    "model": {"required": True, "help": "folder that receives trained_model"},
    "dataset_name": {"required": True},
    "dataset_version": {"required": True},
    "exports": {
        "help": "exports from which to create the dataset version unless it exists"
    },
    "requests": {"required": True, "help": "Parquet folder of scoring requests"},
    "output": {"required": True, "help": "folder that receives the job's tables"},
    "job": {"required": True, "choices": STREAMS},
    "sources": {
        "required": True,
        "nargs": "+",
        "help": "folders in which the input files land",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute'; else catch up and end"
    },
    "test_train_ratio": {
        "type": float,
        "default": 0.25,
        "help": "share of the rows to hold out",
    },
    "seed": {"type": int, "default": DEFAULT_SEED, "help": "seed of the random split"},
    "n_estimators": {
        "type": int,
        "default": Params.n_estimators,
        "help": "trees per margin",
    },
    "learning_rate": {
        "type": float,
        "default": Params.learning_rate,
        "help": "weight of a tree",
    },
    "max_depth": {
        "type": int,
        "default": Params.max_depth,
        "help": "splits from root to leaf",
    },
    "method": {
        "choices": METHODS,
        "default": Params.method,
        "help": "how splits are chosen",
    },
    "registered_model_name": {
        "default": schema.DEFAULTS_MODEL,
        "help": "name in the registry",
    },
    "features": {
        "nargs": "+",
        "help": "CSV headers of the features, if not the account columns",
    },
    "label": {
        "default": schema.ACCOUNT_COLUMNS.headers[schema.LABEL],
        "help": "its CSV header",
    },
    "experiment": {
        "default": DEFAULT_EXPERIMENT,
        "help": "name under which the run is recorded",
    },
    "run_id": {
        "type": int,
        "help": "run to restart; else derived from the command and its input",
    },
}
FIT_OPTIONS = ["n_estimators", "learning_rate", "max_depth", "method"]
CSV_OPTIONS = ["features", "label", "experiment"]


def prep(workspace: Workspace, args: Arguments) -> None:
    """Split raw exports into a train and a test folder."""
    run_id = _get_run_id(workspace, args, args.data)
    prepare(
        workspace,
        run_id,
        read_exports(workspace.spark, args.data),
        args.train_data,
        args.test_data,
        args.test_train_ratio,
        args.seed,
        _resolve_training_columns(args),
        args.experiment,
    )
    workspace.runs.read(run_id=run_id).orderBy("kind", "name").show(truncate=False)


def train(workspace: Workspace, args: Arguments) -> None:
    """Fit on a train folder, report on a test folder, and register and save the model."""
    result = training.train(
        workspace,
        _get_run_id(workspace, args, args.train_data, args.test_data),
        args.train_data,
        args.test_data,
        args.model,
        args.registered_model_name,
        _params(args),
        _resolve_training_columns(args),
        args.experiment,
    )
    result.report_with(model_version="model_version").orderBy("row_name").show()


def train_end_to_end(workspace: Workspace, args: Arguments) -> None:
    """Go from raw exports to a held-out report and a registered model."""
    result = training.train_end_to_end(
        workspace,
        _get_run_id(workspace, args, args.data),
        read_exports(workspace.spark, args.data),
        args.registered_model_name,
        args.test_train_ratio,
        _params(args),
        args.seed,
        _resolve_training_columns(args),
        args.experiment,
    )
    result.report_with(model_version="model_version").orderBy("row_name").show()


def train_table(workspace: Workspace, args: Arguments) -> None:
    """Train on the exports' own columns, typed by inference, with a label of any classes."""
    result = training.train_on_table(
        workspace,
        _get_run_id(workspace, args, args.data),
        read_exports(workspace.spark, args.data).typed(),
        args.label,
        args.registered_model_name,
        args.test_train_ratio,
        _params(args),
        args.seed,
        args.features,
        args.experiment,
    )
    result.assessment.report().orderBy("split", "is_class", "row_name").show(1000)


def prep_each(workspace: Workspace, args: Arguments) -> None:
    """Split every export by itself, passing all of its columns but the key through."""
    split_df = each_export.prepare_each(
        workspace,
        _get_run_id(workspace, args, args.data),
        read_exports(workspace.spark, args.data),
        args.train_data,
        args.test_data,
        args.test_train_ratio,
        args.seed,
        args.experiment,
    )
    split_df.groupBy("split").count().show()


def train_each(workspace: Workspace, args: Arguments) -> None:
    """Train a model for every export, on the columns that it brings."""
    results_df = each_export.train_each(
        workspace,
        _get_run_id(workspace, args, args.data),
        read_exports(workspace.spark, args.data),
        args.label,
        args.test_train_ratio,
        _params(args),
        args.seed,
        args.experiment,
    )
    results_df.show(truncate=False)


def runs(workspace: Workspace, args: Arguments) -> None:
    """Show the latest runs with their times and outcomes."""
    run_summary(workspace.log.read()).orderBy("started_at", ascending=False).show(
        truncate=False
    )


def prep_then_train(workspace: Workspace, args: Arguments) -> None:
    """Run prep and train over a dataset version, skipping a step that has finished before."""
    outputs = workflow.prep_then_train(
        workspace,
        args.dataset_name,
        args.dataset_version,
        read_export_lines(workspace.spark, args.exports) if args.exports else None,
        args.test_train_ratio,
        args.registered_model_name,
        _params(args),
        args.seed,
        _resolve_training_columns(args),
        args.experiment,
    )
    print(f"train_data: {outputs.train_data}")
    print(f"test_data: {outputs.test_data}")
    print(f"model: {outputs.model}")
    outputs.summary.show()


def score(workspace: Workspace, args: Arguments) -> None:
    """Answer scoring requests with the registered models, replacing earlier answers."""
    requests_df = workspace.spark.read.parquet(args.requests)
    output_table = BatchTable(workspace.spark, args.output)
    output_table.replace(
        score_requests(requests_df, workspace.registry.catalog(requests_df))
    )
    output_table.read().groupBy("status").count().show()


def stream(workspace: Workspace, args: Arguments) -> None:
    """Run a streaming job over the files that land in its source folders."""
    spark, (job_class, schemas) = workspace.spark, STREAMS[args.job]
    if len(args.sources) != len(schemas):
        raise SystemExit(f"{args.job} reads {len(schemas)} source folder(s)")
    sources = [
        (
            read_parquet_stream(spark, path, source_schema)
            if source_schema
            else read_export_stream(spark, path)
        )
        for path, source_schema in zip(args.sources, schemas)
    ]
    catalog_args = (
        [workspace.registry.catalog] if schema.REQUESTS_SCHEMA in schemas else []
    )
    job_class(spark, args.output, *catalog_args).start(
        *sources, every=args.every
    ).awaitTermination()


COMMANDS: dict[Callable[[Workspace, Arguments], None], list[str]] = {
    prep: [
        "data",
        "train_data",
        "test_data",
        "test_train_ratio",
        "seed",
        "run_id",
        *CSV_OPTIONS,
    ],
    train: [
        *("train_data", "test_data", "model", "registered_model_name", "run_id"),
        *FIT_OPTIONS,
        *CSV_OPTIONS,
    ],
    train_end_to_end: [
        *("data", "registered_model_name", "test_train_ratio", "seed", "run_id"),
        *FIT_OPTIONS,
        *CSV_OPTIONS,
    ],
    train_table: [
        *("data", "registered_model_name", "test_train_ratio", "seed", "run_id"),
        *FIT_OPTIONS,
        *CSV_OPTIONS,
    ],
    prep_each: [
        *("data", "train_data", "test_data"),
        *("test_train_ratio", "seed", "run_id", "experiment"),
    ],
    train_each: [
        "data",
        "label",
        "test_train_ratio",
        "seed",
        "run_id",
        "experiment",
        *FIT_OPTIONS,
    ],
    runs: [],
    prep_then_train: [
        *("dataset_name", "dataset_version", "exports"),
        *("registered_model_name", "test_train_ratio", "seed"),
        *FIT_OPTIONS,
        *CSV_OPTIONS,
    ],
    score: ["requests", "output"],
    stream: ["job", "sources", "output", "every"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="riskgrove", description="Credit-default jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=command)
        for name in ["workspace", *options]:
            subparser.add_argument(f"--{name}", **OPTIONS[name])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(f"riskgrove {args.command}")
    args.run(Workspace(spark, args.workspace), args)


def _params(args: Arguments) -> Params:
    return Params(**{name: getattr(args, name) for name in FIT_OPTIONS})


def _resolve_training_columns(args: Arguments) -> schema.TrainingColumns:
    """Map known CSV headers to their column names so the model can also score account tables."""
    header_to_column = {
        header: name for name, header in schema.ACCOUNT_COLUMNS.headers.items()
    }
    headers = [*(args.features or list(header_to_column)[:-1]), args.label]
    *features, label = names = [
        header_to_column.get(header, header) for header in headers
    ]
    return schema.TrainingColumns(tuple(features), label, dict(zip(names, headers)))


def _get_run_id(workspace: Workspace, args: Arguments, *input_paths: str) -> int:
    if args.run_id is not None:
        return args.run_id
    settings = {name: value for name, value in vars(args).items() if name != "run"}
    return workspace.run_id_for(args.command, list(input_paths), settings)
