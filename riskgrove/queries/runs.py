"""Queries over the experiment tracking log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from riskgrove.operators import tracking
from riskgrove.plans.log_tables import PublishedVersions
from riskgrove.sources.runs import RunTable
from riskgrove.sources.scratch import create_scratch_folder
from riskgrove.sources.tables import read_table


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per run with its experiment, timestamps and status."""
    return tracking.run_summary(_read_run_events(spark, folder))


def best_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three finished runs per experiment by training ROC AUC."""
    param_names = ["learning_rate", "n_estimators"]
    return tracking.best_runs(
        _read_run_events(spark, folder), "training_roc_auc", param_names
    )


def run_metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Log each run's holdout metrics and parameters to a run table and return its contents."""
    scores_df = read_table(spark, folder, "holdout_scores")
    run_table = RunTable(spark, create_scratch_folder(spark, "runs"))
    run_table.log(tracking.run_records(scores_df, _read_run_events(spark, folder)))
    return run_table.read()


def model_register_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Register the runs' models as new model versions; return one row per new version."""
    existing_df = read_table(spark, folder, "model_versions")
    versions = PublishedVersions(
        spark, create_scratch_folder(spark, "versions"), existing_df
    )
    versions.apply(_read_run_events(spark, folder))
    return versions.read().filter(isnotnull("run_id"))


def _read_run_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_events")
