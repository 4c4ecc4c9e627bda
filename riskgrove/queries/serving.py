"""Queries for request scoring and model monitoring."""

from pyspark.sql import DataFrame, SparkSession

from riskgrove.operators import monitoring, requests
from riskgrove.queries.inputs import accounts, load_requested_models
from riskgrove.sources.batch_table import BatchTable
from riskgrove.sources.scratch import create_scratch_folder
from riskgrove.sources.tables import read_table


def score_registered_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with its requested model version, or the latest, and store the scores."""
    scores_table = BatchTable(spark, create_scratch_folder(spark, "scores"))
    models = load_requested_models(spark, folder)
    scores_table.replace(
        requests.score_requests(_read_score_requests(spark, folder), models)
    )
    return scores_table.read()


def prediction_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three risk-increasing features for each request predicted to default."""
    return requests.prediction_reasons(
        _read_score_requests(spark, folder), load_requested_models(spark, folder)
    )


def monthly_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each model's monthly performance against subsequently reported defaults."""
    outcomes_df = read_table(spark, folder, "payment_outcomes")
    models = load_requested_models(spark, folder)
    return monitoring.monthly_outcome_report(
        _read_score_requests(spark, folder), outcomes_df, models
    )


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly score drift, using the model's scores on labelled accounts as a baseline."""
    baseline_df = accounts(spark, folder)
    models = load_requested_models(spark, folder)
    return monitoring.score_drift(
        _read_score_requests(spark, folder), baseline_df, models
    )


def _read_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")
