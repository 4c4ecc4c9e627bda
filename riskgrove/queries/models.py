"""Queries that apply the registered models to the labelled accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskgrove.operators import evaluation, explain, predict
from riskgrove.queries.inputs import accounts, catalog, load_latest_model
from riskgrove.schema import DEFAULTS_MODEL, KEY, LABEL, STATUS_MODEL
from riskgrove.sources.catalog import Catalog
from riskgrove.sources.model_files import load_model, save_model
from riskgrove.sources.scratch import create_scratch_folder


def gbt_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each account's class and probability of default with the latest model."""
    scored_df = predict.predict(
        accounts(spark, folder), load_latest_model(spark, folder, DEFAULTS_MODEL)
    )
    probability = col("probabilities")[1].alias("probability")
    return scored_df.select("upload_id", KEY, "prediction", probability)


def gbt_predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each account's class probabilities with the latest status model."""
    model = load_latest_model(spark, folder, STATUS_MODEL)
    return predict.predict_per_class(
        accounts(spark, folder), model, keep=["upload_id", KEY]
    )


def model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save each model to its own folder, reload it, and score all accounts with the loaded copy."""
    models_folder = create_scratch_folder(spark, "models")
    reloaded_entries = []
    for entry in catalog(spark, folder):
        save_model(spark, entry.model, f"{models_folder}/{entry.model_id}")
        reloaded_entries.append(
            entry._replace(model=load_model(spark, f"{models_folder}/{entry.model_id}"))
        )
    return predict.class_totals(accounts(spark, folder), Catalog(reloaded_entries))


def evaluate_registered_models(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest every binary classifier on the same accounts."""
    return evaluation.backtest_models(
        accounts(spark, folder), catalog(spark, folder), LABEL
    )


def staged_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each binary classifier's log loss per boosting round, to tune the round count."""
    return evaluation.staged_metrics(
        accounts(spark, folder), catalog(spark, folder), LABEL
    )


def version_prediction_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accounts whose predicted class differs between each model's last two versions."""
    return predict.prediction_shift(accounts(spark, folder), catalog(spark, folder))


def segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the latest model's metrics by sex, education and marital status."""
    model = load_latest_model(spark, folder, DEFAULTS_MODEL)
    segments = ["sex", "education", "marriage"]
    return evaluation.segment_report(accounts(spark, folder), model, LABEL, segments)


def riskiest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 accounts per upload by the latest model's probability of default."""
    model = load_latest_model(spark, folder, DEFAULTS_MODEL)
    return evaluation.top_k_by_risk(
        accounts(spark, folder), model, KEY, by=["upload_id"]
    )


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the latest model's loss increase when each feature is permuted across accounts."""
    model = load_latest_model(spark, folder, DEFAULTS_MODEL)
    return explain.permutation_importance(accounts(spark, folder), model, LABEL)


def partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest model's partial dependence on credit limit, age and repayment status."""
    model = load_latest_model(spark, folder, DEFAULTS_MODEL)
    return explain.partial_dependence(
        accounts(spark, folder), model, ["limit_bal", "age", "pay_0"]
    )
