"""Queries that fit gradient-boosted trees (by default 100 rounds, depth 3, learning rate 0.1)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, isnotnull, isnull, lit, when

from riskgrove.boosting.fit import fit
from riskgrove.boosting.params import Params
from riskgrove.boosting.trees import Model
from riskgrove.functions.columns import all_finite
from riskgrove.operators.joins import join_lookup
from riskgrove.operators.predict import predict
from riskgrove.operators.split import train_test_split
from riskgrove.plans import refresh, training, tuning, workflow
from riskgrove.plans.resumable import fit_resumable
from riskgrove.plans.workspace import Workspace
from riskgrove.queries import inputs
from riskgrove.schema import DEFAULTS_MODEL, FEATURES, KEY, LABEL, STATUS, STATUS_MODEL
from riskgrove.sources.model_files import save_model
from riskgrove.sources.scratch import create_scratch_folder
from riskgrove.sources.tables import create_local_df, read_table

# Each query uses a fresh workspace, so it is always the first run.
RUN_ID = 1


def gbt_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the credit default model on all valid accounts; return one row per tree node."""
    model = fit(inputs.read_training_rows(spark, folder), FEATURES, LABEL).model
    save_model(spark, model, create_scratch_folder(spark, "model"))
    return _build_node_table(spark, model)


def gbt_fit_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ten rounds with exact split finding so that the trees can be audited."""
    params = Params(n_estimators=10, method="exact")
    model = fit(inputs.read_training_rows(spark, folder), FEATURES, LABEL, params).model
    return _build_node_table(spark, model)


def gbt_fit_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model of next month's status on 75% of the valid accounts and score both splits."""
    valid_df = inputs.accounts(spark, folder).filter(
        all_finite(FEATURES) & isnotnull(STATUS)
    )
    split = train_test_split(valid_df.drop(LABEL))
    model = fit(split.train, FEATURES, STATUS).model
    save_model(spark, model, create_scratch_folder(spark, "model"))
    confidence = array_max("probabilities").alias("confidence")
    scored_df = predict(split.rows, model)
    return scored_df.select("upload_id", KEY, STATUS, "split", "prediction", confidence)


def training_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the credit default model, then log and return its training metrics."""
    train_df = inputs.read_training_rows(spark, folder)
    workspace = inputs.create_empty_workspace(spark)
    _, scores_df = training.fit_and_record(workspace, RUN_ID, train_df, FEATURES, LABEL)
    return scores_df.select(
        col("row_count").alias("train_rows"),
        lit(len(FEATURES)).alias("num_features"),
        "defaults",
        "true_positives",
        "false_positives",
        *training.RECORDED_METRICS,
    )


def training_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the credit default model and read back the run's logged confusion matrix and curves."""
    train_df = inputs.read_training_rows(spark, folder)
    workspace = inputs.create_empty_workspace(spark)
    _, scores_df = training.fit_and_record(workspace, RUN_ID, train_df, FEATURES, LABEL)
    artifacts_df = workspace.artifacts(RUN_ID).read()
    return artifacts_df.select(
        *("artifact", "label", "prediction", "threshold"),
        *("row_count", "share", "precision", "recall", "fpr"),
        lit(scores_df.first().row_count).cast("bigint").alias("train_rows"),
    )


def train_any_label(spark: SparkSession, folder: str) -> DataFrame:
    """Train and register a model of next month's status; return train and test set reports."""
    workspace = inputs.create_empty_workspace(spark)
    accounts_df = inputs.accounts(spark, folder)
    workspace.registry.adopt(inputs.load_latest_version(spark, folder, STATUS_MODEL))
    result = training.train_on_table(
        workspace, RUN_ID, accounts_df, STATUS, STATUS_MODEL, features=FEATURES
    )
    split_size = when(col("split") == "train", result.metrics["training_samples"])
    return result.assessment.report().select(
        *("split", "is_class", "row_name", "precision", "recall", "f1", "support"),
        split_size.otherwise(result.metrics["test_samples"])
        .cast("bigint")
        .alias("split_rows"),
        "log_loss",
    )


def gbt_fit_restart(
    spark: SparkSession, folder: str, stop_after: int = 40
) -> DataFrame:
    """Interrupt training and resume it from its checkpoint; return one row per round."""
    train_df = inputs.read_training_rows(spark, folder)
    checkpoint_folder = create_scratch_folder(spark, "fit")
    fit_resumable(
        train_df,
        FEATURES,
        LABEL,
        Params(),
        checkpoint_folder,
        lambda result: result.model.rounds >= stop_after,
    )
    fit_result, attempts = fit_resumable(
        train_df, FEATURES, LABEL, Params(), checkpoint_folder
    )
    save_model(spark, fit_result.model, checkpoint_folder)
    return create_local_df(
        spark,
        (
            (round_no, attempts[round_no], fit_result.train_rows, loss)
            for round_no, loss in enumerate(fit_result.train_loss)
        ),
        "round_no int, attempt int, train_rows bigint, log_loss double",
    )


def gbt_continue_training(spark: SparkSession, folder: str) -> DataFrame:
    """Add 20 rounds on current data to the latest model and register it; return per-round loss."""
    train_df = inputs.read_training_rows(spark, folder)
    workspace = _create_workspace_with_models(spark, folder)
    fit_result = refresh.continue_training(
        workspace, RUN_ID, train_df, LABEL, DEFAULTS_MODEL
    )
    initial_rounds = fit_result.model.rounds - len(fit_result.train_loss) + 1
    return create_local_df(
        spark,
        (
            (added_rounds, initial_rounds + added_rounds, fit_result.train_rows, loss)
            for added_rounds, loss in enumerate(fit_result.train_loss)
        ),
        "added_rounds int, total_rounds int, train_rows bigint, log_loss double",
    )


def gbt_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Fit at learning rate 0.25 with early stopping on a 10% holdout; return one row per round."""
    df = inputs.read_training_rows(spark, folder)
    model_folder = create_scratch_folder(spark, "model")
    return tuning.fit_with_early_stopping(
        df, FEATURES, LABEL, model_folder, Params(learning_rate=0.25)
    )


def learning_rate_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compare learning rates 0.05, 0.1 and 0.25 on the same split and save the best model."""
    df = inputs.read_training_rows(spark, folder)
    workspace = inputs.create_empty_workspace(spark)
    return tuning.search_learning_rate(workspace, RUN_ID, df, FEATURES, LABEL)


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation of the credit default model and return per-fold metrics."""
    return tuning.cross_validate(
        inputs.read_training_rows(spark, folder), FEATURES, LABEL
    )


def fit_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save one credit default model per dataset, using the rows from all its uploads."""
    uploads_df = read_table(spark, folder, "dataset_uploads").select(
        "upload_id", "dataset_name"
    )
    train_df = join_lookup(
        inputs.read_training_rows(spark, folder, "upload_id"), uploads_df, ["upload_id"]
    )
    models_folder = create_scratch_folder(spark, "models")
    results_df = refresh.fit_per_group(
        train_df, "dataset_name", FEATURES, LABEL, models_folder
    )
    datasets_df = (
        uploads_df.select("dataset_name")
        .distinct()
        .join(results_df, "dataset_name", "left")
    )
    return datasets_df.fillna({"status": "skipped", "train_rows": 0, "defaults": 0})


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain, and promote the new model only if it outperforms the latest one on a holdout set."""
    df = inputs.read_training_rows(spark, folder)
    workspace = _create_workspace_with_models(spark, folder)
    return refresh.retrain_and_promote(workspace, RUN_ID, df, LABEL, DEFAULTS_MODEL)


def prep_then_train(spark: SparkSession, folder: str) -> DataFrame:
    """Register the exports as a dataset version, split it, and train at learning rate 0.05."""
    return workflow.prep_then_train(
        inputs.create_empty_workspace(spark),
        "credit-card",
        "initial",
        export_lines=read_table(spark, folder, "raw_csv_lines"),
        params=Params(learning_rate=0.05),
    ).summary


def _create_workspace_with_models(spark: SparkSession, folder: str) -> Workspace:
    workspace = inputs.create_empty_workspace(spark)
    workspace.registry.adopt(inputs.load_latest_version(spark, folder, DEFAULTS_MODEL))
    return workspace


def _build_node_table(spark: SparkSession, model: Model) -> DataFrame:
    nodes_df = create_local_df(
        spark,
        (record.values() for record in model.node_records()),
        "round_no int, margin_no int, node_no int, feature string, threshold double, "
        "node_value double, row_count bigint",
    )
    return nodes_df.select(
        "round_no",
        "node_no",
        "feature",
        "threshold",
        when(isnull("feature"), col("node_value")).alias("leaf_value"),
        "row_count",
        lit(model.base_margins[0]).alias("base_margin"),
    )
