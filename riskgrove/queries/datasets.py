"""Queries that version, validate, profile and split the labelled accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from riskgrove.operators import features, profiling, split, versions
from riskgrove.queries import inputs
from riskgrove.schema import FEATURES, KEY, LABEL, STATUS
from riskgrove.sources.tables import read_table


def dataset_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Register each dataset version once and count its rows, defaults and skipped uploads."""
    uploads_df = read_table(spark, folder, "dataset_uploads")
    store = inputs.create_empty_workspace(spark).datasets
    store.register_uploads(uploads_df, inputs.accounts(spark, folder))
    counts_df = (
        store.read_uploads(f"upload_id bigint, {LABEL} int")
        .groupBy("upload_id")
        .agg(count("*").alias("row_count"), count_if(col(LABEL) == 1).alias("defaults"))
    )
    skipped_df = versions.deduplicate_uploads(uploads_df).select(
        *versions.VERSION_KEY, "skipped_uploads"
    )
    catalog_df = store.catalog().select(*versions.VERSION_KEY, "upload_id")
    return (
        catalog_df.join(counts_df, "upload_id", "left")
        .join(skipped_df, versions.VERSION_KEY)
        .fillna(0)
    )


def dataset_read_version(
    spark: SparkSession,
    folder: str,
    name: str = "credit-card",
    version: str = "initial",
) -> DataFrame:
    """Register all uploaded dataset versions, then read one by name and version."""
    uploads_df = read_table(spark, folder, "dataset_uploads")
    store = inputs.create_empty_workspace(spark).datasets
    store.register_uploads(uploads_df, inputs.accounts(spark, folder))
    return store.read(name, version)


def dataset_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report added, removed, changed and unchanged accounts between consecutive versions."""
    uploads_df = read_table(spark, folder, "dataset_uploads")
    accounts_df = inputs.accounts(spark, folder)
    return versions.diff_versions(
        uploads_df, accounts_df, KEY, [*FEATURES, LABEL, STATUS]
    )


def row_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the account ID is a unique key within each upload."""
    return profiling.audit_keys(inputs.accounts(spark, folder), KEY, by=["upload_id"])


def row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the accounts' first column, which is the row key and never a feature."""
    return features.drop_key_column(inputs.accounts(spark, folder))


def label_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account key and features, followed by the default flag as `label`."""
    return features.move_label_last(
        inputs.accounts(spark, folder).drop("upload_id", STATUS), LABEL
    )


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each account's feature vector in training order, alongside its key and label."""
    return features.assemble_features(
        inputs.accounts(spark, folder), FEATURES, LABEL, ["upload_id", KEY]
    )


def training_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape of the training matrix built from each upload's valid accounts."""
    valid_df = inputs.accounts(spark, folder).filter(
        features.is_valid_training_row(FEATURES, LABEL)
    )
    matrix_df = features.assemble_features(valid_df, FEATURES, LABEL, ["upload_id"])
    return features.matrix_shape(matrix_df, by=["upload_id"])


def validate_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Report the values that would cause training to fail, per upload and column."""
    return features.validate_training_data(
        inputs.accounts(spark, folder), FEATURES, LABEL, by=["upload_id"]
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return all accounts, with exactly 25% marked `test` by a reproducible random split."""
    return split.train_test_split(inputs.accounts(spark, folder)).rows


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles for each feature."""
    return profiling.feature_quantiles(inputs.accounts(spark, folder), FEATURES)


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's range, mean and approximate distinct count per upload."""
    return profiling.column_profile(
        inputs.accounts(spark, folder), FEATURES, by=["upload_id"]
    )
