"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from riskgrove.boosting.trees import Model
from riskgrove.operators.features import is_valid_training_row
from riskgrove.plans.workspace import Workspace
from riskgrove.schema import EXPORT_HEADER_ROW, FEATURES, LABEL
from riskgrove.sources.catalog import Catalog, filter_requested_versions
from riskgrove.sources.csv_read import CsvFiles, is_data_file
from riskgrove.sources.scratch import create_scratch_folder
from riskgrove.sources.tables import read_table


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "credit_accounts")


def read_training_rows(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Read `extra_cols`, the features and the label of accounts valid for binary classification."""
    return (
        accounts(spark, folder)
        .filter(is_valid_training_row(FEATURES, LABEL))
        .select(*extra_cols, *FEATURES, LABEL)
    )


def exports(spark: SparkSession, folder: str) -> CsvFiles:
    return CsvFiles(
        read_table(spark, folder, "raw_csv_lines"), ["file_name"], EXPORT_HEADER_ROW
    )


def read_split_files(spark: SparkSession, folder: str) -> CsvFiles:
    lines_df = read_table(spark, folder, "split_csv_lines").filter(
        is_data_file(col("file_name"))
    )
    return CsvFiles(lines_df, ["folder", "file_name"])


def catalog(spark: SparkSession, folder: str) -> Catalog:
    """Load all registered models."""
    return _load_catalog(folder, read_table(spark, folder, "model_versions"))


def load_requested_models(
    spark: SparkSession, folder: str, as_of: str | None = None
) -> Catalog:
    """Load only the registered models needed by the scoring requests."""
    versions_df = read_table(spark, folder, "model_versions")
    requests_df = read_table(spark, folder, "score_requests")
    return _load_catalog(
        folder, filter_requested_versions(versions_df, requests_df, as_of)
    )


def load_latest_version(spark: SparkSession, folder: str, name: str) -> Catalog:
    """Load a catalog containing only the latest version of the named model."""
    versions_df = read_table(spark, folder, "model_versions").filter(
        col("model_name") == name
    )
    return _load_catalog(
        folder, versions_df.orderBy(desc("model_version"), desc("model_id")).limit(1)
    )


def load_latest_model(spark: SparkSession, folder: str, name: str) -> Model:
    return load_latest_version(spark, folder, name).get(name).model


def create_empty_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, create_scratch_folder(spark, "workspace"))


def _load_catalog(folder: str, versions_df: DataFrame) -> Catalog:
    nodes_df = read_table(versions_df.sparkSession, folder, "model_nodes")
    return Catalog.from_tables(versions_df, nodes_df, FEATURES)
