"""Queries over the CSV exports and the train and test folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from riskgrove.operators import csv_checks, profiling
from riskgrove.queries import inputs
from riskgrove.schema import ACCOUNT_COLUMNS, FEATURES, LABEL
from riskgrove.sources.batch_table import BatchTable
from riskgrove.sources.csv_write import read_written_csv, write_csv
from riskgrove.sources.scratch import create_scratch_folder


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each export's schema from all of its rows."""
    return inputs.exports(spark, folder).column_types()


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine export lines that fail validation so they can be fixed upstream."""
    rejected_df = csv_checks.validate_lines(inputs.exports(spark, folder)).filter(
        isnotnull("reason")
    )
    quarantine = BatchTable(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.replace(
        rejected_df.select("file_name", "line_no", "reason", "feature", "line")
    )
    return quarantine.read()


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the samples, features and malformed lines in each export."""
    return csv_checks.profile_files(inputs.exports(spark, folder))


def split_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each train and test file's shape and whether it has the expected header."""
    expected_headers = list(ACCOUNT_COLUMNS.headers.values())
    return csv_checks.check_headers(
        inputs.read_split_files(spark, folder), expected_headers
    )


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the feature distributions and default rates of the train and test sets."""
    df = inputs.read_split_files(spark, folder).numeric_rows(ACCOUNT_COLUMNS.headers)
    df = df.withColumn(LABEL, when(col(LABEL).isin(0, 1), col(LABEL)))
    return profiling.compare_split_distributions(df, [*FEATURES, LABEL], side="folder")


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the account features and label to a CSV folder, then read them back."""
    accounts_df = inputs.accounts(spark, folder)
    output_path = f"{create_scratch_folder(spark, 'csv')}/accounts"
    write_csv(accounts_df, output_path, ACCOUNT_COLUMNS.headers)
    return read_written_csv(
        spark, output_path, accounts_df.schema, ACCOUNT_COLUMNS.headers
    )
