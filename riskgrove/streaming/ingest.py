"""Streaming ingestion of training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from riskgrove.functions.columns import column
from riskgrove.operators.csv_checks import validate_lines
from riskgrove.operators.split import DEFAULT_SEED, split_by_key
from riskgrove.schema import ACCOUNTS_SCHEMA, EXPORT_HEADER_ROW, FEATURES, KEY, LABEL
from riskgrove.sources.batch_table import BatchTable
from riskgrove.sources.csv_read import (
    TEXT_OPTIONS,
    CsvFiles,
    number_lines,
    require_visible,
    with_origin,
)
from riskgrove.streaming.base import FILES_PER_BATCH, StreamJob


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of export files in a folder or its subfolders. Files must land atomically.

    Spark skips names that start with `_` or `.`, so such an export raises an error on every start.
    """
    require_visible(spark, folder)
    reader = spark.readStream.options(
        **TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return with_origin(reader.text(folder))


class ExportIngest(StreamJob):
    """Appends each export's valid rows to `accounts` and its invalid data lines to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accounts = BatchTable(spark, f"{folder}/accounts")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def writer(self, exports_df: DataFrame) -> DataStreamWriter:
        return exports_df.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        """Return per-file counts of loaded rows, rejected lines and defaults, and total limit."""
        loaded_df = self.accounts.read().select("file_path", LABEL, "limit_bal")
        rejected_df = self.quarantine.read().select("file_path", "reason")
        return (
            loaded_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("file_path")
            .agg(
                count(LABEL).alias("loaded_rows"),
                count("reason").alias("rejected_lines"),
                count_if(col(LABEL) == 1).alias("defaults"),
                zeroifnull(F.sum("limit_bal")).alias("total_limit"),
            )
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        files = CsvFiles(number_lines(batch_df), header_row=EXPORT_HEADER_ROW)
        rejected_text = when(isnotnull("reason"), col("line"))
        lines_df = (
            validate_lines(files, key=KEY).withColumn("line", rejected_text).persist()
        )
        try:
            valid_df = lines_df.filter(isnull("reason"))
            rejected_df = lines_df.filter(isnotnull("reason"))
            label = column(LABEL).cast("int")
            self.accounts.merge(
                valid_df.select("file_path", KEY, *FEATURES, label), batch_id
            )
            self.quarantine.merge(
                rejected_df.select("file_path", "line_no", "reason", "feature", "line"),
                batch_id,
            )
        finally:
            lines_df.unpersist()


class AccountSplit(StreamJob):
    """Routes account rows to `train` or `test` by key, and rows with a null key to `quarantine`.

    The three tables are partitions of one file sink, so each batch commits to them atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        test_size: float = 0.25,
        seed: int = DEFAULT_SEED,
    ):
        super().__init__(spark, folder)
        self.test_size, self.seed = test_size, seed

    def writer(self, accounts_df: DataFrame) -> DataStreamWriter:
        split_df = split_by_key(accounts_df, KEY, self.test_size, self.seed)
        routed_df = split_df.fillna({"split": "quarantine"})
        sink = routed_df.writeStream.format("parquet").partitionBy("split")
        return sink.option("path", f"{self.folder}/accounts")

    def table(self, *splits: str) -> DataFrame:
        """Read the rows of the given splits (`train`, `test` or `quarantine`)."""
        reader = self.spark.read.schema(f"{ACCOUNTS_SCHEMA}, split string")
        return reader.parquet(f"{self.folder}/accounts").filter(
            col("split").isin(*splits)
        )

    def result(self) -> DataFrame:
        """Return each account's split and row count."""
        accounts_df = self.table("train", "test")
        return accounts_df.groupBy(KEY, "split").agg(count("*").alias("row_count"))
