"""Base classes and shared helpers for the streaming jobs.

Rows can arrive arbitrarily late, so state can never be evicted by a watermark. Per-request and
per-account state is therefore kept in Parquet tables instead of the executors' state store.
Writes include the micro-batch ID, which makes replaying a batch after a restart idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskgrove.operators.joins import join_lookup
from riskgrove.sources.batch_table import BatchTable
from riskgrove.sources.catalog import Catalog

FILES_PER_BATCH = 1_000

# A static catalog, or a function such as `ModelRegistry.catalog` that loads models per batch.
CatalogSource = Catalog | Callable[[DataFrame, str | None], Catalog]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(folder)


def filter_by_keys(table: BatchTable, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a month-partitioned table that match a key in `keys_df`.

    `keys_df` must be distinct, materialized and include the table's date column. Only the
    partitions for those dates are read, so a very late row triggers a scan of its own month
    rather than of every month since.
    """

    def filter_matching_rows(df: DataFrame) -> DataFrame:
        return join_lookup(df, keys_df, keys_df.columns).select(df.columns)

    return table.read(
        filter_matching_rows,
        keys_df.select(table.dated_by).distinct().toArrow()[0].to_pylist(),
    )


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, processing all available data and then stopping.

        If `every` is set to a trigger interval such as `1 minute`, the query keeps running.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the current result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output from its tables."""


class ScoringJob(StreamJob):
    """A streaming job that scores requests with registered models."""

    def __init__(self, spark: SparkSession, folder: str, models: CatalogSource):
        super().__init__(spark, folder)
        self._models = models

    def catalog_for(self, requests_df: DataFrame, as_of: str | None = None) -> Catalog:
        return (
            self._models(requests_df, as_of) if callable(self._models) else self._models
        )
