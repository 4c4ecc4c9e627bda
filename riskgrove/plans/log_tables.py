"""Tables that are updated incrementally from batches of the tracking log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskgrove.operators import tracking
from riskgrove.operators.joins import join_lookup
from riskgrove.sources.batch_table import BatchTable


class CurrentMetrics:
    """The latest value of each metric per run. Tolerates out-of-order and replayed batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(
            spark, path, tracking.current_values, cluster_by=["run_id"]
        )

    def apply(self, events: DataFrame) -> None:
        self._table.merge(tracking.metric_events(events))

    def read(self) -> DataFrame:
        return self._table.read()


class PublishedVersions:
    """The version numbers of each model name and the runs that published them."""

    def __init__(self, spark: SparkSession, path: str, existing_versions: DataFrame):
        """Open the table, seeding a new one from `existing_versions` with a null `run_id`."""
        self._table = BatchTable(
            spark, path, cluster_by=["model_name", "model_version"]
        )
        if not self._table.exists():
            null_run_id = lit(None).cast("bigint").alias("run_id")
            seed_df = existing_versions.select(
                "model_name", "model_version", null_run_id, "registered_at"
            )
            self._table.merge(seed_df)

    def apply(self, events: DataFrame) -> None:
        """Assign each new publish event the next version of its model. Replays are idempotent."""
        self._table.merge(tracking.new_model_versions(events, self._table.read()))

    def read(self) -> DataFrame:
        """Return all versions, with `is_latest` marking the highest version of each model name."""
        versions_df = self._table.read()
        is_latest = (col("model_version") == col("highest_version")).alias("is_latest")
        joined_df = join_lookup(
            versions_df, tracking.highest_versions(versions_df), ["model_name"]
        )
        return joined_df.select(*versions_df.columns, is_latest)
