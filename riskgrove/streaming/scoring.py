"""Score streaming requests and maintain per-request, per-account and daily tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from riskgrove.functions.probability import sigmoid
from riskgrove.operators import requests as scoring
from riskgrove.operators.ordered import latest_per_key
from riskgrove.sources.batch_table import BatchTable
from riskgrove.sources.scratch import checkpoint
from riskgrove.streaming.base import CatalogSource, ScoringJob, filter_by_keys


class RequestLog(BatchTable):
    """A table that stores each request once, even with late or duplicate deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, dated_by="request_day")

    def add_unseen(self, requests_df: DataFrame, batch_id: int) -> None:
        """Append the requests not yet in the table. `requests_df` must already be deduplicated.

        `requested_at` is stored as `request_day`. Duplicates of a request have the same day, so
        only the days present in the batch are scanned.
        """
        if batch_id < self.next_batch_id():
            return
        requests_df = requests_df.withColumn("request_day", to_date("requested_at"))
        if self.exists():
            requests_df = checkpoint(requests_df)
            keys_df = requests_df.select("request_id", "request_day")
            existing_ids_df = filter_by_keys(self, keys_df).select("request_id")
            requests_df = requests_df.join(existing_ids_df, "request_id", "left_anti")
        self.merge(requests_df.drop("requested_at"), batch_id)


class RequestScoring(ScoringJob):
    """Scores each request exactly once, using the models registered as of the request time."""

    def __init__(self, spark: SparkSession, folder: str, models: CatalogSource):
        super().__init__(spark, folder, models)
        self.answers = RequestLog(spark, f"{folder}/answers")

    def writer(self, requests_df: DataFrame) -> DataStreamWriter:
        return requests_df.writeStream.foreachBatch(self._answer)

    def result(self) -> DataFrame:
        return self.answers.read().drop("request_day")

    def _answer(self, batch_df: DataFrame, batch_id: int) -> None:
        catalog = self.catalog_for(batch_df, as_of="requested_at")
        scored_df = scoring.score_deliveries(batch_df, catalog, as_of="requested_at")
        responses_df = scoring.answers(scoring.once_per_request(scored_df), catalog)
        self.answers.add_unseen(responses_df, batch_id)


class LatestScores(ScoringJob):
    """Upserts the default probability from the latest request per account and model name."""

    def __init__(self, spark: SparkSession, folder: str, models: CatalogSource):
        super().__init__(spark, folder, models)
        self.scores = BatchTable(
            spark, f"{folder}/scores", self._newest, cluster_by=["account_id"]
        )

    def writer(self, requests_df: DataFrame) -> DataStreamWriter:
        return requests_df.writeStream.foreachBatch(self._upsert)

    def result(self) -> DataFrame:
        return self.scores.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        catalog = self.catalog_for(batch_df)
        scored_df = scoring.default_margins(
            batch_df.filter(isnotnull("account_id")), catalog
        ).select(
            "account_id",
            scoring.model_field(catalog, lambda entry: entry.name, "string").alias(
                "model_name"
            ),
            "request_id",
            "requested_at",
            scoring.model_field(catalog, lambda entry: entry.version, "int").alias(
                "model_version"
            ),
            sigmoid(col("margin")).alias("probability"),
        )
        self.scores.merge(scored_df, batch_id)

    @staticmethod
    def _newest(scores_df: DataFrame) -> DataFrame:
        return latest_per_key(
            scores_df, ["account_id", "model_name"], ["requested_at", "request_id"]
        )


class DailyScores(ScoringJob):
    """Aggregates request count, flagged count and mean default probability per model and day.

    Late-arriving requests update the day on which they were made.
    """

    def __init__(self, spark: SparkSession, folder: str, models: CatalogSource):
        super().__init__(spark, folder, models)
        self.counted = RequestLog(spark, f"{folder}/counted")
        self.days = BatchTable(
            spark, f"{folder}/days", self._summed, cluster_by=["request_day"]
        )

    def writer(self, requests_df: DataFrame) -> DataStreamWriter:
        return requests_df.writeStream.foreachBatch(self._count)

    def result(self) -> DataFrame:
        mean = col("summed_probability") / col("requests")
        return (
            self.days.read()
            .withColumn("mean_probability", mean)
            .drop("summed_probability")
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        catalog = self.catalog_for(batch_df)
        scored_df = scoring.default_margins(batch_df, catalog).select(
            "request_id", "requested_at", scoring.model_id(catalog), "margin"
        )
        self.counted.add_unseen(scoring.once_per_request(scored_df), batch_id)
        increments_df = self.counted.last_batch().select(
            "model_id",
            "request_day",
            lit(1).alias("requests"),
            (col("margin") > 0).cast("int").alias("flagged"),
            sigmoid(col("margin")).alias("summed_probability"),
        )
        self.days.merge(increments_df, batch_id)

    @staticmethod
    def _summed(daily_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("requests", "flagged", "summed_probability")
        )
        return daily_df.groupBy("model_id", "request_day").agg(*sums)
