"""Streaming model evaluation from payment outcomes and holdout predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from riskgrove.functions.probability import sigmoid
from riskgrove.operators.classification import overall_metrics
from riskgrove.operators.joins import join_lookup
from riskgrove.operators.monitoring import (
    OUTCOME_KEY,
    REPORT_ORDER,
    last_reports,
    clean_outcome_reports,
    with_due_month,
)
from riskgrove.operators.ordered import latest_per_key
from riskgrove.operators.requests import default_margins, model_id, once_per_request
from riskgrove.sources.batch_table import BatchTable
from riskgrove.sources.scratch import checkpoint
from riskgrove.streaming.base import (
    CatalogSource,
    ScoringJob,
    StreamJob,
    filter_by_keys,
)


class OutcomeMatching(ScoringJob):
    """Labels scored requests with the payment reports for the following month.

    Both sides of the join are stored, so they can arrive in any order. Each batch joins new
    requests to stored reports and new reports to stored requests. The latest report sets the label.
    """

    def __init__(self, spark: SparkSession, folder: str, models: CatalogSource):
        super().__init__(spark, folder, models)
        create_monthly_table = partial(BatchTable, spark, dated_by="due_month")
        self.requests = create_monthly_table(f"{folder}/requests", once_per_request)
        self.reports = create_monthly_table(f"{folder}/reports", last_reports)
        self.labelled = BatchTable(spark, f"{folder}/labelled", self._last_label)

    def writer(
        self, requests_df: DataFrame, outcomes_df: DataFrame
    ) -> DataStreamWriter:
        valid_requests_df = requests_df.filter(isnotnull("account_id"))
        combined_df = valid_requests_df.unionByName(
            clean_outcome_reports(outcomes_df), allowMissingColumns=True
        )
        return combined_df.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        return self.labelled.read().select(
            "request_id",
            "account_id",
            "model_id",
            "probability",
            "outcome_id",
            "defaulted",
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        is_request = isnotnull("request_id")
        catalog = self.catalog_for(batch_df.filter(is_request))
        requests_df = with_due_month(
            default_margins(batch_df.filter(is_request), catalog)
        ).select(
            *OUTCOME_KEY,
            "request_id",
            model_id(catalog),
            sigmoid(col("margin")).alias("probability"),
        )
        reports_df = batch_df.filter(~is_request).select(
            *OUTCOME_KEY, *REPORT_ORDER, "defaulted"
        )
        self.requests.merge(requests_df, batch_id)
        self.reports.merge(reports_df, batch_id)

        new_requests_df = self.requests.last_batch()
        new_reports_df = self.reports.last_batch()
        request_keys_df = checkpoint(new_requests_df.select(OUTCOME_KEY).distinct())
        report_keys_df = new_reports_df.select(OUTCOME_KEY)
        stored_reports_df = filter_by_keys(self.reports, request_keys_df)
        stored_requests_df = filter_by_keys(self.requests, report_keys_df)
        matched_df = join_lookup(
            new_requests_df, checkpoint(stored_reports_df), OUTCOME_KEY
        ).unionByName(join_lookup(stored_requests_df, new_reports_df, OUTCOME_KEY))
        self.labelled.merge(matched_df, batch_id)

    @staticmethod
    def _last_label(matched_df: DataFrame) -> DataFrame:
        return latest_per_key(matched_df, ["request_id"], REPORT_ORDER)


class RunScores(StreamJob):
    """Incrementally updates accuracy and macro F1 for each run.

    State is a confusion matrix with one count per run, label and prediction, regardless of input
    size. Each batch adds to these counts and recomputes metrics only for the affected runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        get_latest_per_run = partial(latest_per_key, key=["run_id"], order=["batch_id"])
        self.cells = BatchTable(
            spark, f"{folder}/cells", self._summed, cluster_by=["run_id"]
        )
        self.scores = BatchTable(
            spark, f"{folder}/scores", get_latest_per_run, cluster_by=["run_id"]
        )

    def writer(self, predictions_df: DataFrame) -> DataStreamWriter:
        return predictions_df.writeStream.foreachBatch(self._rescore)

    def result(self) -> DataFrame:
        return self.scores.read().drop("batch_id")

    def _rescore(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cells.merge(batch_df.withColumn("row_count", lit(1)), batch_id)
        affected_runs_df = self.cells.last_batch().select("run_id").distinct()
        in_run_id_range = col("run_id").between(
            *affected_runs_df.agg(F.min("run_id"), F.max("run_id")).first()
        )
        confusion_df = checkpoint(
            self.cells.read(
                lambda df: df.filter(in_run_id_range).join(
                    affected_runs_df, "run_id", "semi"
                )
            )
        )

        is_valid = isnotnull("label") & isnotnull("prediction")
        run_stats_df = confusion_df.groupBy("run_id").agg(
            F.sum(when(is_valid, 0).otherwise(col("row_count"))).alias("skipped_rows"),
            F.max("scored_at").alias("last_scored_at"),
        )
        metrics_df = run_stats_df.join(
            overall_metrics(confusion_df.filter(is_valid), ["run_id"]), "run_id", "left"
        )
        updates_df = metrics_df.select(
            "run_id",
            zeroifnull("support").alias("row_count"),
            "skipped_rows",
            "accuracy",
            "macro_f1",
            "last_scored_at",
            lit(batch_id).cast("bigint").alias("batch_id"),
        )
        self.scores.merge(updates_df, batch_id)

    @staticmethod
    def _summed(confusion_df: DataFrame) -> DataFrame:
        return confusion_df.groupBy("run_id", "label", "prediction").agg(
            F.sum("row_count").alias("row_count"), F.max("scored_at").alias("scored_at")
        )
