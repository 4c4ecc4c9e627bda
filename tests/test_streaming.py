"""Test that streaming jobs recover from a mid-batch failure and match the batch results."""

from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    right,
    spark_partition_id,
    to_date,
)

from riskgrove import schema
from riskgrove.functions.probability import sigmoid
from riskgrove.operators import classification, monitoring, requests
from riskgrove.queries import inputs
from riskgrove.sources.files import Files
from riskgrove.sources.tables import create_local_df, read_table
from riskgrove.streaming.base import StreamJob, read_parquet_stream, filter_by_keys
from riskgrove.streaming.evaluation import OutcomeMatching, RunScores
from riskgrove.streaming.ingest import AccountSplit, ExportIngest, read_export_stream
from riskgrove.streaming.scoring import (
    DailyScores,
    LatestScores,
    RequestLog,
    RequestScoring,
)
from tests.awkward_tables import HEADER
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMAS = {
    "credit_accounts": schema.ACCOUNTS_SCHEMA,
    "holdout_scores": schema.HOLDOUT_SCHEMA,
    "payment_outcomes": schema.OUTCOMES_SCHEMA,
    "score_requests": schema.REQUESTS_SCHEMA,
}


@pytest.fixture(scope="module")
def catalog(spark, awkward_tables):
    return inputs.catalog(spark, awkward_tables)


@pytest.fixture(scope="module")
def scored(spark, awkward_tables, catalog) -> DataFrame:
    margins = requests.default_margins(
        read_table(spark, awkward_tables, "score_requests"), catalog
    )
    probability = sigmoid(col("margin")).alias("probability")
    return margins.distinct().select("*", requests.model_id(catalog), probability)


def inject_failure_after_first_commit(job: StreamJob, *streams: DataFrame) -> None:
    """Fail the job after one table commits the micro-batch but before the stream checkpoints it."""
    original_create = Files.create

    def create_then_fail(files: Files, path: str, data: bytes) -> None:
        original_create(files, path, data)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "create", create_then_fail)
        job.catch_up(*streams)


@pytest.fixture
def feed(spark, awkward_tables, tmp_path):
    """Stream randomly ordered rows in three chunks, with a new job for each and one injected failure."""

    def run(
        job_factory: Callable[[str], StreamJob],
        *table_names: str,
        inject_failure: bool = True,
    ) -> DataFrame:
        for chunk in range(3):
            for name in table_names:
                table = pq.read_table(Path(awkward_tables) / f"{name}.parquet")
                row_indices = np.array_split(
                    np.random.default_rng(0).permutation(len(table)), 3
                )[chunk]
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    table.take(row_indices), tmp_path / name / f"{chunk}.parquet"
                )
            streams = [
                read_parquet_stream(spark, str(tmp_path / n), SCHEMAS[n], 1)
                for n in table_names
            ]
            if inject_failure and chunk == 1:
                inject_failure_after_first_commit(
                    job_factory(str(tmp_path / "job")), *streams
                )
            else:
                result = job_factory(str(tmp_path / "job")).catch_up(*streams)
        return result

    return run


def test_each_request_is_scored_exactly_once(spark, awkward_tables, catalog, feed):
    scores_df = feed(
        lambda job_dir: RequestScoring(spark, job_dir, catalog), "score_requests"
    )
    requests_df = read_table(spark, awkward_tables, "score_requests")
    assert_same_rows(
        scores_df,
        requests.score_requests(requests_df, catalog, "requested_at").collect(),
    )


def test_late_request_does_not_overwrite_newer_score(spark, catalog, scored, feed):
    latest_df = feed(
        lambda job_dir: LatestScores(spark, job_dir, catalog), "score_requests"
    )
    expected = {}
    for row in scored.dropna().orderBy("requested_at", "request_id").collect():
        entry = list(catalog)[row.model_no]
        values = (row.request_id, row.requested_at, entry.version, row.probability)
        expected[row.account_id, entry.name] = values
    assert_same_rows(latest_df, [key + values for key, values in expected.items()])


def test_daily_totals_deduplicate_requests(spark, catalog, scored, feed):
    daily_df = feed(
        lambda job_dir: DailyScores(spark, job_dir, catalog), "score_requests"
    )
    expected = scored.groupBy("model_id", to_date("requested_at")).agg(
        count("*"), count_if(col("margin") > 0), avg("probability")
    )
    assert_same_rows(daily_df, expected.collect())


def test_outcome_join_is_independent_of_arrival_order(
    spark, awkward_tables, catalog, scored, feed
):
    table_names = ("score_requests", "payment_outcomes")
    labelled_df = feed(
        lambda job_dir: OutcomeMatching(spark, job_dir, catalog), *table_names
    )
    reports = monitoring.clean_outcome_reports(
        read_table(spark, awkward_tables, "payment_outcomes")
    )
    expected = monitoring.with_due_month(scored).join(
        monitoring.last_reports(reports), monitoring.OUTCOME_KEY
    )
    assert_same_rows(labelled_df, expected.select(labelled_df.columns).collect())


def test_run_metrics_count_each_row_exactly_once(spark, awkward_tables, feed):
    metrics_df = feed(lambda job_dir: RunScores(spark, job_dir), "holdout_scores")
    holdout_df = read_table(spark, awkward_tables, "holdout_scores")
    counts = classification.confusion_counts(holdout_df, ["run_id"])
    expected = classification.overall_metrics(counts, ["run_id"])
    assert_same_rows(
        metrics_df.filter("row_count > 0").select(
            "run_id", "row_count", "accuracy", "macro_f1"
        ),
        expected.select("run_id", "support", "accuracy", "macro_f1").collect(),
    )
    assert (
        metrics_df.selectExpr("sum(row_count + skipped_rows)").first()[0]
        == holdout_df.count()
    )


def test_each_export_is_ingested_exactly_once(spark, tmp_path):
    # Each synthetic export has two identical valid rows, a row with missing fields and a misquoted line.
    row = "7,100" + ",2" * 22 + ",1"
    landing_dir = tmp_path / "landing"
    job = ExportIngest(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    for name in "abc":
        (landing_dir / name).write_text(
            "\n".join(["title", f"ID,{HEADER}", row, row, "8,1", '9"'])
        )
        if name == "b":
            inject_failure_after_first_commit(
                job, read_export_stream(spark, str(landing_dir))
            )
        else:
            job.catch_up(read_export_stream(spark, str(landing_dir)))
    file_stats = job.result().withColumn("file_path", right("file_path", lit(1)))
    assert collect_sorted_rows(file_stats) == [(name, 2, 2, 2, 200.0) for name in "abc"]


def test_late_request_lookup_reads_only_matching_month_partitions(spark, tmp_path):
    def make_requests(*id_month_pairs: tuple[int, int]) -> DataFrame:
        rows = [
            (request_id, datetime(2025, month, 15))
            for request_id, month in id_month_pairs
        ]
        return create_local_df(
            spark, rows, "request_id long, requested_at timestamp_ntz"
        )

    request_log = RequestLog(spark, str(tmp_path))
    request_log.add_unseen(make_requests(*((month, month) for month in range(1, 8))), 0)
    late_df = make_requests((1, 1), (70, 7))
    seen_df = filter_by_keys(
        request_log,
        late_df.selectExpr("request_id", "date(requested_at) AS request_day"),
    )
    assert collect_sorted_rows(seen_df) == [(1, date(2025, 1, 15))]
    scanned_partitions = {Path(file).parent.name for file in seen_df.inputFiles()}
    assert scanned_partitions == {"month=202501", "month=202507"}

    request_log.add_unseen(late_df, 1)
    request_log.add_unseen(make_requests(), 2)
    request_log.add_unseen(make_requests((90, 9)), 3)
    assert sorted(row.request_id for row in request_log.read().collect()) == [
        *range(1, 8),
        70,
        90,
    ]


def test_account_split_writes_no_duplicates_after_task_failure(
    spark, awkward_tables, tmp_path
):
    accounts = inputs.accounts(spark, awkward_tables)
    landing_dir = str(tmp_path / "landing")
    accounts.repartition(4).write.parquet(landing_dir)
    job = AccountSplit(spark, str(tmp_path / "job"))
    stream = read_parquet_stream(spark, landing_dir, schema.ACCOUNTS_SCHEMA, 4)
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream.filter(isnull(assert_true(spark_partition_id() != 0))))
    job.catch_up(stream)
    assert_same_rows(
        job.table("train", "test", "quarantine").drop("split"), accounts.collect()
    )
