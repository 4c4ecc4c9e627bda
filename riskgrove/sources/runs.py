"""Run tracking storage: an event log and a table of parameters and metrics."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    xxhash64,
)

from riskgrove.sources.batch_table import BatchTable
from riskgrove.sources.tables import create_local_df

FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"

_EVENT_COLUMN_TYPES = {
    "run_id": "bigint",
    "kind": "string",
    "name": "string",
    "experiment": "string",
    "metric_value": "double",
    "text_value": "string",
}


class RunRecord(NamedTuple):
    run_id: int
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]


class RunLog:
    """Log of `start`, `param`, `metric` and `end` run events, consumed by `operators.tracking`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, cluster_by=["run_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    @contextmanager
    def running(
        self, runs_df: DataFrame, job_name: str, experiment: str
    ) -> Iterator[None]:
        """Log a start event per `run_id`, and mark all as failed or killed if the block raises."""
        self._append(
            runs_df,
            array(_build_event_struct("start", experiment=experiment, name=job_name)),
        )
        try:
            yield
        except BaseException as error:
            status = FAILED if isinstance(error, Exception) else KILLED
            self._append(runs_df, array(_build_event_struct("end", text_value=status)))
            raise

    def end(self, runs_df: DataFrame) -> None:
        """Log each run's `params` and `metrics` map entries, and an end event with its `status`."""
        param_events = transform(
            map_entries("params"),
            lambda p: _build_event_struct("param", name=p.key, text_value=p.value),
        )
        metric_events = transform(
            map_entries("metrics"),
            lambda m: _build_event_struct("metric", name=m.key, metric_value=m.value),
        )
        end_events = array(_build_event_struct("end", text_value=col("status")))
        self._append(runs_df, concat(param_events, metric_events, end_events))

    def _append(self, runs_df: DataFrame, events: Column) -> None:
        now = lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
        event_id = xxhash64("run_id", "kind", "name", now).alias("event_id")
        events_df = runs_df.select("run_id", inline(events))
        self._table.merge(events_df.select(event_id, "*", now.alias("logged_at")))


def _build_event_struct(kind: str, **values: Column | str) -> Column:
    fields = ["experiment", "name", "metric_value", "text_value"]
    typed_cols = (
        lit(values.get(name)).cast(_EVENT_COLUMN_TYPES[name]).alias(name)
        for name in fields
    )
    return struct(lit(kind).alias("kind"), *typed_cols)


class RunTable:
    """One row per finished run and `param` or `metric`. Logging a run again replaces its rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = BatchTable(spark, path, cluster_by=["experiment", "run_id"])

    def log(self, df: DataFrame) -> None:
        """Log any number of runs from a DataFrame that matches the table schema."""
        batch_id = lit(self._table.next_batch_id()).alias("batch_id")
        self._table.merge(df.select(*_EVENT_COLUMN_TYPES, batch_id))

    def log_runs(self, experiment: str, runs: Iterable[RunRecord]) -> None:
        rows = []
        for run_id, params, metrics in runs:
            for name, value in params.items():
                rows.append((run_id, "param", name, experiment, None, str(value)))
            for name, value in metrics.items():
                rows.append((run_id, "metric", name, experiment, value, None))
        self.log(
            create_local_df(
                self.spark, rows, ", ".join(map(" ".join, _EVENT_COLUMN_TYPES.items()))
            )
        )

    def read(
        self, experiment: str | None = None, run_id: int | None = None
    ) -> DataFrame:
        """Return the latest rows for each run, optionally filtered by experiment or run ID."""
        df = self._table.read()
        if run_id is not None:
            df = df.filter(col("run_id") == run_id)
        latest_batches_df = df.groupBy("run_id").agg(
            F.max("batch_id").alias("batch_id")
        )
        if experiment is not None:
            df = df.filter(col("experiment") == experiment)
        return df.join(latest_batches_df, ["run_id", "batch_id"], "left_semi").select(
            *_EVENT_COLUMN_TYPES
        )

    def has_run(self, run_id: int) -> bool:
        return self._table.exists() and not self.read(run_id=run_id).isEmpty()
