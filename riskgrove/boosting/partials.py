"""Merge fixed-size NumPy summaries (partial aggregates) across a table's partitions."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

# Per-process limits on the count and size of merged summaries. Above them, use tree aggregation.
MAX_FAN_IN = 64
MAX_MERGED_BYTES = 128 << 20

# Summaries up to this total size are collected directly to the driver to avoid a shuffle.
MAX_COLLECTED_BYTES = 2 << 20

_PARTIALS_SCHEMA = (
    StructType().add("key", "long").add("task", "long").add("summary", "binary")
)

KeyedSummaries = Iterable[tuple[int, Any]]


def fold(summaries: KeyedSummaries, merge: Callable[[Any, Any], Any]) -> dict[int, Any]:
    """Merge summaries by key, in input order."""
    merged: dict[int, Any] = {}
    for key, summary in summaries:
        merged[key] = merge(merged[key], summary) if key in merged else summary
    return merged


def merge_partitions(
    table: DataFrame,
    partitions: int,
    bytes_per_partition: int,
    summarize: Callable[[Iterator[pa.RecordBatch]], KeyedSummaries],
    merge: Callable[[Any, Any], Any],
    conclude: Callable[[int, Any], Any] = lambda _, summary: summary,
    key_count: int = 1,
) -> dict[int, Any]:
    """Run `summarize` on each partition and merge the resulting summaries by key.

    Returns the result of the finalizer `conclude` for each key and its merged summary. Unless the
    summaries are tiny, executors merge and finalize them in up to `key_count` tasks, and only the
    final results are collected.

    Sending a histogram as one value is far cheaper than sending one row per bin to a `groupBy`.
    """

    def serialize(merged: dict[int, Any], task_id: int) -> Iterator[pa.RecordBatch]:
        for key, summary in merged.items():
            row = {
                "key": [key],
                "task": [task_id],
                "summary": [cloudpickle.dumps(summary)],
            }
            yield pa.record_batch(row)

    def deserialize(partials: pa.Table) -> KeyedSummaries:
        # Sort by task so floating-point sums are deterministic across runs.
        for index in partials["task"].to_numpy().argsort():
            yield partials["key"][index].as_py(), cloudpickle.loads(
                partials["summary"][index].as_buffer()
            )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return serialize(
            fold(summarize(batches), merge), TaskContext.get().partitionId()
        )

    def merge_group(key: tuple, partials: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            list(serialize(fold(deserialize(partials), merge), key[1].as_py()))
        )

    def merge_and_finalize(partials: pa.Table) -> dict[int, Any]:
        return {
            key: conclude(key, summary)
            for key, summary in fold(deserialize(partials), merge).items()
        }

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            yield from serialize(
                merge_and_finalize(pa.Table.from_batches(batch_list)), 0
            )

    fan_in = max(2, min(MAX_FAN_IN, MAX_MERGED_BYTES // max(bytes_per_partition, 1)))
    partials_df = table.mapInArrow(summarize_partition, _PARTIALS_SCHEMA)
    while partitions > fan_in:
        partitions = math.ceil(partitions / fan_in)
        grouped_df = partials_df.withColumn("group", floor(col("task") / fan_in))
        partials_df = grouped_df.groupBy("key", "group").applyInArrow(
            merge_group, _PARTIALS_SCHEMA
        )
    if partitions * bytes_per_partition <= MAX_COLLECTED_BYTES:
        return merge_and_finalize(partials_df.toArrow())
    num_tasks = min(key_count, table.sparkSession.sparkContext.defaultParallelism)
    partitioned_df = partials_df.repartitionById(
        num_tasks, (col("key") % num_tasks).cast("int")
    )
    return dict(
        deserialize(
            partitioned_df.mapInArrow(finalize_partition, _PARTIALS_SCHEMA).toArrow()
        )
    )
