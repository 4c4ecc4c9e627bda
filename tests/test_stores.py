"""Test crash recovery and idempotency for tables, dataset versions, models and run records."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from riskgrove.plans.log_tables import PublishedVersions
from riskgrove.queries import inputs
from riskgrove.schema import DEFAULTS_MODEL
from riskgrove.sources import batch_table
from riskgrove.sources.batch_table import BatchTable
from riskgrove.sources.files import Files
from riskgrove.sources.model_files import load_model, save_model, save_model_idempotent
from riskgrove.sources.tables import collect_bounded, read_table
from tests.support import assert_same_rows, collect_sorted_rows, stopped_at


@pytest.fixture(scope="module")
def catalog(spark, awkward_tables):
    return inputs.catalog(spark, awkward_tables)


def summed(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_batch_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), summed)
    batch_df = spark.range(2).withColumn("n", lit(1))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(batch_df, 0)
    with stopped_at("riskgrove.sources.files.Files.create"):
        table.merge(batch_df, 1)
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1)]
    table.merge(batch_df, 1)
    table.merge(batch_df, 1)
    assert collect_sorted_rows(table.read()) == [(0, 2), (1, 2)]
    table.replace(batch_df.filter("id = 1"))
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_batches_are_compacted_into_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MIN_OPEN_BATCHES", 2)
    table = BatchTable(spark, str(tmp_path), summed, cluster_by=["id"])
    for i in range(1, 8):
        table.merge(spark.range(2).withColumn("n", lit(i)))
        assert collect_sorted_rows(table.last_batch()) == [(0, i), (1, i)]
    assert collect_sorted_rows(table.read()) == [(0, 28), (1, 28)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_writer_removes_only_its_own_superseded_directories(spark, tmp_path):
    BatchTable(spark, str(tmp_path)).replace(spark.range(1))
    (other_writer_dir,), table = tmp_path.iterdir(), BatchTable(spark, str(tmp_path))
    for row_count in range(2, 6):
        table.replace(spark.range(row_count))
    assert table.read().count() == 5
    assert other_writer_dir.exists() and len(list(tmp_path.iterdir())) == 3


def test_in_flight_batch_survives_concurrent_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MIN_OPEN_BATCHES", 2)
    concurrent_writer = BatchTable(spark, str(tmp_path))

    def inject_concurrent_merges(rows):
        for i in range(1, 5):
            concurrent_writer.merge(spark.range(i, i + 1))
        return rows

    BatchTable(spark, str(tmp_path), inject_concurrent_merges).merge(spark.range(1))
    assert list(tmp_path.glob("*-snapshot-*"))
    assert collect_sorted_rows(concurrent_writer.read()) == collect_sorted_rows(
        spark.range(5)
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, catalog):
    for entry in catalog:
        save_model(spark, entry.model, str(tmp_path / str(entry.model_id)))
        assert load_model(spark, str(tmp_path / str(entry.model_id))) == entry.model
    model_dir = str(tmp_path / str(entry.model_id))
    save_model_idempotent(spark, entry.model, model_dir)
    with pytest.raises(FileExistsError):
        save_model(spark, entry.model, model_dir)
    with pytest.raises(FileExistsError):
        save_model_idempotent(
            spark, replace(entry.model, learning_rate=0.123), model_dir
        )


def test_published_version_numbers_are_stable_across_batching_and_replay(
    spark, tmp_path, awkward_tables
):
    events = read_table(spark, awkward_tables, "run_events")
    existing_versions = read_table(spark, awkward_tables, "model_versions")
    single_batch, incremental = (
        PublishedVersions(spark, str(tmp_path / name), existing_versions)
        for name in "ab"
    )
    single_batch.apply(events)
    for batch_df in (events.filter("logged_at < '2025-03-09 02:40'"), events, events):
        incremental.apply(batch_df)
    assert_same_rows(incremental.read(), single_batch.read().collect())
    assert (
        single_batch.read().filter("run_id IS NULL").count()
        == existing_versions.count()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_merge_does_not_rewrite_large_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MIN_OPEN_BATCHES", 2)
    table = BatchTable(spark, str(tmp_path))
    table.merge(spark.range(10, 100_000))
    original_files = set(table.read().inputFiles())
    for i in range(6):
        table.merge(spark.range(i, i + 1))
    assert list(tmp_path.glob("*-snapshot-*")) and original_files < set(
        table.read().inputFiles()
    )

    table.compact()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert BatchTable(spark, str(tmp_path)).read().count() == 99_996
