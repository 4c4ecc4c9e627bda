"""Test the code paths and query plans that only matter on large or skewed data."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from riskgrove.operators import joins
from riskgrove.operators.ordered import (
    compute_range_bounds,
    with_running_totals,
    with_composite_sort_key,
)
from riskgrove.queries import csv_files, holdout, models, runs, serving
from riskgrove.sources.scratch import materialize, get_checkpoint_dir
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_salts_skewed_keys(spark, monkeypatch, configure, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    join_key = when(col("id") < 3_000, 0).when(col("id") >= 6_000, col("id"))
    skewed_df = spark.range(9_000).withColumn("key", join_key)
    lookup_df = spark.range(8_000).selectExpr("id AS key", "string(id) AS text")

    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    partition_counts = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 2_000


@pytest.mark.parametrize("bounds", [[], [3.0], [-5.0, 0.0, 1.0, 2.5, 17.0, 99.0]])
def test_running_totals_are_independent_of_range_bounds(spark, bounds):
    amounts = [i * i % 7 for i in range(20)]
    rows = [(group, i, amounts[i]) for group in ("a", None) for i in range(20)]
    df = spark.createDataFrame(rows, "name string, place int, amount int")
    cumulative_sums = list(accumulate(amounts))
    expected = [(*row, cumulative_sums[-1], cumulative_sums[row[1]]) for row in rows]
    totals_df = with_running_totals(df, ["name"], col("place"), bounds, ["amount"])
    assert_same_rows(
        totals_df.select(*df.columns, "total_amount", "running_amount"), expected
    )


def test_composite_sort_key_distributes_ties_on_first_sort_column(spark):
    timestamp = when(col("id").between(20_000, 40_000), 30_000).otherwise(
        60_000 - col("id")
    )
    df = spark.range(60_000).select(timestamp.cast("double").alias("moment"), "id")
    keyed_df = with_composite_sort_key(
        df, "position", col("moment"), col("id").cast("double")
    )
    sort_keys = keyed_df.toPandas().sort_values(["moment", "id"]).position
    assert sort_keys.is_monotonic_increasing and sort_keys.value_counts().max() < 4_000


def test_range_bounds_split_tightly_clustered_values(spark):
    clustered_df = spark.range(50_000).select((0.5 + col("id") * 1e-14).alias("score"))
    assert len(compute_range_bounds(clustered_df, col("score"))) == 31


@pytest.mark.parametrize(
    "query",
    [
        models.gbt_predict,
        models.gbt_predict_proba,
        models.segment_report,
        models.riskiest_accounts,
    ]
    + [
        models.version_prediction_shift,
        models.model_save_reload,
        serving.monthly_outcome_report,
    ],
    ids=lambda query: query.__name__,
)
def test_rows_are_scored_once_and_never_cross_joined(spark, awkward_tables, query):
    plan = get_executed_plan(query(spark, awkward_tables))
    assert plan.count("ArrowEvalPython") == 1
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


@pytest.mark.parametrize("query", [models.riskiest_accounts, runs.best_runs])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_tables, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, awkward_tables))
    )


def test_roc_curve_prunes_columns_and_partitions_windows_by_range(
    spark, awkward_tables
):
    plan = get_executed_plan(holdout.roc_curve(spark, awkward_tables))
    read_schemas = set(re.findall(r"ReadSchema: (.*)", plan))
    assert read_schemas == {"struct<run_id:bigint,label:int,score:double>"}
    assert all("_range" in window for window in re.findall(r"Window .*", plan))


def test_csv_lines_are_parsed_once(spark, awkward_tables, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")
    plan = get_executed_plan(csv_files.split_balance(spark, awkward_tables))
    unquote_expr = "regexp_replace(content"
    split_expr = "split("
    assert plan.count(unquote_expr) == plan.count(split_expr) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
