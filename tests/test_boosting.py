"""Test the boosting implementation against a brute-force reference and hand-computed values."""

import math
from functools import reduce
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, expr

from riskgrove.boosting import blocks, partials
from riskgrove.boosting import fit as fitting
from riskgrove.boosting.bins import Bins, SharedCodes, count_values, merge_counts
from riskgrove.boosting.blocks import count_feature_values
from riskgrove.boosting.fit import fit, fit_many
from riskgrove.boosting.params import METHODS, FitRequest, Params
from riskgrove.operators.predict import predict
from riskgrove.sources.scratch import checkpoint
from tests import brute_force
from tests.support import (
    FEATURE_NAMES,
    assert_same_rows,
    make_training_df,
    make_synthetic_data,
)


@pytest.mark.parametrize("method", METHODS)
def test_two_rounds_of_stumps_match_hand_computed_values(spark, method):
    df = spark.createDataFrame(
        zip(range(1, 9), [0, 0, 0, 0, 1, 0, 1, 1]), "x int, label int"
    )
    fitted = fit(df, ["x"], "label", Params(2, max_depth=1, method=method))
    first, second = fitted.model.trees
    assert fitted.model.base_margins == (math.log(3 / 5),)
    assert (first[1].threshold, second[1].threshold) == (4.5, 6.5)
    leaf_values = [
        tree[node_id].value for tree in (first, second) for node_id in (2, 3)
    ]
    assert leaf_values == pytest.approx([-1.6, 1.6, -0.854573, 2.420240], abs=1e-6)
    assert fitted.train_loss[1:] == pytest.approx([0.604561, 0.558875], abs=1e-6)


def test_multiclass_predictions_preserve_label_type(spark):
    df = spark.createDataFrame(
        zip(range(1, 7), "aaabbc"), "`x.1` int, `the label` string"
    )
    model = fit(df, ["x.1"], "the label", Params(1, max_depth=1)).model
    assert [tree[1].threshold for tree in model.trees] == [3.5, 3.5, 5.5]
    last_row = predict(df, model).where("`x.1` = 6").first()
    assert last_row.prediction == "a"
    assert last_row.probabilities == pytest.approx(
        [0.414926, 0.349313, 0.235761], abs=1e-6
    )


@pytest.mark.parametrize(("classes", "max_bins"), [(2, 2), (2, 256), (3, 16)])
def test_exact_search_matches_brute_force_regardless_of_max_bins(
    spark, classes, max_bins
):
    x, labels = make_synthetic_data(900, classes)
    params = Params(3, 0.5, max_bins=max_bins, method="exact")
    model = fit(
        make_training_df(spark, x, labels).repartition(5),
        FEATURE_NAMES,
        "label",
        params,
    ).model
    assert_same_rows(
        brute_force.flatten_model_nodes(model),
        brute_force.fit_boosted_trees(x, labels, 3, 0.5)[0],
    )


def test_greedy_search_is_exact_on_low_cardinality_features_across_segments(spark):
    x, labels = make_synthetic_data(600)
    x = x.round()
    model = fit(
        make_training_df(spark, x, labels),
        FEATURE_NAMES,
        "label",
        Params(23, method="greedy"),
    ).model
    assert_same_rows(
        brute_force.flatten_model_nodes(model),
        brute_force.fit_boosted_trees(x, labels, 23)[0],
    )


@pytest.mark.parametrize("depth", [2, 3, 5])
def test_staggered_trees_have_exact_row_counts_newton_steps_and_losses(spark, depth):
    x, labels = make_synthetic_data(3_000)
    fitted = fit(
        make_training_df(spark, x, labels),
        FEATURE_NAMES,
        "label",
        Params(22, max_depth=depth),
    )
    assert fitted.model.rounds == 22
    for index, tree in enumerate(fitted.model.trees):
        margin = brute_force.predict_margin(fitted.model.first_rounds(index), x)
        loss = brute_force.log_loss_per_row(margin, labels).mean()
        assert fitted.train_loss[index] == pytest.approx(loss)
        p = brute_force.sigmoid(margin)
        for node_id, rows in brute_force.rows_by_node(tree, x).items():
            assert tree[node_id].rows == len(rows) > 0 and node_id < 2 ** (depth + 1)
            newton_step = (labels - p)[rows].sum() / (p * (1 - p))[rows].sum()
            assert tree[node_id].value == pytest.approx(newton_step, abs=1e-9)
    reference_margin = brute_force.fit_boosted_trees(x, labels, 22, depth=depth)[1][0]
    assert (
        fitted.train_loss[-1]
        < brute_force.log_loss_per_row(reference_margin, labels).mean() + 0.01
    )


def test_partitioning_and_tree_aggregation_do_not_change_the_model(spark, monkeypatch):
    df = make_training_df(spark, *make_synthetic_data(12_000))
    expected = fit(df.coalesce(1), FEATURE_NAMES, "label", Params(4)).model
    monkeypatch.setattr(partials, "MAX_FAN_IN", 2)
    monkeypatch.setattr("riskgrove.boosting.blocks.MAX_TASK_SIZE", 2_500)
    actual = fit(df.repartition(7), FEATURE_NAMES, "label", Params(4)).model
    assert_same_rows(
        brute_force.flatten_model_nodes(actual),
        brute_force.flatten_model_nodes(expected),
    )


def test_fit_many_matches_separate_fits(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_WAVE_MARGINS", 2)
    df = make_training_df(spark, *make_synthetic_data(2_000)).withColumn(
        "group", expr("pmod(hash(a), 3)")
    )
    requests = [
        FitRequest(p) for p in (Params(3), Params(5, 0.3, max_depth=2), Params(2))
    ]
    results = fit_many(df, FEATURE_NAMES, "label", requests, col("group"))
    for group, (request, fitted) in enumerate(zip(requests, results, strict=True)):
        expected = fit(
            df.where(col("group") == group), FEATURE_NAMES, "label", request.params
        )
        assert_same_rows(
            brute_force.flatten_model_nodes(fitted.model),
            brute_force.flatten_model_nodes(expected.model),
        )


def test_held_out_rows_are_evaluated_but_excluded_from_training(spark):
    x, labels = make_synthetic_data(1_500)
    df = make_training_df(spark, x, labels)
    is_held_out = x[:, 1] > 1
    fitted = fit(df, FEATURE_NAMES, "label", Params(4), held_out=col("b") > 1)
    expected = fit(df.where("b <= 1"), FEATURE_NAMES, "label", Params(4))
    assert_same_rows(
        brute_force.flatten_model_nodes(fitted.model),
        brute_force.flatten_model_nodes(expected.model),
    )
    losses = brute_force.log_loss_per_row(
        brute_force.predict_margin(fitted.model, x[is_held_out]), labels[is_held_out]
    )
    assert fitted.held_out_loss[-1] == pytest.approx(losses.mean())


def test_fit_recovers_from_cache_eviction(spark):
    def clear_cache(_) -> bool:
        spark.catalog.clearCache()
        return False

    df = make_training_df(spark, *make_synthetic_data(500))
    fitted = fit(df, FEATURE_NAMES, "label", Params(3), should_stop=clear_cache)
    assert fitted == fit(df, FEATURE_NAMES, "label", Params(3))


def test_blocks_are_checkpointed_periodically_and_recomputed_from_last_checkpoint(
    spark, monkeypatch
):
    monkeypatch.setattr("riskgrove.boosting.booster.SEGMENT_ROUNDS", 1)
    monkeypatch.setattr(blocks, "checkpoint", checkpoint_spy := Mock(wraps=checkpoint))
    x, labels = make_synthetic_data(400)
    x = x.round()
    params = Params(8, max_depth=1, method="greedy")
    df = make_training_df(spark, x, labels)
    fitted = fit(
        df,
        FEATURE_NAMES,
        "label",
        params,
        should_stop=lambda _: spark.catalog.clearCache(),
    )
    expected = brute_force.fit_boosted_trees(x, labels, 8, depth=1)[0]
    assert_same_rows(brute_force.flatten_model_nodes(fitted.model), expected)
    # Two checkpoints to pack and distribute the blocks, and one after the fifth segment.
    assert checkpoint_spy.call_count == 3


def test_fit_recovers_from_tasks_that_fail_after_emitting_output(spark, monkeypatch):
    df = make_training_df(spark, *make_synthetic_data(500))
    expected = fit(df, FEATURE_NAMES, "label", Params(2, method="exact"))
    map_in_arrow = type(df).mapInArrow

    def flaky_map_in_arrow(input_df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if (
                TaskContext.get().partitionId()
                == TaskContext.get().attemptNumber()
                == 0
            ):
                raise InterruptedError

        return map_in_arrow(input_df, fail_first_attempt, schema)

    monkeypatch.setattr(type(df), "mapInArrow", flaky_map_in_arrow)
    retried = fit(df, FEATURE_NAMES, "label", Params(2, method="exact"))
    assert_same_rows(
        brute_force.flatten_model_nodes(retried.model),
        brute_force.flatten_model_nodes(expected.model),
    )


def test_fit_handles_extreme_constant_and_boolean_features(spark):
    rows = [(x, 7, True, x > 0) for x in (-1e300, -0.0, 0.0, 1e300)]
    df = spark.createDataFrame(
        rows, "x double, constant int, flag boolean, label boolean"
    )
    model = fit(df, ["constant", "flag", "x"], "label", Params(3, 1.0)).model
    assert predict(df, model).where("prediction != label").count() == 0
    root_only_model = fit(df, ["constant"], "label", Params(2)).model
    assert [list(tree) for tree in root_only_model.trees] == [[1], [1]]


@pytest.mark.parametrize(
    ("rows", "schema", "message"),
    [
        ([(1.0, 1), (2.0, 1)], "x double, label int", "at least two classes"),
        ([], "x double, label int", "at least two classes"),
        (
            [(1.0, 0), (None, 1), (math.nan, 1), (math.inf, 1)],
            "x double, label int",
            "3 rows",
        ),
        ([(1.0, 0), (2.0, 1), (3.0, None)], "x double, label int", "1 rows"),
        ([("1", 0), ("2", 1)], "x string, label int", "'x' is not numeric"),
        ([(1.0, 0)], "x double, y int", "no column 'label'"),
    ],
)
def test_fit_rejects_invalid_training_data(spark, rows, schema, message):
    with pytest.raises(ValueError, match=message):
        fit(spark.createDataFrame(rows, schema), ["x"], "label")


@pytest.mark.parametrize(
    "setting",
    [
        {"n_estimators": 0},
        {"learning_rate": 0},
        {"max_depth": 8},
        {"max_bins": 1},
        {"method": "x"},
    ],
)
def test_params_rejects_invalid_values(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Params(**setting)


@settings(max_examples=25, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 9), st.sampled_from([1e-4, 1.0, 1e9]))
def test_bins_are_independent_of_partitioning(seed, num_partitions, scale):
    values = (1_000 + scale * np.random.default_rng(seed).normal(size=20_000)).astype(
        np.float32
    )
    expected = Bins([count_values(values)], 256)
    merged = Bins(
        [
            reduce(
                merge_counts, map(count_values, np.array_split(values, num_partitions))
            )
        ],
        256,
    )
    assert (expected.low == merged.low).all() and (expected.high == merged.high).all()
    codes = expected.encode(values[None])[0]
    assert (expected.low[codes] <= values).all() and (
        values <= expected.high[codes]
    ).all()


def test_outliers_do_not_collapse_a_dense_range_into_one_bin(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = np.r_[rng.uniform(1000, 1001, 392_000), rng.lognormal(7, 3, 8_000)].astype(
        np.float32
    )
    pd.DataFrame({"x": x, "label": x > 1000.4}).to_parquet(tmp_path / "rows.parquet")
    df = spark.read.parquet(str(tmp_path))
    prepared_df = df.selectExpr("0 AS group", "false AS held_out", "0 AS target", "x")
    counts = (
        count_feature_values(prepared_df.repartition(n), n, {0: [0]})[0] for n in (2, 5)
    )
    bins_a, bins_b = (Bins(value_counts, 256) for value_counts in counts)
    assert np.bincount(bins_a.encode(x[None])[0]).max() <= 2 * len(x) / 256
    assert bins_a.high.tolist() == bins_b.high.tolist()

    model = fit(df, ["x"], "label", Params(5, 0.5)).model
    assert predict(df, model).where("prediction = label").count() >= 0.99 * len(x)


def test_params_records_the_effective_method():
    assert (Params(max_depth=3).method, Params(max_depth=4).method) == (
        "staggered",
        "greedy",
    )


def test_fits_on_shared_rows_match_separate_fits(spark, monkeypatch):
    monkeypatch.setattr("riskgrove.boosting.booster.SEGMENT_ROUNDS", 2)
    monkeypatch.setattr(fitting, "MAX_WAVE_MARGINS", 2)
    df = make_training_df(spark, *make_synthetic_data(500))
    trials = [Params(1), Params(3, 0.5), Params(1, 0.3)]
    results = fit_many(df, FEATURE_NAMES, "label", list(map(FitRequest, trials)))
    for params, fitted in zip(trials, results, strict=True):
        assert fitted.train_loss == pytest.approx(
            fit(df, FEATURE_NAMES, "label", params).train_loss
        )


def test_fits_on_overlapping_groups_do_not_leak_the_excluded_group(spark, monkeypatch):
    monkeypatch.setattr("riskgrove.boosting.booster.SEGMENT_ROUNDS", 2)
    df = make_training_df(spark, *make_synthetic_data(1_500))
    group = expr("pmod(hash(a), 3)")
    trials = [Params(3), Params(3, max_bins=16), Params(1, max_depth=2, method="exact")]
    requests = list(map(FitRequest, trials))
    train_groups = [[1, 2], [0, 2], [0, 1]]
    results = fit_many(
        df, FEATURE_NAMES, "label", requests, group, groups_of=train_groups
    )
    for excluded_group, (params, fitted) in enumerate(
        zip(trials, results, strict=True)
    ):
        expected = fit(
            df.where(group != excluded_group), FEATURE_NAMES, "label", params
        )
        assert_same_rows(
            brute_force.flatten_model_nodes(fitted.model),
            brute_force.flatten_model_nodes(expected.model),
        )


def test_fit_many_rejects_overlapping_fits_with_different_classes(spark):
    df = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c")], "x int, label string")
    requests = [FitRequest(Params(1))] * 2
    with pytest.raises(ValueError, match="same classes"):
        fit_many(df, ["x"], "label", requests, col("x"), groups_of=[[0], [0, 1]])


@settings(max_examples=25, deadline=None, database=None)
@given(st.integers(0, 2**32), st.lists(st.integers(2, 256), min_size=1, max_size=6))
def test_shared_codes_match_per_fit_encoding(seed, bin_limits):
    matrix = np.random.default_rng(seed).normal(size=(3, 2_000)).astype(np.float32)
    bins = {
        fit_id: Bins(list(map(count_values, matrix)), max_bins)
        for fit_id, max_bins in enumerate(bin_limits)
    }
    codes = SharedCodes.of(matrix, bins)
    assert codes.joint.nbytes == matrix.size * min(2, len(bins))
    assert all(
        (codes.seen_by(fit_id) == fit_bins.encode(matrix)).all()
        for fit_id, fit_bins in bins.items()
    )


def test_small_groups_are_fitted_in_tasks_and_remaining_groups_in_waves(
    spark, monkeypatch
):
    df = make_training_df(spark, *make_synthetic_data(3_000, 3))
    held_out = col("b") > 3
    group = expr("least(pmod(hash(b, a), 12), 5)")
    progress = []
    requests = [FitRequest(Params(2 + i % 2, max_bins=16 << i % 5)) for i in range(6)]
    requests[0] = FitRequest(Params(22, max_depth=2))
    requests[1] = FitRequest(Params(2), on_progress=progress.append)
    single_wave_results = fit_many(
        df, FEATURE_NAMES, "label", requests, group, held_out
    )

    monkeypatch.setattr(fitting, "MAX_WAVE_MARGINS", 6)
    monkeypatch.setattr(fitting, "MAX_SMALL_GROUP_VALUES", 7_000)
    monkeypatch.setattr(
        fitting, "_fit_wave", fit_wave_spy := Mock(wraps=fitting._fit_wave)
    )
    results = fit_many(df, FEATURE_NAMES, "label", requests, group, held_out)
    assert [list(call.args[1]) for call in fit_wave_spy.call_args_list] == [[1, 5]]
    assert len(progress) == 2
    for actual, expected in zip(results, single_wave_results, strict=True):
        assert_same_rows(
            brute_force.flatten_model_nodes(actual.model),
            brute_force.flatten_model_nodes(expected.model),
        )
        assert actual.train_loss == pytest.approx(expected.train_loss)
        assert actual.held_out_loss == pytest.approx(expected.held_out_loss)
