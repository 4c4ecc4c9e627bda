"""Test the fitting queries on the sample tables using brute force and held-out accuracy."""

import math

import numpy as np
import pytest

from riskgrove.plans.tuning import count_rounds_without_improvement
from riskgrove.queries import fitting
from riskgrove.queries.inputs import load_latest_model
from riskgrove.schema import DEFAULTS_MODEL, FEATURES
from tests import brute_force
from tests.support import assert_same_rows, load_valid_accounts


@pytest.fixture(scope="module")
def accounts(sample_tables):
    return load_valid_accounts(sample_tables)


def binary_entropy(p: float) -> float:
    return -p * math.log(p) - (1 - p) * math.log(1 - p)


def test_exact_fit_matches_brute_force(spark, sample_tables, accounts):
    x, labels = accounts
    base_margin = math.log(labels.sum() / (len(labels) - labels.sum()))
    expected = [
        (
            (tree + 1, node_id, None, None, value, row_count, base_margin)
            if feature is None
            else (
                tree + 1,
                node_id,
                FEATURES[feature],
                threshold,
                None,
                row_count,
                base_margin,
            )
        )
        for tree, node_id, feature, threshold, value, row_count in brute_force.fit_boosted_trees(
            x, labels, 10
        )[
            0
        ]
    ]
    assert_same_rows(fitting.gbt_fit_exact(spark, sample_tables), expected)


def test_default_fit_loss_is_close_to_brute_force(spark, sample_tables, accounts):
    x, labels = accounts
    nodes = sorted(
        fitting.gbt_fit(spark, sample_tables).collect(), key=lambda node: node[:2]
    )
    margin = np.full(len(x), nodes[0].base_margin)
    rows_by_node = {1: np.arange(len(x))}
    for node in nodes:
        rows = rows_by_node[node.node_no]
        assert node.row_count == len(rows) > 0
        if node.feature is None:
            margin[rows] += 0.1 * node.leaf_value
        else:
            is_left = (
                brute_force.round_to_float32(x[rows, FEATURES.index(node.feature)])
                <= node.threshold
            )
            rows_by_node[2 * node.node_no], rows_by_node[2 * node.node_no + 1] = (
                rows[is_left],
                rows[~is_left],
            )
    assert nodes[-1].round_no == 100
    reference_loss = brute_force.log_loss_per_row(
        brute_force.fit_boosted_trees(x, labels, 100)[1][0], labels
    ).mean()
    assert brute_force.log_loss_per_row(margin, labels).mean() < reference_loss + 0.005


def test_multiclass_fit_predicts_held_out_statuses(spark, sample_tables):
    rows = fitting.gbt_fit_multiclass(spark, sample_tables).collect()
    test_rows = [row for row in rows if row.split == "test"]
    assert len(test_rows) == math.ceil(0.25 * len(rows))
    assert (
        np.mean([row.prediction == row.next_month_status for row in test_rows]) >= 0.76
    )
    assert all(1 / 3 <= row.confidence <= 1 for row in rows)


def test_training_scores(spark, sample_tables, accounts):
    metrics = fitting.training_scores(spark, sample_tables).first()
    labels = accounts[1]
    assert metrics[:3] == (len(labels), 23, labels.sum())
    error_count = metrics.false_positives + metrics.defaults - metrics.true_positives
    assert (
        metrics.accuracy
        == pytest.approx(1 - error_count / len(labels))
        == metrics.recall
    )
    assert (
        metrics.accuracy >= 0.88 and metrics.roc_auc >= 0.89 and metrics.log_loss <= 0.3
    )


def test_restarted_fit(spark, sample_tables, accounts):
    rounds = sorted(fitting.gbt_fit_restart(spark, sample_tables).collect())
    assert [row.attempt for row in rounds] == [1] * 41 + [2] * 60
    losses = [row.log_loss for row in rounds]
    assert losses[0] == pytest.approx(binary_entropy(accounts[1].mean()))
    assert losses == sorted(losses, reverse=True) and losses[-1] <= 0.3


def test_continued_training_starts_from_the_stored_model(
    spark, sample_tables, accounts
):
    x, labels = accounts
    stored_model = load_latest_model(spark, sample_tables, DEFAULTS_MODEL)
    rounds = sorted(fitting.gbt_continue_training(spark, sample_tables).collect())
    assert [row.total_rounds - stored_model.rounds for row in rounds] == list(range(21))
    losses = [row.log_loss for row in rounds]
    initial_loss = brute_force.log_loss_per_row(
        brute_force.predict_margin(stored_model, x), labels
    ).mean()
    assert losses[0] == pytest.approx(initial_loss, rel=1e-12)
    assert losses == sorted(losses, reverse=True) and losses[-1] <= initial_loss - 0.002


def test_early_stopping_triggers_after_ten_rounds_without_improvement(
    spark, sample_tables, accounts
):
    rounds = sorted(fitting.gbt_early_stopping(spark, sample_tables).collect())
    losses = [row.validation_log_loss for row in rounds]
    no_improvement = [
        loss >= min(losses[:index]) - 1e-4 for index, loss in enumerate(losses) if index
    ]
    assert [
        end for end in range(10, len(losses)) if all(no_improvement[end - 10 : end])
    ] == [len(no_improvement)]
    assert count_rounds_without_improvement(losses, 1e-4) == 10
    assert [row.round_no for row in rounds if row.is_best] == [np.argmin(losses)]
    assert (
        rounds[0].validation_rows == math.ceil(0.1 * len(accounts[1]))
        and min(losses) <= 0.4
    )


def test_learning_rate_search(spark, sample_tables):
    trials = sorted(fitting.learning_rate_search(spark, sample_tables).collect())
    assert (
        trials[0].train_log_loss > trials[1].train_log_loss > trials[2].train_log_loss
    )
    assert [t for t in trials if t.is_best] == [
        min(trials, key=lambda t: t.test_log_loss)
    ]
    assert all(
        min(t.accuracy, t.roc_auc) >= 0.84 and t.test_log_loss <= 0.4 for t in trials
    )


def test_cross_validation(spark, sample_tables, accounts):
    folds = sorted(fitting.cross_validation(spark, sample_tables).collect())
    labels = accounts[1]
    assert [fold.test_rows for fold in folds] == list(
        map(len, np.array_split(labels, 5))
    )
    assert {fold.train_rows + fold.test_rows for fold in folds} == {len(labels)}
    assert sum(fold.defaults for fold in folds) == labels.sum()
    assert all(min(f.accuracy, f.roc_auc) >= 0.84 and f.log_loss <= 0.4 for f in folds)


def test_fits_one_model_per_dataset(spark, awkward_tables):
    rows = fitting.fit_per_dataset(spark, awkward_tables).collect()
    fits_by_dataset = {row.dataset_name: row for row in rows}
    assert fits_by_dataset.pop("")[1:] == ("skipped", 0, 0, None, None)
    assert {"credit-card", "Credit-Card", "../a"} < fits_by_dataset.keys()
    for row in fits_by_dataset.values():
        assert row.base_margin == math.log(
            row.defaults / (row.train_rows - row.defaults)
        )
        assert row.log_loss <= 0.6 * binary_entropy(row.defaults / row.train_rows)


def test_retraining_serves_the_model_with_lower_log_loss(spark, sample_tables):
    candidate, current = sorted(
        fitting.retrain_and_promote(spark, sample_tables).collect()
    )
    assert candidate.model_version == current.model_version + 1
    assert (
        candidate.serving == (candidate.log_loss < current.log_loss) != current.serving
    )
    assert min(candidate.accuracy, candidate.roc_auc) >= 0.84


def test_prep_then_train_workflow(spark, sample_tables):
    test, train = sorted(fitting.prep_then_train(spark, sample_tables).collect())
    assert test.row_count == math.ceil(0.25 * (test.row_count + train.row_count))
    assert 0 < test.usable_rows < test.row_count and test.model_version == 1
    assert test.accuracy >= 0.84 and test.log_loss <= 0.4


def test_string_label_report_covers_train_and_test_splits(spark, sample_tables):
    rows = fitting.train_any_label(spark, sample_tables).collect()
    for split in ("train", "test"):
        report = {row.row_name: row for row in rows if row.split == split}
        overall = report["accuracy"]
        assert (
            sum(row.support for row in report.values() if row.is_class)
            == overall.split_rows
        )
        assert overall.f1 >= 0.76 and overall.log_loss <= 0.65


def test_stored_confusion_matrix_and_curves_are_consistent(
    spark, sample_tables, accounts
):
    rows = fitting.training_artifacts(spark, sample_tables).collect()
    cells = {
        (r.label, r.prediction): r.row_count
        for r in rows
        if r.artifact == "confusion_matrix"
    }
    assert sum(cells.values()) == rows[0].train_rows == len(accounts[1])
    points_above_cutoff = [
        row for row in rows if row.artifact == "curves" and row.threshold > 0.5
    ]
    operating_point = min(points_above_cutoff, key=lambda row: row.threshold)
    assert operating_point.row_count == cells[0, 1] + cells[1, 1]
    assert operating_point.recall == pytest.approx(cells[1, 1] / accounts[1].sum())
