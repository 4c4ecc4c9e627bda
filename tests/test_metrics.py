"""Test metrics against hand-computed values, and approximations against exact results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskgrove.operators import classification, curves
from riskgrove.operators.evaluation import binary_classification_metrics
from riskgrove.queries import holdout
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows


def load_scores_by_run(tables_dir: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    scored_pdf = pd.read_parquet(f"{tables_dir}/holdout_scores.parquet")
    valid_pdf = scored_pdf[
        scored_pdf.label.isin([0, 1]) & scored_pdf.score.between(0, 1)
    ]
    return {
        run: (g.score.to_numpy(), g.label.to_numpy())
        for run, g in valid_pdf.groupby("run_id")
    }


def assert_close_to_bootstrap(row, scores: np.ndarray, labels: np.ndarray) -> None:
    resamples = np.random.default_rng(0).integers(
        len(scores), size=(2_000, len(scores))
    )
    aucs = [
        brute_force.roc_auc(scores[indices], labels[indices]) for indices in resamples
    ]
    lower, upper = np.quantile(aucs, [0.025, 0.975])
    assert row.roc_auc == pytest.approx(brute_force.roc_auc(scores, labels))
    tolerance = (upper - lower) / 4 + 0.001
    assert [row.lower_bound, row.upper_bound] == pytest.approx(
        [lower, upper], abs=tolerance
    )


def test_report_handles_unpredicted_and_zero_support_classes(spark):
    pairs = zip([0, 0, 0, 0, 0, 1, 1, 1, 2, 2], [0, 0, 0, 0, 1, 1, 1, 0, 0, 3])
    scored_df = spark.createDataFrame(pairs, "label int, prediction int")
    counts_df = classification.confusion_counts(scored_df)
    assert_same_rows(
        classification.full_report(counts_df),
        [
            ("0", 2 / 3, 0.8, 8 / 11, 5),
            ("1", 2 / 3, 2 / 3, 2 / 3, 3),
            ("2", 0.0, 0.0, 0.0, 2),
            ("3", 0.0, 0.0, 0.0, 0),
            ("accuracy", 0.6, 0.6, 0.6, 10),
            ("macro avg", 1 / 3, 11 / 30, 23 / 66, 10),
            ("weighted avg", 8 / 15, 0.6, 31 / 55, 10),
        ],
    )
    assert classification.confusion_matrix(counts_df).count() == 16
    assert classification.full_report(counts_df.limit(0)).isEmpty()


def test_curves_with_tied_scores(spark):
    pairs = zip([1, 0, 1, 1, 0, 1, 0, 0], [0.9, 0.8, 0.8, 0.6, 0.4, 0.3, 0.3, 0.1])
    scored_df = spark.createDataFrame(pairs, "label int, score double")
    cumulative_df = curves.cumulative_score_counts(scored_df)
    assert [
        row[-1] for row in collect_sorted_rows(curves.roc_curve(cumulative_df))
    ] == [0, 0.25, 0.25, 0.5, 0.75, 1]
    assert curves.roc_auc(cumulative_df).first() == (4, 4, 0.75)
    assert curves.average_precision(cumulative_df).first()[-1] == pytest.approx(
        0.747024, abs=1e-6
    )
    assert classification.log_loss(scored_df).first().log_loss == pytest.approx(
        0.578200, abs=1e-6
    )


def test_binary_metrics_match_multiclass_metrics(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 500)
    margins = (rng.normal(size=500) + labels - 0.7).round(1)
    scored_df = spark.createDataFrame(pa.table({"label": labels, "margin": margins}))
    binary_metrics = binary_classification_metrics(scored_df).first()
    predictions_df = scored_df.selectExpr("label", "bigint(margin > 0) AS prediction")
    counts_df = classification.confusion_counts(predictions_df)
    multiclass_metrics = classification.overall_metrics(counts_df).first()
    for name in classification.METRICS:
        assert binary_metrics[name] == pytest.approx(
            multiclass_metrics[f"weighted_{name}"]
        )
    assert binary_metrics.roc_auc == pytest.approx(brute_force.roc_auc(margins, labels))
    assert binary_metrics.log_loss == pytest.approx(
        brute_force.log_loss_per_row(margins, labels).mean()
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_approx_roc_auc_is_close_to_exact(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    runs = load_scores_by_run(tables_dir)
    estimates = holdout.approx_roc_auc(spark, tables_dir).collect()
    assert len(estimates) == len(runs)
    for row in estimates:
        scores, labels = runs[row.run_id]
        assert (row.positives, row.negatives) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        exact_auc = (
            brute_force.roc_auc(scores, labels)
            if row.positives and row.negatives
            else None
        )
        assert row.roc_auc == pytest.approx(exact_auc, abs=0.003)


def test_downsampled_roc_curve_has_bounded_size_and_error(spark, sample_tables):
    downsampled_pdf = holdout.roc_curve_thinned(spark, sample_tables).toPandas()
    full_pdf = holdout.roc_curve(spark, sample_tables).toPandas().dropna()
    assert len(downsampled_pdf.merge(full_pdf)) == len(downsampled_pdf) and set(
        downsampled_pdf.run_id
    ) == set(full_pdf.run_id)
    for run_id, points in full_pdf.groupby("run_id"):
        sampled_points = downsampled_pdf[downsampled_pdf.run_id == run_id]
        assert len(sampled_points) <= 250
        assert {points.threshold.min(), points.threshold.max()} <= set(
            sampled_points.threshold
        )
        distances = abs(
            points[["tpr", "fpr"]].to_numpy()[:, None]
            - sampled_points[["tpr", "fpr"]].to_numpy()
        )
        assert distances.max(axis=2).min(axis=1).max() <= 0.009


def test_roc_auc_interval_is_close_to_bootstrap(spark, sample_tables):
    runs = load_scores_by_run(sample_tables)
    intervals = holdout.roc_auc_interval(spark, sample_tables).collect()
    eligible_runs = {
        run for run, (_, y) in runs.items() if min(y.sum(), (1 - y).sum()) >= 30
    }
    assert {row.run_id for row in intervals} == eligible_runs
    for row in intervals:
        assert_close_to_bootstrap(row, *runs[row.run_id])


def test_roc_auc_interval_handles_degenerate_score_distributions(spark):
    labels = np.repeat([0, 1], 30)
    sorted_scores = np.linspace(0, 1, 60)
    runs = {
        "perfect": sorted_scores,
        "one score": np.full(60, 0.5),
        "one swapped pair": sorted_scores[[*range(29), 30, 29, *range(31, 60)]],
        "one positive last": np.r_[sorted_scores[:-1] + 1, 0],
        "one row above a tie": np.r_[np.zeros(59), 1],
        "one row either side of a tie": np.r_[np.zeros(58), -1, 1],
    }
    rows = [
        (run, int(y), float(s))
        for run, scores in runs.items()
        for y, s in zip(labels, scores)
    ]
    scored_df = spark.createDataFrame(rows, "run string, label int, score double")
    cumulative_df = curves.cumulative_score_counts(scored_df, ["run"])
    for row in curves.roc_auc_interval(cumulative_df, ["run"]).collect():
        assert_close_to_bootstrap(row, runs[row.run], labels)
