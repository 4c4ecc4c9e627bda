"""Test jobs against files on disk, including interruption and resumption. All data is synthetic."""

import pytest
from pyspark.sql.functions import col, when
from riskgrove.boosting.fit import fit
from riskgrove.boosting.params import Params
from riskgrove.plans import refresh
from riskgrove.plans.resumable import fit_resumable
from riskgrove.schema import TrainingColumns
from tests import brute_force
from tests.support import (
    FEATURE_NAMES,
    assert_same_rows,
    make_training_df,
    make_synthetic_data,
    collect_sorted_rows,
)

COLUMNS = TrainingColumns(
    ("a", "b", "c"), "y", {"a": "A", "b": "B", "c": "C", "y": "went bad"}
)
FAST_PARAMS = Params(n_estimators=4, learning_rate=0.5)
LOG_RUNS_PATCH_TARGET = "riskgrove.sources.runs.RunTable.log_runs"


@pytest.fixture
def exports(tmp_path) -> str:
    """Write CSV exports with 400 valid rows, two invalid training rows and two malformed lines."""
    x, labels = make_synthetic_data(400)
    valid_lines = [
        f"{i},{a},{b},{c},{y}" for i, ((a, b, c, _), y) in enumerate(zip(x, labels))
    ]
    invalid_lines = [
        "900,NA,1,1,0",
        "901,1,1,1,2",
        '902,1"1,1,1,0',
        "903,1,1,1,0,extra",
    ]
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, lines in {
        "north.csv": valid_lines[:150] + invalid_lines,
        "south.csv": valid_lines[150:],
    }.items():
        (export_dir / name).write_text(
            "\n".join(["title", "ID,A,B,C,went bad", *lines])
        )
    return str(export_dir)


def test_resumed_fit_matches_uninterrupted_fit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("riskgrove.boosting.booster.SEGMENT_ROUNDS", 4)
    df = make_training_df(spark, *make_synthetic_data(2_000))
    params = Params(n_estimators=11)

    def run_fit(train_df=df, fit_params=params, **kwargs):
        return fit_resumable(
            train_df, FEATURE_NAMES, "label", fit_params, str(tmp_path), **kwargs
        )

    run_fit(should_stop=lambda progress: progress.model.rounds == 6)
    incomplete_checkpoint = tmp_path / "round-00000010-lost" / "trained_model"
    incomplete_checkpoint.mkdir(parents=True)
    with pytest.raises(ValueError, match="other rows"):
        run_fit(train_df=df.withColumn("c", -col("c")))
    with pytest.raises(ValueError, match="other settings"):
        run_fit(fit_params=Params(11, 0.2))

    resumed, attempts = run_fit(train_df=df.repartition(3))
    expected = fit(df, FEATURE_NAMES, "label", params)
    assert attempts == (1,) * 9 + (2,) * 3
    assert resumed.train_loss == pytest.approx(expected.train_loss, rel=1e-12)
    assert_same_rows(
        brute_force.flatten_model_nodes(resumed.model),
        brute_force.flatten_model_nodes(expected.model),
    )


def test_fit_per_group_skips_single_class_groups(spark, tmp_path):
    group = when((col("label") == 1) & (col("c") == 4), "all bad").otherwise("a/mix")
    df = make_training_df(spark, *make_synthetic_data(300)).withColumn("book", group)
    results_df = refresh.fit_per_group(
        df, "book", FEATURE_NAMES, "label", str(tmp_path), Params(2)
    )
    assert collect_sorted_rows(results_df.select("book", "status")) == [
        ("a/mix", "fitted"),
        ("all bad", "skipped"),
    ]
    assert [path.parent.name for path in tmp_path.glob("*/trained_model")] == [
        "a%2Fmix"
    ]
