"""Test that fits collect trees to the driver and keep histograms on the executors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from riskgrove.boosting import blocks, partials
from riskgrove.boosting.fit import fit
from riskgrove.boosting.params import Params
from riskgrove.plans.refresh import fit_per_group
from riskgrove.plans.training import train_on_table
from riskgrove.plans.tuning import cross_validate, search_learning_rate

FEATURES = [f"f{index}" for index in range(40)]
PARAMS = Params(2)

# Histogram size for a single node: three 8-byte sums per bin.
MIN_HISTOGRAM_BYTES = 3 * 8 * 256 * len(FEATURES)


@pytest.fixture
def table(spark) -> DataFrame:
    x = np.random.default_rng(0).normal(size=(len(FEATURES), 2_000))
    label_arrays = [
        (x[0] > x[1]).astype(np.int32),
        np.digitize(x[2], [-0.5, 0.5]).astype(str),
    ]
    return spark.createDataFrame(
        pa.table([*x, *label_arrays], [*FEATURES, "label", "band"])
    )


@pytest.fixture
def collected(table, monkeypatch) -> list[int]:
    """Record the bytes each scan collects to the driver, with rows spread over many tasks."""
    sizes = []
    scan = blocks.Blocks.scan
    to_arrow = type(table).toArrow

    def instrumented_to_arrow(df: DataFrame) -> pa.Table:
        sizes.append((result := to_arrow(df)).nbytes)
        return result

    def instrumented_scan(*args):
        with monkeypatch.context() as patch:
            patch.setattr(type(table), "toArrow", instrumented_to_arrow)
            return scan(*args)

    monkeypatch.setattr(blocks, "MAX_TASK_SIZE", 200)
    monkeypatch.setattr(blocks.Blocks, "scan", instrumented_scan)
    return sizes


def test_fit_per_group_does_not_collect_histograms(table, collected, tmp_path):
    results_df = fit_per_group(table, "band", FEATURES, "label", str(tmp_path), PARAMS)
    assert results_df.filter("status = 'fitted'").count() == 3
    assert max(collected) < MIN_HISTOGRAM_BYTES


def test_cross_validation_does_not_collect_histograms(table, collected):
    assert cross_validate(table, FEATURES, "label", PARAMS, folds=2).count() == 2
    assert max(collected) < MIN_HISTOGRAM_BYTES


def test_multiclass_fit_does_not_collect_histograms(table, collected):
    assert len(fit(table, FEATURES, "band", PARAMS).model.trees) == 6
    assert max(collected) < MIN_HISTOGRAM_BYTES


def test_executor_and_driver_aggregation_produce_same_trees(
    table, collected, monkeypatch
):
    executor_result = fit(table, FEATURES, "label", PARAMS)
    assert max(collected) < MIN_HISTOGRAM_BYTES
    monkeypatch.setattr(partials, "MAX_COLLECTED_BYTES", 1 << 30)
    assert fit(table, FEATURES, "label", PARAMS) == executor_result
    assert max(collected) > MIN_HISTOGRAM_BYTES
