"""Helpers for generating test data, comparing results, and reading sample tables without Spark."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskgrove.schema import FEATURES, LABEL

FEATURE_NAMES = ["a", "b", "c", "twin_of_a"]


def make_synthetic_data(
    num_rows: int, classes: int = 2, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate FEATURE_NAMES columns with ties and duplicate rows, and noisy labels derived from them."""
    rng = np.random.default_rng(seed)
    a, b = 3 * rng.normal(size=(2, num_rows))
    c = rng.integers(0, 5, num_rows)
    signal = a * (b > 0) + c + rng.logistic(size=num_rows)
    x = np.c_[a, b.clip(min=-2), c, a]
    labels = np.digitize(signal, [1, 4][: classes - 1])
    x[: num_rows // 10] = x[0]
    return x, labels


def make_training_df(
    spark: SparkSession, x: np.ndarray, labels: np.ndarray
) -> DataFrame:
    return spark.createDataFrame(pa.table([*x.T, labels], [*FEATURE_NAMES, "label"]))


@contextmanager
def stopped_at(function: str) -> Iterator[None]:
    """Patch `function` to raise InterruptedError and assert that the enclosed job fails with it."""
    with mock.patch(function, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats to about nine significant digits."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"\nfound  {str(actual_row)[:900]}\nwanted {str(expected_row)[:900]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(sql)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    result = run_sql(sql, data_dir)
    assert actual.columns == [column[0] for column in result.description]
    expected = result.fetchall()
    assert expected, "the comparison would be empty"
    assert_same_rows(actual, expected)


def load_valid_accounts(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and labels for accounts with finite features and a 0/1 label."""
    accounts_pdf = pd.read_parquet(f"{data_dir}/credit_accounts.parquet")
    x = accounts_pdf[list(FEATURES)].to_numpy(float)
    y = accounts_pdf[LABEL].to_numpy(float)
    is_valid = np.isfinite(x).all(axis=1) & np.isin(y, [0, 1])
    return x[is_valid], y[is_valid].astype(int)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(one, other) -> bool:
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if (
        one is None
        or other is None
        or not any(isinstance(v, float) for v in (one, other))
    ):
        return one == other
    both_nan = math.isnan(one) and math.isnan(other)
    return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values, then rounded floats, so floating-point noise does not reorder rows."""
    values = [v for cell in row for v in (cell if isinstance(cell, list) else [cell])]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return (
        exact_values,
        [f"{value + 0.0:.6e}" for value in values if isinstance(value, float)],
        repr(row),
    )
