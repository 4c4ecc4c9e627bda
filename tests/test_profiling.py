import numpy as np
import pandas as pd
import pytest

from riskgrove.operators import features
from riskgrove.queries import datasets
from riskgrove.schema import FEATURES
from tests.support import assert_same_rows


def sorted_finite_values(series: pd.Series) -> np.ndarray:
    values = series.to_numpy(float)
    return np.sort(values[np.isfinite(values)])


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    accounts_pdf = pd.read_parquet(data_dir / "sf0.1" / "credit_accounts.parquet")
    quantiles_pdf = datasets.approx_feature_quantiles(
        spark, str(data_dir / "sf0.1")
    ).toPandas()
    assert len(quantiles_pdf) == 99 * len(FEATURES)
    for feature, rows in quantiles_pdf.sort_values("percentile").groupby("feature"):
        values = sorted_finite_values(accounts_pdf[feature])
        probabilities = rows.percentile / 100
        assert (rows.value_count == len(values)).all() and rows.feature_value.isin(
            values
        ).all()
        assert rows.feature_value.is_monotonic_increasing
        assert (
            values.searchsorted(rows.feature_value)
            <= (probabilities + 0.001) * len(values)
        ).all()
        upper_ranks = values.searchsorted(rows.feature_value, "right")
        assert (upper_ranks >= (probabilities - 0.001) * len(values)).all()


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_column_profile(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    uploads = pd.read_parquet(f"{tables_dir}/credit_accounts.parquet").groupby(
        "upload_id"
    )
    profiles = datasets.approx_column_profile(spark, tables_dir).collect()
    assert len(profiles) == uploads.ngroups * len(FEATURES)
    for row in profiles:
        values = sorted_finite_values(uploads.get_group(row.upload_id)[row.feature])
        expected_stats = (
            [values[0], values[-1], values.mean()] if len(values) else [None] * 3
        )
        assert list(row[2:6]) == pytest.approx([len(values), *expected_stats])
        assert row.distinct_values == pytest.approx(len(np.unique(values)), rel=0.03)


def test_features_exclude_key_and_label_columns(spark):
    df = spark.createDataFrame([(1, 2.0, 0, 3)], ["row.id", "a", "the label", "b"])
    assert features.get_feature_names(features.drop_key_column(df), "the label") == [
        "a",
        "b",
    ]
    assert features.assemble_features(df, ["b", "a"], "the label").first() == (
        0,
        [3.0, 2.0],
    )


@pytest.mark.parametrize(
    ("names", "label", "absent"), [(["id"], "y", "'y'"), (["x"], "id", "'x'")]
)
def test_error_message_names_the_missing_column(spark, names, label, absent):
    with pytest.raises(ValueError, match=absent):
        features.assemble_features(spark.range(1), names, label)


def test_string_features_and_single_class_labels_fail_validation(spark):
    df = spark.createDataFrame(
        [("a", 1, "yes")], "text string, number int, label string"
    )
    report_df = features.validate_training_data(df, ["text", "number"], "label").select(
        "column_name", "passes"
    )
    assert_same_rows(report_df, [("text", False), ("number", True), ("label", False)])
