"""Test model explanations against brute-force scoring of every perturbed row."""

import numpy as np
import pytest

from riskgrove.operators import explain, predict
from riskgrove.queries import inputs, models
from riskgrove.schema import DEFAULTS_MODEL, FEATURES, LABEL
from tests import brute_force
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model(spark, awkward_tables):
    return inputs.load_latest_model(spark, awkward_tables, DEFAULTS_MODEL)


def test_permutation_importance_averages_over_all_row_pairs(
    spark, sample_tables, model
):
    sample_pdf = (
        inputs.read_training_rows(spark, sample_tables)
        .toPandas()
        .iloc[[0, 0, 0, *range(57)]]
    )
    x = sample_pdf[list(FEATURES)].to_numpy(float)
    labels = sample_pdf[LABEL].to_numpy()
    baseline_loss = brute_force.log_loss_per_row(
        brute_force.predict_margin(model, x), labels
    ).mean()
    expected = []
    for index, name in enumerate(FEATURES):
        perturbed = np.repeat(x, len(x), axis=0)
        perturbed[:, index] = np.tile(x[:, index], len(x))
        margins = brute_force.predict_margin(model, perturbed)
        losses = brute_force.log_loss_per_row(margins, np.repeat(labels, len(x)))
        expected.append((name, baseline_loss, losses.mean() - baseline_loss))
    df = spark.createDataFrame(sample_pdf).repartition(3)
    assert_same_rows(explain.permutation_importance(df, model, LABEL), expected)


def test_repayment_status_has_highest_importance(spark, sample_tables):
    ranked = (
        models.permutation_importance(spark, sample_tables)
        .orderBy("loss_increase")
        .collect()
    )
    assert len(ranked) == len(FEATURES) and ranked[-1].feature == "pay_0"


def test_partial_dependence_matches_brute_force(spark, awkward_tables, model):
    features_df = predict.filter_scorable_rows(
        inputs.accounts(spark, awkward_tables), [model]
    ).select(*FEATURES)
    x = features_df.toPandas().to_numpy(float)
    expected = []
    for name in ("limit_bal", "age", "pay_0"):
        perturbed, index = x.copy(), FEATURES.index(name)
        for value, count in zip(*np.unique(x[:, index], return_counts=True)):
            perturbed[:, index] = value
            mean = brute_force.sigmoid(
                brute_force.predict_margin(model, perturbed)
            ).mean()
            expected.append((name, value, int(count), mean))
    assert_same_rows(models.partial_dependence(spark, awkward_tables), expected)


def test_predict_resolves_features_by_column_name(spark, awkward_tables, model):
    accounts_df = inputs.accounts(spark, awkward_tables)
    expected_df = predict.predict(accounts_df, model)
    reordered_df = predict.predict(accounts_df.select(accounts_df.columns[::-1]), model)
    assert_same_rows(reordered_df.select(expected_df.columns), expected_df.collect())
    with pytest.raises(ValueError, match="'age'"):
        predict.predict(accounts_df.drop("age"), model)
