"""Labels other than 0 and 1 are scored in full, or refused. None is silently left out."""

import math

import pytest
from pyspark.sql.functions import col, lit

from riskgrove.boosting.params import Params
from riskgrove.boosting.trees import Model
from riskgrove.operators.assessment import ModelEvaluation
from riskgrove.plans import refresh, tuning
from riskgrove.sources.tables import create_local_df
from tests.support import (
    FEATURE_NAMES,
    assert_same_rows,
    make_training_df,
    make_synthetic_data,
)


def test_multiclass_metrics_with_unseen_label_match_hand_computed_values(spark):
    model = Model(("x",), ("a", "b", "c"), tuple(map(math.log, (0.25, 0.5, 0.25))), 0.1)
    df = create_local_df(spark, [(0, label) for label in "abbcz"], "x int, y string")
    log_loss = -(2 * math.log(0.25) + 2 * math.log(0.5) + math.log(1e-15)) / 5
    evaluation = ModelEvaluation(df, model, "y")
    assert_same_rows(evaluation.scores(), [(5, 0.4, 0.16, 0.4, 0.4 * 4 / 7, log_loss)])
    assert_same_rows(
        evaluation.report().filter("row_name = 'b'"),
        [("b", 0.4, 1.0, 4 / 7, 2, True, log_loss)],
    )


def test_cross_validation_accepts_any_two_classes_and_rejects_multiclass(
    spark, tmp_path
):
    df = make_training_df(spark, *make_synthetic_data(300)).withColumn(
        "label", col("label") + 1
    )
    folds = tuning.cross_validate(
        df, FEATURE_NAMES, "label", Params(2, 0.5), folds=2
    ).collect()
    assert sum(fold.test_rows for fold in folds) == 300
    assert min(fold.roc_auc for fold in folds) > 0.7
    with pytest.raises(ValueError, match="other than 0 and 1"):
        refresh.fit_per_group(
            df.withColumn("g", lit("g")), "g", FEATURE_NAMES, "label", str(tmp_path)
        )
    with pytest.raises(ValueError, match="two-class"):
        multiclass_df = make_training_df(spark, *make_synthetic_data(300, classes=3))
        tuning.cross_validate(multiclass_df, FEATURE_NAMES, "label", Params(1), folds=2)
