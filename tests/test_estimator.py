import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from riskgrove.boosting.estimator import BoostedTreesClassifier
from tests.support import (
    FEATURE_NAMES,
    assert_same_rows,
    make_training_df,
    make_synthetic_data,
)


def test_pipeline_model_save_load_round_trip(spark, tmp_path):
    df = make_training_df(spark, *make_synthetic_data(300))
    label_stage = SQLTransformer(
        statement="SELECT *, if(label = 1, 'yes', 'no') AS word FROM __THIS__"
    )
    classifier = BoostedTreesClassifier(
        inputCols=FEATURE_NAMES, labelCol="word", maxIter=3, stepSize=0.5
    )
    pipeline_model = Pipeline(stages=[label_stage, classifier]).fit(df)
    pipeline_model.save(str(tmp_path / "stages"))
    scored_df = PipelineModel.load(str(tmp_path / "stages")).transform(df)
    assert_same_rows(scored_df, pipeline_model.transform(df).collect())
    assert scored_df.filter("prediction = word").count() > 210


def test_fit_accepts_param_map_overrides(spark):
    classifier = BoostedTreesClassifier(inputCols=FEATURE_NAMES, maxIter=1)
    fitted = classifier.fit(
        make_training_df(spark, *make_synthetic_data(300)), {classifier.maxDepth: 1}
    )
    assert [list(tree) for tree in fitted.model.trees] == [[1, 2, 3]]


def test_mllib_method_preserves_probabilities(spark):
    df = spark.createDataFrame(zip(range(1, 9), "nnnnynyy"), "x int, label string")
    classifier = BoostedTreesClassifier(
        inputCols=["x"], maxIter=1, maxDepth=1, method="mllib"
    )
    first, *_, last = classifier.fit(df).transform(df).orderBy("x").collect()
    assert (first.prediction, last.prediction) == ("n", "y")
    actual = [first.probabilities[1], last.probabilities[1]]
    assert actual == pytest.approx([0.119203, 0.731059], abs=1e-6)
    with pytest.raises(ValueError, match="'label'"):
        classifier.fit(df.selectExpr("x", "x AS label"))
