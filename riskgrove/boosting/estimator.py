"""A `pyspark.ml` estimator that wraps the boosted tree learner for use in MLlib pipelines."""

from pyspark import ml
from pyspark.ml.param import Param, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasMaxIter, HasStepSize
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from riskgrove.boosting.fit import fit
from riskgrove.boosting.mllib import fit_with_mllib
from riskgrove.boosting.params import METHODS, Params
from riskgrove.boosting.trees import Model
from riskgrove.operators.predict import predict
from riskgrove.sources.model_files import load_model, save_model

_DUMMY_PARENT = ml.param.Params._dummy()


class BoostedTreesClassifier(
    ml.Estimator,
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasStepSize,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits `maxIter` boosting rounds with learning rate `stepSize` on the numeric `inputCols`."""

    maxDepth = Param(
        _DUMMY_PARENT, "maxDepth", "splits from root to leaf", TypeConverters.toInt
    )
    maxBins = Param(_DUMMY_PARENT, "maxBins", "bins per feature", TypeConverters.toInt)
    method = Param(
        _DUMMY_PARENT,
        "method",
        f"{', '.join(METHODS)} or mllib",
        TypeConverters.toString,
    )

    def __init__(self, **settings):
        super().__init__()
        self._setDefault(
            maxIter=Params.n_estimators,
            stepSize=Params.learning_rate,
            maxDepth=Params.max_depth,
            maxBins=Params.max_bins,
            method=Params.method,
        )
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        *hyperparams, method = map(
            self.getOrDefault, ("maxIter", "stepSize", "maxDepth", "maxBins", "method")
        )
        columns = self.getInputCols(), self.getLabelCol()
        if method == "mllib":
            return BoostedTreesModel(
                fit_with_mllib(dataset, *columns, Params(*hyperparams))
            )
        return BoostedTreesModel(
            fit(dataset, *columns, Params(*hyperparams, method)).model
        )


class BoostedTreesModel(ml.Model, MLReadable, MLWritable):
    """Adds the `prediction` (same type as the label) and `probabilities` columns."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, self.model)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.model, path)


class _ModelReader(MLReader):
    def load(self, path: str) -> BoostedTreesModel:
        return BoostedTreesModel(load_model(self.sparkSession, path))
