"""Model scoring as column expressions. Features are resolved by name, and scoring never shuffles.

Trees are evaluated with NumPy over Arrow batches. As nested CASE expressions, a hundred trees
generate a single method that is too large for the JVM to compile, which is several times slower.
Callers must pass finite features only, or discard the results of other rows.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from riskgrove.boosting.attribution import compute_feature_contributions
from riskgrove.boosting.trees import (
    Model,
    class_probabilities,
    build_feature_matrix,
    predict_classes,
)
from riskgrove.functions.columns import cast_to_floats


def get_model_features(models: Sequence[Model]) -> list[str]:
    """Return the distinct features used by the models, in first-seen order."""
    return list(dict.fromkeys(name for model in models for name in model.features))


def margins(models: Sequence[Model]) -> Column:
    """Return an array column with the row's margin from each binary classifier."""

    def score_batch(
        get_features: Callable[[Model], np.ndarray], model_indices: np.ndarray
    ) -> pa.Array:
        stacked = np.array([model.margins(get_features(model))[0] for model in models])
        return _to_list_array(
            pa.array(stacked.T.ravel()), np.full(len(model_indices), len(models))
        )

    return _build_scoring_column(models, score_batch, "array<double>")


def predict_margin(model: Model) -> Column:
    """Return a binary classifier's margin for the row. Above 0, the positive class is predicted."""
    return margins([model])[0]


def predict_all_models(models: Sequence[Model]) -> Column:
    """Return an array column with each model's predicted `class_no` and class `probabilities`."""

    def score_batch(
        get_features: Callable[[Model], np.ndarray], model_indices: np.ndarray
    ) -> pa.Array:
        model_margins = [model.margins(get_features(model)) for model in models]
        class_indices = np.array(
            [predict_classes(margin) for margin in model_margins], np.int32
        )
        probabilities = np.array(
            [row for margin in model_margins for row in class_probabilities(margin)]
        )
        class_counts = np.tile(
            [len(model.classes) for model in models], len(model_indices)
        )
        fields = [
            pa.array(class_indices.T.ravel()),
            _to_list_array(pa.array(probabilities.T.ravel()), class_counts),
        ]
        predictions = pa.StructArray.from_arrays(fields, ["class_no", "probabilities"])
        return _to_list_array(predictions, np.full(len(model_indices), len(models)))

    return_type = "array<struct<class_no: int, probabilities: array<double>>>"
    return _build_scoring_column(models, score_batch, return_type)


def predict_routed(models: Sequence[Model], model_index: Column) -> Column:
    """Score each row with `models[model_index]` only.

    Returns a struct with the predicted `class_no`, its probability as `confidence`, and the
    model's first `margin`. The result is undefined where `model_index` is null.
    """

    def score_batch(
        get_features: Callable[..., np.ndarray], model_indices: np.ndarray
    ) -> pa.Array:
        class_indices = np.zeros(len(model_indices), np.int32)
        confidence, first_margin = np.zeros((2, len(model_indices)))
        for index in np.unique(model_indices[model_indices >= 0]):
            row_indices = np.flatnonzero(model_indices == index)
            model_margins = models[index].margins(
                get_features(models[index], row_indices)
            )
            class_indices[row_indices] = predict_classes(model_margins)
            confidence[row_indices] = class_probabilities(model_margins).max(axis=0)
            first_margin[row_indices] = model_margins[0]
        fields = {
            "class_no": class_indices,
            "confidence": confidence,
            "margin": first_margin,
        }
        return pa.record_batch(fields).to_struct_array()

    return_type = "struct<class_no: int, confidence: double, margin: double>"
    return _build_scoring_column(models, score_batch, return_type, model_index)


def compute_routed_contributions(
    models: Sequence[Model], model_index: Column
) -> Column:
    """Return each feature's contribution to the row's margin from `models[model_index]`.

    The array follows the order of `get_model_features(models)`.
    """
    feature_names = get_model_features(models)

    def score_batch(
        get_features: Callable[..., np.ndarray], model_indices: np.ndarray
    ) -> pa.Array:
        contributions = np.zeros((len(model_indices), len(feature_names)))
        for index in np.unique(model_indices[model_indices >= 0]):
            model, row_indices = models[index], np.flatnonzero(model_indices == index)
            feature_indices = [feature_names.index(name) for name in model.features]
            contributions[np.ix_(row_indices, feature_indices)] = (
                compute_feature_contributions(model, get_features(model, row_indices))
            )
        return _to_list_array(
            pa.array(contributions.ravel()),
            np.full(len(model_indices), len(feature_names)),
        )

    return _build_scoring_column(models, score_batch, "array<double>", model_index)


def _build_scoring_column(
    models: Sequence[Model],
    score_batch: Callable,
    return_type: str,
    model_index: Column | None = None,
) -> Column:
    """Apply an Arrow UDF that calls `score_batch(get_features, model_indices)` on each batch.

    `get_features(model, row_indices)` returns that model's feature matrix for the given rows.
    """
    feature_names = get_model_features(models)

    @arrow_udf(return_type)
    def score(*columns: pa.Array) -> pa.Array:
        matrix = build_feature_matrix(columns[1:])

        def get_features(
            model: Model, row_indices: np.ndarray | None = None
        ) -> np.ndarray:
            selected = (
                matrix if row_indices is None else matrix.take(row_indices, axis=1)
            )
            if list(model.features) == feature_names:
                return selected
            return selected[[feature_names.index(name) for name in model.features]]

        return score_batch(get_features, columns[0].fill_null(-1).to_numpy())

    return score(
        lit(0) if model_index is None else model_index, *cast_to_floats(feature_names)
    )


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.r_[0, lengths.cumsum()].astype(np.int32), values)
