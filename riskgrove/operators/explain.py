"""Permutation importance and partial dependence for binary models.

Both need the model's output with one feature replaced. Tree output is constant between split
thresholds, so every row is scored in every interval in a single pass. This gives the exact mean
over all replacements without a self-join or a random permutation.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, size

from riskgrove.boosting.attribution import (
    iter_margins_by_interval,
    group_trees_by_threshold,
)
from riskgrove.boosting.trees import (
    Model,
    class_probabilities,
    build_feature_matrix,
    total_loss,
)
from riskgrove.functions.columns import cast_to_floats, column, constant_array
from riskgrove.operators.predict import filter_scorable_rows
from riskgrove.operators.profiling import unpivot_finite_values
from riskgrove.sources.tables import create_local_df


def permutation_importance(df: DataFrame, model: Model, label: str) -> DataFrame:
    """Compute the expected increase in mean log loss when each feature is permuted across rows."""
    labelled_df = filter_scorable_rows(df, [model]).filter(column(label).isin(0, 1))
    sums_df = _sum_metric_by_interval(
        labelled_df, model, model.features, column(label), total_loss
    )
    row_count = F.sum("rows_inside")
    weighted_increase = F.sum(col("rows_inside") * (col("replaced") - col("actual")))
    importance_df = sums_df.groupBy("position").agg(
        (F.max("actual") / row_count).alias("base_log_loss"),
        (weighted_increase / row_count / row_count).alias("loss_increase"),
    )
    feature_rows = enumerate(model.features)
    features_df = create_local_df(
        df.sparkSession, feature_rows, "position int, feature string"
    )
    return features_df.join(importance_df, "position", "left").drop("position")


def partial_dependence(
    df: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    """Compute the mean default probability with each feature fixed at each observed value."""
    scorable_df = filter_scorable_rows(df, [model])
    sums_df = _sum_metric_by_interval(
        scorable_df, model, features, lit(0), lambda probs, _: probs[1].sum()
    )
    means_df = sums_df.selectExpr(
        "position", "interval", "replaced / rows_tried AS mean_probability"
    )

    thresholds = [
        list(group_trees_by_threshold(model, model.features.index(name)))
        for name in features
    ]
    feature_thresholds = constant_array(thresholds, "array<double>")[col("position")]
    thresholds_below = F.filter(
        feature_thresholds, lambda threshold: threshold < col("value").cast("float")
    )
    value_counts_df = (
        unpivot_finite_values(scorable_df, features)
        .groupBy("position", "value")
        .agg(count("*").alias("rows_with_value"))
        .withColumn("interval", size(thresholds_below))
    )
    # Safe to broadcast: there is one mean per split threshold, regardless of the input size.
    return value_counts_df.join(broadcast(means_df), ["position", "interval"]).select(
        constant_array(features)[col("position")].alias("feature"),
        col("value").alias("feature_value"),
        "rows_with_value",
        "mean_probability",
    )


def _sum_metric_by_interval(
    df: DataFrame,
    model: Model,
    features: Sequence[str],
    label: Column,
    metric_fn: Callable[[np.ndarray, np.ndarray], float],
) -> DataFrame:
    """Sum `metric_fn(probabilities, labels)` per feature `position` and `interval`.

    `actual` is the sum over the `rows_tried` unmodified rows, and `replaced` is the sum with the
    feature set to a value in the interval. `rows_inside` counts rows whose original value is in it.
    """
    feature_indexes = [model.features.index(name) for name in features]
    thresholds = {
        index: np.array(list(group_trees_by_threshold(model, index)))
        for index in feature_indexes
    }
    interval_keys = [
        (pos, i)
        for pos, index in enumerate(feature_indexes)
        for i in range(len(thresholds[index]) + 1)
    ]
    sum_cols = ["rows_tried", "rows_inside", "actual", "replaced"]

    def iter_interval_sums(matrix: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        actual = metric_fn(class_probabilities(model.margins(matrix)), labels)
        interval_counts = {
            index: np.bincount(
                bounds.searchsorted(matrix[index]), minlength=len(bounds) + 1
            )
            for index, bounds in thresholds.items()
        }
        for index, interval, margins in iter_margins_by_interval(
            model, matrix, feature_indexes
        ):
            replaced = metric_fn(class_probabilities(margins), labels)
            yield len(labels), interval_counts[index][interval], actual, replaced

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(interval_keys), len(sum_cols)))
        for batch in batches:
            labels, *columns = batch.columns
            totals += list(
                iter_interval_sums(build_feature_matrix(columns), labels.to_numpy())
            )
        if totals.any():
            columns = map(pa.array, [*np.array(interval_keys, np.int32).T, *totals.T])
            yield pa.record_batch(list(columns), ["position", "interval", *sum_cols])

    schema = "position int, interval int, " + ", ".join(
        f"{name} double" for name in sum_cols
    )
    return (
        df.select(label.cast("int"), *cast_to_floats(model.features))
        .mapInArrow(aggregate_partition, schema)
        .groupBy("position", "interval")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
