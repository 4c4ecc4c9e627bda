"""Evaluate binary classifiers on labelled data.

Registered models are evaluated on rows whose default flag is 0 or 1, with their second class mapped
to 1. `operators.assessment` evaluates a model with any classes against its own training label.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    posexplode,
    raise_error,
    try_divide,
    when,
    zeroifnull,
)

from riskgrove.boosting.trees import (
    Model,
    class_probabilities,
    build_feature_matrix,
    predict_classes,
    total_loss,
    predict_tree,
)
from riskgrove.functions import scoring
from riskgrove.functions.columns import cast_to_floats, column, quoted
from riskgrove.functions.probability import clipped_log_loss, sigmoid
from riskgrove.operators import curves
from riskgrove.operators.classification import METRICS, class_metrics
from riskgrove.operators.ordered import compute_range_bounds, top_n_per_group
from riskgrove.operators.predict import class_names, filter_scorable_rows
from riskgrove.sources.catalog import Catalog
from riskgrove.sources.scratch import materialize
from riskgrove.sources.tables import create_local_df


def binary_classification_metrics(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute standard binary classification metrics from `label` and `margin` in a single scan.

    Per group: `row_count`, `defaults`, `true_positives`, `false_positives`, `accuracy`,
    support-weighted `precision`, `recall` and `f1`, `default_f1` for label 1 only,
    `log_loss` and `roc_auc`.
    """
    counts_df = materialize(
        curves.score_counts(scored_df.withColumnRenamed("margin", "score"), by)
    )
    cumulative_df = curves.accumulate_score_counts(
        counts_df, by, compute_range_bounds(counts_df, -col("score"))
    )
    probability = sigmoid(col("score"))
    loss = col("positives") * clipped_log_loss(probability)
    loss += col("negatives") * clipped_log_loss(1 - probability)
    totals_df = cumulative_df.groupBy(*by).agg(
        expr("zeroifnull(sum(positives + negatives)) AS row_count"),
        expr("zeroifnull(sum(positives)) AS defaults"),
        expr("zeroifnull(sum(positives) FILTER (WHERE score > 0)) AS true_positives"),
        expr("zeroifnull(sum(negatives) FILTER (WHERE score > 0)) AS false_positives"),
        F.sum(loss).alias("loss"),
        curves.area_under_roc().alias("roc_auc"),
    )

    row_count = col("row_count")
    positives = col("defaults")
    tp = col("true_positives")
    negatives = row_count - positives
    flagged = tp + col("false_positives")
    tn = negatives - col("false_positives")
    pos_metrics = class_metrics(tp, flagged, positives)
    neg_metrics = class_metrics(tn, row_count - flagged, negatives)
    weighted_metrics = {
        name: try_divide(
            positives * pos_metrics[name] + negatives * neg_metrics[name], row_count
        )
        for name in METRICS
    }
    return totals_df.withColumns(
        {
            "accuracy": try_divide(tp + tn, row_count),
            **weighted_metrics,
            "default_f1": pos_metrics["f1"],
            "log_loss": try_divide("loss", row_count),
        }
    ).drop("loss")


def encode_binary_label(label: str, models: Sequence[Model]) -> Column:
    """Encode the label as its index in the last model's two classes. Other values raise an error."""
    if not all(model.is_binary for model in models):
        raise ValueError(
            "only two-class models can be compared; assess others one by one"
        )
    position = array_position(class_names(models[-1]), column(label))
    unknown_label_error = raise_error(
        f"a value of {label!r} is not one of {models[-1].classes}"
    )
    return (
        when(position > 0, position - 1).otherwise(unknown_label_error).alias("label")
    )


def evaluate_models(df: DataFrame, models: Sequence[Model], label: str) -> DataFrame:
    """Compute `binary_classification_metrics` for several binary models on the same rows.

    Results are keyed by `model_no`, the index in `models`. The last model must have been trained on
    this label. The other models' classes are mapped to its classes by position.
    """
    return _metrics_by_model(
        filter_scorable_rows(df, models), models, encode_binary_label(label, models)
    )


def backtest_models(df: DataFrame, catalog: Catalog, label: str) -> DataFrame:
    """Compute accuracy, F1 for label 1, log loss and ROC AUC for every registered binary model."""
    catalog = catalog.binary()
    models_df = create_local_df(
        df.sparkSession,
        (
            (model_no, entry.name, entry.version)
            for model_no, entry in enumerate(catalog)
        ),
        "model_no int, model_name string, model_version int",
    )
    labelled_df = _filter_labelled_rows(df, catalog.models, label)
    metrics_df = _metrics_by_model(labelled_df, catalog.models, column(label))
    return models_df.join(metrics_df, "model_no", "left").select(
        "model_name",
        "model_version",
        zeroifnull("row_count").alias("row_count"),
        "accuracy",
        zeroifnull("default_f1").alias("f1"),
        "log_loss",
        "roc_auc",
    )


def staged_metrics(df: DataFrame, catalog: Catalog, label: str) -> DataFrame:
    """Compute log loss and accuracy of every binary model after each boosting round, from round 0.

    Each task evaluates every tree once and emits one row of partial sums per model and round.
    """
    catalog = catalog.binary()
    models = catalog.models
    feature_names = scoring.get_model_features(catalog.models)
    stages = [
        (e.model_id, round_no)
        for e in catalog
        for round_no in range(e.model.rounds + 1)
    ]

    def iter_stage_sums(
        matrix: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, float, int]]:
        for model in models:
            inputs = matrix[[feature_names.index(name) for name in model.features]]
            leaf_sums = np.zeros((1, len(labels)))
            for tree in (None, *model.trees):
                if tree is not None:
                    leaf_sums += predict_tree(tree, inputs)
                margins = model.margins_from(leaf_sums)
                num_correct = np.count_nonzero(predict_classes(margins) == labels)
                yield len(labels), total_loss(
                    class_probabilities(margins), labels
                ), num_correct

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(stages), 3))
        for batch in batches:
            batch_sums = iter_stage_sums(
                build_feature_matrix(batch.columns[1:]), batch.column(0).to_numpy()
            )
            totals += np.reshape(list(batch_sums), totals.shape)
        columns = [np.arange(len(stages)), *totals.T]
        yield pa.record_batch(
            list(map(pa.array, columns)), ["stage", "rows", "loss", "hits"]
        )

    metrics_df = (
        _filter_labelled_rows(df, models, label)
        .select(column(label).cast("int"), *cast_to_floats(feature_names))
        .mapInArrow(
            aggregate_partition, "stage bigint, rows double, loss double, hits double"
        )
        .groupBy("stage")
        .agg(
            try_divide(F.sum("loss"), F.sum("rows")).alias("log_loss"),
            try_divide(F.sum("hits"), F.sum("rows")).alias("accuracy"),
        )
    )
    stage_rows = ((index, *stage) for index, stage in enumerate(stages))
    stages_df = create_local_df(
        df.sparkSession, stage_rows, "stage bigint, model_id bigint, round_no int"
    )
    return stages_df.join(metrics_df, "stage", "left").drop("stage")


def segment_report(
    df: DataFrame, model: Model, label: str, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute the model's metrics for each value (`code`) of each column in `segment_cols`."""
    scored_df = _filter_labelled_rows(df, [model], label).select(
        *map(quoted, segment_cols),
        (column(label) == 1).alias("_defaulted"),
        scoring.predict_margin(model).alias("_margin"),
    )
    is_default = col("_defaulted")
    is_flagged = col("_margin") > 0
    defaults = count_if(is_default)
    flagged = count_if(is_flagged)
    metrics = class_metrics(count_if(is_default & is_flagged), flagged, defaults)
    return (
        scored_df.unpivot(
            ["_defaulted", "_margin"],
            list(map(quoted, segment_cols)),
            "feature",
            "code",
        )
        .groupBy("feature", "code")
        .agg(
            count("*").alias("row_count"),
            defaults.alias("defaults"),
            flagged.alias("flagged"),
            avg((is_default == is_flagged).cast("double")).alias("accuracy"),
            metrics["precision"].alias("precision"),
            metrics["recall"].alias("recall"),
            avg(sigmoid(col("_margin"))).alias("mean_probability"),
        )
    )


def top_k_by_risk(
    df: DataFrame, model: Model, key: str, by: Sequence[str] = (), k: int = 100
) -> DataFrame:
    """Return the top `k` keys per group, ranked by each key's maximum default probability."""
    max_margin_df = (
        filter_scorable_rows(df, [model])
        .filter(isnotnull(key))
        .groupBy(*by, key)
        .agg(F.max(scoring.predict_margin(model)).alias("margin"))
    )
    ranked_df = top_n_per_group(
        max_margin_df, by, [desc("margin"), key], k, "risk_rank"
    )
    return ranked_df.select(
        *by, "risk_rank", key, sigmoid(col("margin")).alias("probability")
    )


def _metrics_by_model(
    df: DataFrame, models: Sequence[Model], label: Column
) -> DataFrame:
    model_margins = posexplode(scoring.margins(models)).alias("model_no", "margin")
    return binary_classification_metrics(
        df.select(label.alias("label"), model_margins), ["model_no"]
    )


def _filter_labelled_rows(
    df: DataFrame, models: Sequence[Model], label: str
) -> DataFrame:
    return filter_scorable_rows(df, models).filter(column(label).isin(0, 1))
