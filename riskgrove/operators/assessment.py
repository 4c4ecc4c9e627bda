"""Evaluation metrics, reports and artifacts for a training run, for any label type and classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from riskgrove.boosting.trees import Model
from riskgrove.functions.columns import column
from riskgrove.functions.probability import clipped_log_loss
from riskgrove.operators import curves
from riskgrove.operators.classification import (
    METRICS,
    class_report,
    confusion_matrix,
    overall_metrics,
    report_summary,
)
from riskgrove.operators.ordered import compute_range_bounds
from riskgrove.operators.predict import class_names, predict, filter_scorable_rows
from riskgrove.sources.scratch import checkpoint, materialize


class ModelEvaluation:
    """Score a DataFrame once and derive metrics for each `by` group from the aggregated counts.

    All rows with a non-null label and finite features are included. A label unseen in training is
    always misclassified and has probability 0. For binary models, the second class is positive.
    """

    def __init__(self, df: DataFrame, model: Model, label: str, by: Sequence[str] = ()):
        self.model, self.by = model, list(by)
        scored_df = predict(
            filter_scorable_rows(df, [model]).filter(column(label).isNotNull()), model
        )
        label_index = array_position(class_names(model), column(label)).cast("int") - 1
        loss = clipped_log_loss(zeroifnull(get("probabilities", label_index)))
        score = col("probabilities")[1] if model.is_binary else lit(0.0)
        self._counts = materialize(
            scored_df.groupBy(
                *by, column(label).alias("label"), "prediction", score.alias("score")
            ).agg(count("*").alias("row_count"), F.sum(loss).alias("loss"))
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("row_count", "loss"))
        self.cells = checkpoint(
            self._counts.groupBy(*by, "label", "prediction").agg(*sum_exprs)
        )
        self.steps = self._score_steps() if model.is_binary else None

    def scores(self) -> DataFrame:
        """Return `row_count`, `accuracy`, `log_loss` and weighted `precision`, `recall` and `f1`.

        Weights are the class supports. Binary models also get `roc_auc`, `defaults`,
        `true_positives` and `false_positives`.
        """
        overall_df = overall_metrics(self.cells, self.by).select(
            *self.by,
            col("support").alias("row_count"),
            "accuracy",
            *(col(f"weighted_{name}").alias(name) for name in METRICS),
        )
        metrics_df = overall_df.unionByName(self._losses(), allowMissingColumns=True)
        if self.steps is not None:
            binary_df = self.steps.groupBy(self.by).agg(
                curves.area_under_roc().alias("roc_auc"),
                expr("sum(positives) AS defaults"),
                expr("sum(if(score > 0.5, positives, 0)) AS true_positives"),
                expr("sum(if(score > 0.5, negatives, 0)) AS false_positives"),
            )
            metrics_df = metrics_df.unionByName(binary_df, allowMissingColumns=True)
        metric_cols = metrics_df.columns[len(self.by) :]
        return metrics_df.groupBy(self.by).agg(
            *(F.max(name).alias(name) for name in metric_cols)
        )

    def report(self) -> DataFrame:
        """Return per-class rows (flagged by `is_class`) and summary rows, all with `log_loss`."""
        row_name = col("class_id").cast("string").alias("row_name")
        class_df = class_report(self.cells, self.by).select(
            *self.by, row_name, *METRICS, "support"
        )
        summary_df = report_summary(self.cells, self.by).withColumn(
            "is_class", lit(False)
        )
        report_df = class_df.withColumn("is_class", lit(True)).unionByName(summary_df)
        if not self.by:
            return report_df.withColumn("log_loss", self._losses().scalar())
        return report_df.join(self._losses(), self.by)

    def artifacts(self) -> DataFrame:
        """Return the `confusion_matrix` cells and, for binary models, the ROC and PR `curves`."""
        matrix_df = confusion_matrix(self.cells.drop("loss"), self.by)
        artifacts_df = matrix_df.withColumn("artifact", lit("confusion_matrix"))
        if self.steps is None:
            return artifacts_df
        curves_df = self.steps.selectExpr(
            *self.by,
            "'curves' AS artifact",
            "score AS threshold",
            "running_positives + running_negatives AS row_count",
            "running_positives / (running_positives + running_negatives) AS precision",
            "try_divide(running_positives, total_positives) AS recall",
            "try_divide(running_negatives, total_negatives) AS fpr",
        )
        return artifacts_df.unionByName(curves_df, allowMissingColumns=True)

    def _losses(self) -> DataFrame:
        mean_loss = try_divide(F.sum("loss"), F.sum("row_count"))
        return self.cells.groupBy(self.by).agg(mean_loss.alias("log_loss"))

    def _score_steps(self) -> DataFrame:
        is_positive = col("label") == class_names(self.model)[1]
        row_count = col("row_count")
        counts_df = self._counts.groupBy(*self.by, "score").agg(
            F.sum(when(is_positive, row_count).otherwise(0)).alias("positives"),
            F.sum(when(is_positive, 0).otherwise(row_count)).alias("negatives"),
        )
        bounds = compute_range_bounds(self._counts, -col("score"))
        return curves.accumulate_score_counts(counts_df, self.by, bounds)
