"""Classification metrics for predicted classes and probabilities, over any number of runs or groups.

All class metrics derive from `confusion_counts`, which has one row per pair of true and predicted
class. The scored rows are therefore scanned once and partially aggregated before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from riskgrove.functions.columns import ratio_or_zero
from riskgrove.functions.probability import clipped_log_loss, label_probability

METRICS = ("precision", "recall", "f1")


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per `label` and `prediction`, excluding rows where either is null."""
    return (
        scored_df.filter(isnotnull("label") & isnotnull("prediction"))
        .groupBy(*by, "label", "prediction")
        .agg(count("*").alias("row_count"))
    )


def class_metrics(
    true_positives: Column, predicted: Column, support: Column
) -> dict[str, Column]:
    """Return precision, recall and F1 expressions for one class. A zero denominator gives 0."""
    return {
        "precision": ratio_or_zero(true_positives, predicted),
        "recall": ratio_or_zero(true_positives, support),
        "f1": ratio_or_zero(2 * true_positives, predicted + support),
    }


def class_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall, F1 and support for each class seen as a label or prediction."""
    return _aggregate_per_class(counts_df, by).drop("hits")


def overall_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `support`, `accuracy` and the `macro_*` and `weighted_*` metric averages per group."""
    total = F.sum("support")
    overall_df = (
        _aggregate_per_class(counts_df, by)
        .groupBy(*by)
        .agg(
            total.alias("support"),
            (F.sum("hits") / total).alias("accuracy"),
            *(avg(name).alias(f"macro_{name}") for name in METRICS),
            *(
                (F.sum(col(n) * col("support")) / total).alias(f"weighted_{n}")
                for n in METRICS
            ),
        )
    )
    return overall_df.filter(isnotnull("support"))


def report_summary(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the report's three summary rows: `accuracy`, `macro avg` and `weighted avg`."""
    stack_expr = """stack(3,
        'accuracy', accuracy, accuracy, accuracy,
        'macro avg', macro_precision, macro_recall, macro_f1,
        'weighted avg', weighted_precision, weighted_recall, weighted_f1
    ) AS (row_name, precision, recall, f1)"""
    return overall_metrics(counts_df, by).selectExpr(*by, stack_expr, "support")


def full_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the union of the per-class and summary rows, identified by `row_name`."""
    row_name = col("class_id").cast("string").alias("row_name")
    class_df = class_report(counts_df, by).select(*by, row_name, *METRICS, "support")
    return class_df.unionByName(report_summary(counts_df, by))


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's dense confusion matrix, with each cell's share of its true class."""
    classes = array_union(collect_set("label"), collect_set("prediction")).alias(
        "classes"
    )
    # Referencing `row_count` in both union branches lets them share one scan of the scored rows.
    counts_df = counts_df.filter(col("row_count") > 0)
    zero_cells_df = (
        counts_df.groupBy(*by)
        .agg(classes)
        .withColumn("label", explode("classes"))
        .select(
            *by,
            "label",
            explode("classes").alias("prediction"),
            lit(0).alias("row_count"),
        )
    )
    cells_df = (
        counts_df.unionByName(zero_cells_df)
        .groupBy(*by, "label", "prediction")
        .agg(F.sum("row_count").alias("row_count"))
    )
    support = F.sum("row_count").over(Window.partitionBy(*by, "label"))
    return cells_df.withColumn("share", ratio_or_zero("row_count", support))


def log_loss(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean negative log probability of the true class, and count used and skipped rows.

    The probability is `class_probs[label]` when that array is present, and is otherwise derived
    from `score`, the probability of class 1. Rows without a probability in [0, 1] are skipped.
    """
    label, score = col("label"), col("score")
    probability = label_probability(label, when(score.between(0, 1), score))
    if "class_probs" in scored_df.columns:
        class_prob = get("class_probs", label)
        valid_class_prob = when(class_prob.between(0, 1), class_prob)
        probability = when(isnull("class_probs"), probability).otherwise(
            valid_class_prob
        )
    return (
        scored_df.select(*by, probability.alias("probability"))
        .groupBy(*by)
        .agg(
            count("probability").alias("row_count"),
            count_if(isnull("probability")).alias("skipped_rows"),
            avg(clipped_log_loss(col("probability"))).alias("log_loss"),
        )
    )


def _aggregate_per_class(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    stack_expr = """stack(2,
        label, if(label = prediction, row_count, 0L), 0L, row_count,
        prediction, 0L, row_count, 0L
    ) AS (class_id, hits, predicted, support)"""
    true_positives = F.sum("hits")
    predicted = F.sum("predicted")
    support = F.sum("support")
    metrics = class_metrics(true_positives, predicted, support)
    return (
        counts_df.selectExpr(*by, stack_expr)
        .groupBy(*by, "class_id")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            support.alias("support"),
            true_positives.alias("hits"),
        )
    )
