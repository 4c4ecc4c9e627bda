"""Queries that evaluate the holdout predictions of each training run."""

from pyspark.sql import DataFrame, SparkSession

from riskgrove.operators import classification, curves
from riskgrove.sources.tables import read_table

BY_RUN = ["run_id"]


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each class."""
    return classification.class_report(_confusion_counts(spark, folder), BY_RUN)


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and the macro and support-weighted averages of the per-class metrics."""
    return classification.report_summary(_confusion_counts(spark, folder), BY_RUN)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, with both counts and shares normalized by true class."""
    return classification.confusion_matrix(_confusion_counts(spark, folder), BY_RUN)


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute binary or multiclass log loss (mean negative log probability of the true class)."""
    return classification.log_loss(read_table(spark, folder, "holdout_scores"), BY_RUN)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the true and false positive rates at each score threshold."""
    return curves.roc_curve(_steps(spark, folder), BY_RUN)


def roc_curve_thinned(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the ROC curve to a size suitable for plotting and storing with the run."""
    return curves.downsample_roc_curve(_steps(spark, folder), BY_RUN)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return curves.roc_auc(_steps(spark, folder), BY_RUN)


def roc_auc_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% confidence interval for ROC AUC, to separate real gains from sampling noise."""
    return curves.roc_auc_interval(_steps(spark, folder), BY_RUN)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC in a single pass, for runs too large to sort."""
    return curves.approx_roc_auc(_read_valid_scores(spark, folder), BY_RUN)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall at each score threshold."""
    return curves.pr_curve(_steps(spark, folder), BY_RUN)


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average precision, alongside the default rate."""
    return curves.average_precision(_steps(spark, folder), BY_RUN)


def best_f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximizes F1 for the positive class (defaults)."""
    return curves.best_f1_threshold(_steps(spark, folder), BY_RUN)


def score_decile_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative share of defaults captured by score decile, highest risk first."""
    return curves.decile_gains(_steps(spark, folder), BY_RUN)


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed default rates across ten score bins."""
    return curves.calibration_bins(_read_valid_scores(spark, folder), BY_RUN)


def _confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return classification.confusion_counts(
        read_table(spark, folder, "holdout_scores"), BY_RUN
    )


def _read_valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    return curves.filter_valid_scores(read_table(spark, folder, "holdout_scores"))


def _steps(spark: SparkSession, folder: str) -> DataFrame:
    return curves.cumulative_score_counts(_read_valid_scores(spark, folder), BY_RUN)
