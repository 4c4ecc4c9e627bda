"""Ranking metrics for binary classifiers: ROC and PR curves, AUC, thresholds and score bins.

`score_counts` aggregates scored rows to one row per distinct score, which also removes skew from
heavily tied scores. `cumulative_score_counts` adds running totals using range partitioning, and
the curves and exact metrics are derived from those cumulative counts.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskgrove.functions.columns import approx_quantiles, ratio_or_zero
from riskgrove.functions.probability import score_band
from riskgrove.operators.ordered import compute_range_bounds, with_running_totals

# With this many quantiles per label at this accuracy, the approximate AUC has an error of at most
# 1/SKETCH_POINTS + 2/SKETCH_ACCURACY = 0.003.
SKETCH_POINTS = 500
SKETCH_ACCURACY = 2_000


def filter_valid_scores(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a `label` of 0 or 1 and a `score` in [0, 1]."""
    return scored_df.filter(col("label").isin(0, 1) & col("score").between(0, 1))


def score_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the `positives` and `negatives` at each distinct score."""
    return scored_df.groupBy(*by, "score").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def cumulative_score_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `score_counts` plus `running_*` (rows at or above each score) and `total_*` counts."""
    return accumulate_score_counts(
        score_counts(scored_df, by), by, compute_range_bounds(scored_df, -col("score"))
    )


def accumulate_score_counts(
    counts_df: DataFrame, by: Sequence[str], bounds: Sequence[float]
) -> DataFrame:
    """Compute `cumulative_score_counts` from pre-aggregated counts.

    `bounds` are the range partition boundaries of the negated scores.
    """
    return with_running_totals(
        counts_df, by, -col("score"), bounds, ["positives", "negatives"]
    )


def roc_curve(cumulative_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return true and false positive counts and rates, using each score as the threshold."""
    return cumulative_df.selectExpr(
        *by,
        "score AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        "try_divide(running_positives, total_positives) AS tpr",
        "try_divide(running_negatives, total_negatives) AS fpr",
    )


def downsample_roc_curve(
    cumulative_df: DataFrame, by: Sequence[str] = (), spacing: float = 0.009
) -> DataFrame:
    """Keep at most `2/spacing + 2` exact ROC points, with every point within `spacing` of one.

    `tpr + fpr` increases along the curve, so that sum is bucketed and the first point in each
    bucket is kept, along with both endpoints. Groups with only one class have no curve.
    """

    def bucket_expr(positives: str, negatives: str) -> str:
        rate_sum = f"{positives} / total_positives + {negatives} / total_negatives"
        return f"floor(({rate_sum}) / {spacing}D)"

    bucket = bucket_expr("running_positives", "running_negatives")
    prev_bucket = bucket_expr(
        "(running_positives - positives)", "(running_negatives - negatives)"
    )
    is_endpoint = (
        "running_positives + running_negatives "
        "IN (positives + negatives, total_positives + total_negatives)"
    )
    predicate = f"if(total_positives > 0 AND total_negatives > 0, {bucket} > {prev_bucket} OR {is_endpoint}, false)"
    return roc_curve(cumulative_df.filter(predicate), by).select(
        *by, "threshold", "tpr", "fpr"
    )


def area_under_roc() -> Column:
    """Return an aggregate expression for ROC AUC over cumulative score counts.

    AUC is the fraction of concordant positive-negative pairs, with ties counted as half.
    """
    concordant_pairs = expr("sum(negatives * (running_positives - positives / 2))")
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_auc(cumulative_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group; null unless both classes are present."""
    return cumulative_df.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        area_under_roc().alias("roc_auc"),
    )


def roc_auc_interval(
    cumulative_df: DataFrame,
    by: Sequence[str] = (),
    confidence: float = 0.95,
    min_class_rows: int = 30,
) -> DataFrame:
    """Compute the exact ROC AUC and its bootstrap percentile interval, without resampling.

    A row's placement value is the fraction of the opposite class that it is ranked correctly
    against. The bootstrap variance and skewness of the AUC follow from the moments of the placement
    values (DeLong et al., 1988), and a Cornish-Fisher expansion converts them to percentiles.
    """
    placements = {
        "positives": "1 - (running_negatives - negatives / 2) / total_negatives",
        "negatives": "(running_positives - positives / 2) / total_positives",
    }
    moments_df = (
        cumulative_df.filter(
            least("total_positives", "total_negatives") >= max(min_class_rows, 1)
        )
        .groupBy(*by)
        .agg(
            area_under_roc().alias("roc_auc"),
            expr("sum(double(positives) * negatives) AS tied_pairs"),
            *(F.sum(count_col).alias(count_col) for count_col in placements),
            *(
                expr(
                    f"sum({count_col} * pow({placement}, {power})) / sum({count_col}) AS {count_col}_{power}"
                )
                for count_col, placement in placements.items()
                for power in (2, 3)
            ),
        )
    )
    auc = col("roc_auc")
    pair_count = col("positives").cast("double") * col("negatives")
    variance = (auc * (1 - auc) - col("tied_pairs") / pair_count / 4) / pair_count
    third_moment = lit(0.0)
    for count_col in placements:
        n = col(count_col).cast("double")
        m2 = col(f"{count_col}_2")
        m3 = col(f"{count_col}_3")
        variance += (m2 - auc**2) * (1 / n - 1 / pair_count)
        third_moment += (m3 - 3 * auc * m2 + 2 * auc**3) / n**2

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    stats_df = moments_df.withColumn("error", sqrt(greatest(variance, lit(0.0))))
    std_error = col("error")
    skewness = _clamp(ratio_or_zero(third_moment, std_error**3), -2.0, 2.0)
    center = auc + std_error * skewness * ((z**2 - 1) / 6)
    return stats_df.select(
        *by,
        (col("positives") + col("negatives")).alias("row_count"),
        "roc_auc",
        _clamp(center - z * std_error, 0.0, 1.0).alias("lower_bound"),
        _clamp(center + z * std_error, 0.0, 1.0).alias("upper_bound"),
    )


def approx_roc_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC AUC to within 0.003 in a single pass that shuffles only quantile sketches.

    Each label's scores are replaced by evenly spaced quantiles. Unlike fixed-width bins, these
    adapt to clustered or tied scores.
    """
    quantile_levels = [(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)]
    sketches_df = scored_df.groupBy(*by, "label").agg(
        count("*").alias("rows"),
        approx_quantiles("score", quantile_levels, SKETCH_ACCURACY).alias("scores"),
    )
    is_positive = col("label") == 1
    counts_df = (
        sketches_df.withColumn("score", explode("scores"))
        .groupBy(*by, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.max(when(is_positive, col("rows"))).alias("positive_rows"),
            F.max(when(~is_positive, col("rows"))).alias("negative_rows"),
        )
    )
    # Each window partition has at most 2 * SKETCH_POINTS rows at this point.
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    return (
        counts_df.withColumn("running_positives", F.sum("positives").over(score_window))
        .groupBy(*by)
        .agg(
            zeroifnull(F.max("positive_rows")).alias("positives"),
            zeroifnull(F.max("negative_rows")).alias("negatives"),
            area_under_roc().alias("roc_auc"),
        )
    )


def pr_curve(cumulative_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the flagged row count, precision and recall, using each score as the threshold."""
    return _with_threshold_metrics(cumulative_df).select(
        *by, "threshold", "flagged", "precision", "recall"
    )


def average_precision(cumulative_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute average precision (weighted by recall increments) and its default-rate baseline."""
    row_count = F.max("flagged")
    positives = F.sum("positives")
    weighted_sum = F.sum(col("precision") * col("positives"))
    return (
        _with_threshold_metrics(cumulative_df)
        .groupBy(*by)
        .agg(
            row_count.alias("row_count"),
            (positives / row_count).alias("default_rate"),
            try_divide(weighted_sum, positives).alias("average_precision"),
        )
    )


def best_f1_threshold(cumulative_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the threshold that maximizes F1 for label 1 per group, taking the highest on a tie."""
    best = F.max(struct("f1", "threshold", "flagged", "precision", "recall")).alias(
        "best"
    )
    return (
        _with_threshold_metrics(cumulative_df.filter(col("positives") > 0))
        .groupBy(*by)
        .agg(best)
        .filter(isnotnull("best"))
        .select(
            *by,
            "best.threshold",
            "best.flagged",
            "best.precision",
            "best.recall",
            "best.f1",
        )
    )


def decile_gains(cumulative_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute captured defaults and lift per score decile, where decile 1 is the highest risk.

    Tied scores all go to the decile in which the tie starts, so a decile may be empty.
    """
    rows_above = "running_positives + running_negatives - positives - negatives"
    total_rows = "total_positives + total_negatives"
    decile = expr(f"int(1 + 10 * ({rows_above}) DIV ({total_rows})) AS decile")
    deciles_df = cumulative_df.groupBy(
        *by, decile, "total_positives", "total_negatives"
    ).agg(
        expr("sum(positives + negatives) AS row_count"),
        F.sum("positives").alias("defaults"),
        F.min("score").alias("min_score"),
        F.max("running_positives").alias("captured"),
    )
    base_rate = f"total_positives / ({total_rows})"
    return deciles_df.selectExpr(
        *by,
        "decile",
        "row_count",
        "defaults",
        "min_score",
        "try_divide(captured, total_positives) AS captured_share",
        f"try_divide(defaults / row_count, {base_rate}) AS lift",
    )


def calibration_bins(
    scored_df: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and the observed default rate in equal-width score bins."""
    row_count = count("*")
    defaults = count_if(col("label") == 1)
    return scored_df.groupBy(*by, score_band(col("score"), num_bins).alias("band")).agg(
        row_count.alias("row_count"),
        defaults.alias("defaults"),
        avg("score").alias("mean_score"),
        (defaults / row_count).alias("default_rate"),
    )


def _with_threshold_metrics(cumulative_df: DataFrame) -> DataFrame:
    tp = col("running_positives")
    flagged = expr("running_positives + running_negatives")
    return cumulative_df.withColumns(
        {
            "threshold": col("score"),
            "flagged": flagged,
            "precision": tp / flagged,
            "recall": try_divide(tp, "total_positives"),
            "f1": 2 * tp / (flagged + col("total_positives")),
        }
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
