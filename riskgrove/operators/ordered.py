"""Order-dependent operations on groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    first,
    get,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from riskgrove.functions.columns import constant_array, with_interval_index

RANGES_PER_PARTITION = 4
MAX_RANGES = 1 << 14
BOUNDS_SAMPLE_FRACTION = 0.05


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` per key, aggregating map-side before the shuffle."""
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return rows.groupBy(*key).agg(latest).select(*key, "_latest.*").select(rows.columns)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based rank in `rank_col`.

    Spark pushes the row number filter below the shuffle, so a skewed group shuffles at most
    `n` rows per task.
    """
    ranked_df = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= n)


def compute_range_bounds(rows: DataFrame, sort_key: Column) -> list[float]:
    """Return bounds that split `sort_key` into ranges of similar row count, several per partition.

    The bounds only affect load balancing, not the result of `with_running_totals`, so they are
    estimated from a sample, as in Spark's own sort.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(RANGES_PER_PARTITION * num_partitions, MAX_RANGES)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    sample_df = rows.select(sort_key.cast("double").alias("position")).sample(
        BOUNDS_SAMPLE_FRACTION, 0
    )
    return sorted(
        set(sample_df.approxQuantile("position", probabilities, 0.25 / num_ranges))
    )


def with_composite_sort_key(
    rows: DataFrame, output_col: str, primary: Column, secondary: Column
) -> DataFrame:
    """Add a numeric key that is non-decreasing when sorted by the doubles `primary`, `secondary`.

    A heavily skewed value of `primary` becomes one of its range bounds. Rows with that value are
    subdivided by the ranges of `secondary`, so `with_running_totals` can spread them across tasks.
    """
    coarse_bounds = compute_range_bounds(rows, primary)
    fine_bounds = compute_range_bounds(rows, secondary)
    rows = with_interval_index(
        with_interval_index(rows, "_coarse", primary, coarse_bounds),
        "_fine",
        secondary,
        fine_bounds,
    )
    is_bound = primary == get(constant_array(coarse_bounds, "double"), "_coarse")
    offset = when(is_bound, col("_fine") + 1).otherwise(0)
    sort_key = col("_coarse") * (len(fine_bounds) + 2) + offset
    return rows.withColumn(output_col, sort_key).drop("_coarse", "_fine")


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    bounds: Sequence[float],
    sum_cols: Sequence[str],
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive cumulative sum `running_<col>` and group total `total_<col>` for `sum_cols`.

    Rows are ordered by the numeric `sort_key` and then by `tiebreak_cols`, which together must be
    unique within a group. The window is partitioned by the ranges in `bounds`. Each range starts
    with an offset row holding the sum of all preceding ranges, so no task processes a whole group.
    """
    bucketed_df = with_interval_index(
        rows.withColumn("_position", sort_key), "_range", col("_position"), bounds
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_range")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *group_cols,
            "_range",
            lit(True).alias("_opens"),
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in sum_cols
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(desc_nulls_last("_opens"), "_position", *tiebreak_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_cols
    }
    group_totals = {
        f"total_{name}": first(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter(col("_opens").isNull())
        .drop("_position", "_range", "_opens")
    )
