"""Skew-tolerant window operations for groups that may be too large for one task.

Rows are range-partitioned evenly by group key and sort order, so a hot key spans many partitions.
Windows are evaluated within each partition, and only a few rows per partition are exchanged across
boundaries. Results do not depend on the partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc_nulls_last,
    lag,
    least,
    lit,
    spark_partition_id,
)

from riskgrove.llm.frames import stored


def partition_by_range(
    df: DataFrame, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Range-partition and materialize `df`, adding the partition id as `range`.

    `range` is non-decreasing when rows are sorted by `group_col` and `order`.
    """
    partitioned_df = df.repartitionByRange(group_col, *order)
    return stored(partitioned_df.withColumn("range", spark_partition_id()))


def with_neighbours(
    partitioned_df: DataFrame,
    group_col: str,
    order: Sequence[str],
    value_col: str,
    max_offset: int,
) -> DataFrame:
    """Add `neighbours`: `value_col` from up to `max_offset` rows on each side, nearest first.

    `partitioned_df` must come from `partition_by_range`, and `order` must be unique within a group.
    """

    def add_neighbours(df: DataFrame, window: WindowSpec) -> DataFrame:
        offsets = [
            sign * distance for distance in range(1, max_offset + 1) for sign in (1, -1)
        ]
        neighbours = array(*(lag(value_col, offset).over(window) for offset in offsets))
        return df.withColumn("neighbours", array_compact(neighbours))

    range_window = Window.partitionBy("range", group_col).orderBy(*order)
    row_number = F.row_number().over(range_window)
    row_count = count("*").over(Window.partitionBy("range", group_col))
    depth_df = partitioned_df.withColumn(
        "depth", least(row_number, row_count + 1 - row_number)
    )
    depth = col("depth")
    interior_df = add_neighbours(depth_df, range_window).filter(depth > max_offset)
    group_window = Window.partitionBy(group_col).orderBy(*order)
    boundary_df = add_neighbours(
        depth_df.filter(depth <= 2 * max_offset), group_window
    ).filter(depth <= max_offset)
    return interior_df.unionByName(boundary_df).drop("depth")


def with_running_max(
    partitioned_df: DataFrame, group_col: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add `latest`: the group's running maximum of `value_col`, including the current row.

    Nulls are ignored. `partitioned_df` must come from `partition_by_range`. Each range is seeded
    with a temporary row holding the maximum of the preceding ranges.
    """
    preceding_ranges = (
        Window.partitionBy(group_col)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        partitioned_df.groupBy(group_col, "range")
        .agg(F.max(value_col).alias(value_col))
        .select(
            group_col,
            "range",
            F.max(value_col).over(preceding_ranges).alias(value_col),
            lit(True).alias("opens"),
        )
        .filter(col(value_col).isNotNull())
    )
    running_window = (
        Window.partitionBy(group_col, "range")
        .orderBy(desc_nulls_last("opens"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn("latest", F.max(value_col).over(running_window))
        .filter(col("opens").isNull())
        .drop("opens")
    )
