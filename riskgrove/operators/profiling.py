"""Profile a table before training: key quality, feature distributions and train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from riskgrove.functions.columns import (
    approx_quantiles,
    constant_array,
    hash_columns,
    is_finite,
    quoted,
)

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def unpivot_finite_values(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns to one row per finite value: `by`, column `position`, `value`."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in names)
    unpivoted_df = df.selectExpr(
        *by, f"posexplode(array({values_sql})) AS (position, value)"
    )
    return unpivoted_df.filter(is_finite(col("value")))


def audit_keys(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Count null keys, duplicate keys and keys with conflicting rows per group."""
    row_hash = hash_columns(
        [name for name in df.columns if name != key and name not in by]
    )
    key_stats_df = df.groupBy(*by, key).agg(
        count("*").alias("rows"), (F.min(row_hash) != F.max(row_hash)).alias("disagree")
    )
    has_key = isnotnull(key)
    audit_df = key_stats_df.groupBy(*by).agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(has_key, 0).otherwise(col("rows"))).alias("null_keys"),
        count(key).alias("distinct_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(has_key & col("disagree")).alias("conflicting_keys"),
    )
    return audit_df.withColumn(
        "key_is_unique", col("distinct_keys") == col("row_count")
    )


def feature_quantiles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute approximate percentiles 1 to 99 of each feature's finite values in a single pass."""
    probabilities = [percentile / 100 for percentile in range(1, 100)]
    quantiles_df = (
        unpivot_finite_values(df, features)
        .groupBy("position")
        .agg(
            approx_quantiles("value", probabilities, QUANTILE_ACCURACY).alias("values"),
            count("*").alias("value_count"),
        )
    )
    return quantiles_df.select(
        "*", posexplode("values").alias("index", "feature_value")
    ).select(
        _name_at_position(features).alias("feature"),
        (col("index") + 1).alias("percentile"),
        "feature_value",
        "value_count",
    )


def column_profile(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, min, max, mean and approximate distinct count per group and feature.

    Only finite values are included. Each group uses one aggregation buffer with a sketch per
    feature, which avoids unpivoting the input.
    """
    value_exprs, profile_exprs = [], []
    for position, name in enumerate(features):
        cast_expr = f"double({quoted(name)})"
        value_col = f"value_{position}"
        value_exprs.append(
            f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL) AS {value_col}"
        )
        sketch_expr = f"hll_sketch_agg(nvl2({value_col}, xxhash64({value_col}), NULL), {SKETCH_BITS})"
        profile_exprs.append(
            f"struct(count({value_col}) AS value_count, min({value_col}) AS min_value, "
            f"max({value_col}) AS max_value, avg({value_col}) AS mean_value, "
            f"least(count({value_col}), hll_sketch_estimate({sketch_expr})) AS distinct_values)"
        )
    return (
        df.selectExpr(*by, *value_exprs)
        .groupBy(*by)
        .agg(expr(f"array({', '.join(profile_exprs)}) AS profiles"))
        .select(*by, posexplode("profiles").alias("position", "profile"))
        .select(*by, _name_at_position(features).alias("feature"), "profile.*")
    )


def compare_split_distributions(
    df: DataFrame, names: Sequence[str], side: str = "split"
) -> DataFrame:
    """Compare each column's finite values between the `train` and `test` splits, given by `side`.

    `std_difference` is the standardized mean difference, using the pooled standard deviation. It
    is null for a column that is constant in both splits.
    """
    split_stats_df = (
        unpivot_finite_values(df.filter(col(side).isin("train", "test")), names, [side])
        .groupBy("position", (col(side) == "test").alias("is_test"))
        .agg(
            count("*").alias("count"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
    )
    all_positions_df = df.sparkSession.range(len(names), numPartitions=1).toDF(
        "position"
    )

    def get_split_stat(stat_col: str, is_test: bool) -> Column:
        return F.max(when(col("is_test") == is_test, col(stat_col)))

    mean_difference = get_split_stat("mean", True) - get_split_stat("mean", False)
    pooled_stddev = when(bool_or("varies"), sqrt(avg("variance")))
    return (
        split_stats_df.unionByName(all_positions_df, allowMissingColumns=True)
        .groupBy(_name_at_position(names).alias("column_name"))
        .agg(
            zeroifnull(get_split_stat("count", False)).alias("train_count"),
            zeroifnull(get_split_stat("count", True)).alias("test_count"),
            get_split_stat("mean", False).alias("train_mean"),
            get_split_stat("mean", True).alias("test_mean"),
            try_divide(mean_difference, pooled_stddev).alias("std_difference"),
        )
    )


def _name_at_position(names: Sequence[str]) -> Column:
    return constant_array(names)[col("position")]
