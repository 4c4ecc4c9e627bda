"""General helpers for quoting, validating and hashing columns."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    percentile_approx,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    xxhash64,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. CSV headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this literal name, escaping any special characters."""
    return col(quoted(name))


def constant_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal. Unlike `lit`, this avoids one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing from `df`."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"the table has no column {', '.join(map(repr, missing))}")


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark sorts NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def all_finite(names: Sequence[str]) -> Column:
    """Return true if every named column is finite, otherwise false or null."""
    conditions = [f"abs(double({quoted(name)})) < double('inf')" for name in names]
    return expr(" AND ".join(conditions) or "true")


def cast_to_floats(names: Sequence[str]) -> list[Column]:
    """Cast the columns to 32-bit floats, the precision used for tree split comparisons."""
    return [expr(f"float({quoted(name)})") for name in names]


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def approx_quantiles(
    name: str, probabilities: Sequence[float], accuracy: int
) -> Column:
    """Compute approximate quantiles of a column, with a relative rank error of 1/`accuracy`."""
    literals = ", ".join(f"{probability}D" for probability in probabilities)
    return percentile_approx(quoted(name), expr(f"array({literals})"), accuracy)


def hash_columns(names: Sequence[str], *salt: Column) -> Column:
    """Compute a 64-bit hash of the named columns.

    Spark's hash skips nulls, so `(1, null)` and `(null, 1)` would collide without the null flags.
    """
    null_flags = expr(
        f"array({', '.join(f'isnull({quoted(name)})' for name in names)})"
    )
    return xxhash64(*salt, null_flags, *map(quoted, names))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def with_interval_index(
    df: DataFrame, name: str, value: Column, bounds: Sequence[float]
) -> DataFrame:
    """Add a column with the number of sorted `bounds` that are strictly less than `value`.

    Uses a binary search with one projection per step, so the generated code stays small even
    with thousands of bounds.
    """
    num_steps = len(bounds).bit_length()
    padded_bounds = [*bounds, *[math.inf] * (2**num_steps - len(bounds))]
    bounds_array = constant_array(padded_bounds, "double")
    df = df.withColumn(name, lit(0))
    for step in (2**power for power in reversed(range(num_steps))):
        increment = when(value > bounds_array[col(name) + (step - 1)], step).otherwise(
            0
        )
        df = df.withColumn(name, col(name) + increment)
    return df


def with_columns_evaluated_once(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them."""
    record = struct(
        *(expression.alias(name) for name, expression in expressions.items())
    )
    return df.select("*", inline(array(record)))
