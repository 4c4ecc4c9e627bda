"""Select key, label and feature columns, and validate them for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, size
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from riskgrove.functions.columns import (
    all_finite,
    cast_to_floats,
    column,
    constant_array,
    quoted,
    require_columns,
)

_FEATURE_TYPES = (NumericType, BooleanType)
_LABEL_TYPES = (IntegralType, FloatType, DoubleType, BooleanType, StringType)


def drop_key_column(df: DataFrame, key: int | str = 0) -> DataFrame:
    """Drop the row key, given by name or position. It identifies rows and is never a feature."""
    key_name = df.columns[key] if isinstance(key, int) else key
    require_columns(df, [key_name])
    return df.drop(column(key_name))


def get_feature_names(
    df: DataFrame, label: str, exclude_cols: Sequence[str] = ()
) -> list[str]:
    """Return all column names in order, except the label and `exclude_cols` (such as the key)."""
    require_columns(df, [label, *exclude_cols])
    return [name for name in df.columns if name != label and name not in exclude_cols]


def move_label_last(df: DataFrame, label: str) -> DataFrame:
    """Move the label column to the end and rename it to `label`."""
    return df.select(
        *map(quoted, get_feature_names(df, label)), column(label).alias("label")
    )


def assemble_features(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select `passthrough_cols`, the `label`, and the `features` as one array of 32-bit floats."""
    require_columns(df, [*passthrough_cols, label, *features])
    feature_array = array(*cast_to_floats(features)).alias("features")
    return df.select(
        *map(quoted, passthrough_cols), column(label).alias("label"), feature_array
    )


def matrix_shape(assembled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the training matrix's row and feature counts from `assemble_features` output."""
    return assembled_df.groupBy(*by).agg(
        count("*").alias("num_rows"), F.max(size("features")).alias("num_features")
    )


def is_valid_training_row(features: Sequence[str], label: str) -> Column:
    """Return a predicate for valid binary training rows: finite features and a label of 0 or 1."""
    return (all_finite(features) & column(label).isin(0, 1)).eqNullSafe(True)


def validate_training_schema(
    df: DataFrame, features: Sequence[str], label: str
) -> None:
    """Raise an error naming the column if a feature is non-numeric or the label type is invalid."""
    require_columns(df, [*features, label])
    if not features or label in features:
        raise ValueError(
            "a fit needs at least one feature, and the label must not be one"
        )
    for name in features:
        if not isinstance(df.schema[name].dataType, _FEATURE_TYPES):
            raise ValueError(f"the feature {name!r} is not numeric")
    if not isinstance(df.schema[label].dataType, _LABEL_TYPES):
        raise ValueError(
            f"the label {label!r} must be an integer, a float, a boolean or text"
        )


def validate_training_data(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count nulls, NaNs and infinities per group and column, plus the label's distinct classes.

    A column `passes` if it has none of these invalid values and is either a numeric feature or a
    label with at least two classes.
    """
    column_names = [*features, label]
    require_columns(df, column_names)
    count_exprs, report_exprs = {"row_count": "count(*)"}, []
    for index, name in enumerate(column_names):
        quoted_name = quoted(name)
        data_type = df.schema[name].dataType
        checks = {f"null_{index}": f"count_if({quoted_name} IS NULL)"}
        if isinstance(data_type, (FloatType, DoubleType)):
            checks[f"nan_{index}"] = f"count_if(isnan({quoted_name}))"
            checks[f"infinite_{index}"] = (
                f"count_if(abs({quoted_name}) = double('inf'))"
            )
        count_exprs |= checks
        nulls, nans, infinities = [*checks, "0L", "0L"][:3]
        class_count = "classes" if name == label else "bigint(NULL)"
        is_usable = (
            "classes >= 2" if name == label else isinstance(data_type, _FEATURE_TYPES)
        )
        report_exprs.append(
            f"struct({nulls} AS null_count, {nans} AS nan_count, {infinities} AS infinite_count, "
            f"{class_count} AS class_count, {' + '.join(checks)} = 0 AND {is_usable} AS passes)"
        )

    per_class_df = df.groupBy(*by, column(label).alias("_class")).agg(
        *(expr(f"{count_expr} AS {name}") for name, count_expr in count_exprs.items())
    )
    totals_df = per_class_df.groupBy(*by).agg(
        count("_class").alias("classes"),
        *(expr(f"zeroifnull(sum({name})) AS {name}") for name in count_exprs),
    )
    exploded_df = totals_df.selectExpr(
        *by, "row_count", f"posexplode(array({', '.join(report_exprs)}))"
    )
    column_name = constant_array(column_names)[col("pos")].alias("column_name")
    return exploded_df.select(*by, column_name, "row_count", "col.*")
