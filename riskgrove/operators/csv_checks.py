"""File-level and line-level validation of CSV training input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    size,
    transform,
    when,
)

from riskgrove.functions.columns import (
    column,
    constant_array,
    quoted,
    with_columns_evaluated_once,
)
from riskgrove.schema import ACCOUNT_COLUMNS, TrainingColumns
from riskgrove.sources.csv_read import CsvFiles


def validate_lines(
    files: CsvFiles, columns: TrainingColumns = ACCOUNT_COLUMNS, key: str | None = None
) -> DataFrame:
    """Return every data line with its parsed values and its first rejection `reason`, if any.

    The reasons are `bad_quotes`, `too_many_fields`, `bad_feature` and `bad_label`. For
    `bad_feature`, `feature` names the first feature that is not a finite number.
    """
    # Multiplying by zero gives 0 for a finite value and NaN for NaN or infinity.
    when_clauses = (
        f"WHEN NOT {quoted(name)} * 0 <=> 0 THEN {index}"
        for index, name in enumerate(columns.features)
    )
    invalid_index = expr(
        f"CASE WHEN fault IS NOT NULL THEN NULL {' '.join(when_clauses)} END"
    )
    reason = (
        when(isnotnull("fault"), col("fault"))
        .when(isnotnull("feature"), "bad_feature")
        .when(~column(columns.label).isin(0, 1).eqNullSafe(True), "bad_label")
    )
    lines_df = files.numeric_lines(columns.headers, key)
    lines_df = with_columns_evaluated_once(
        lines_df, feature=get(constant_array(columns.features), invalid_index)
    )
    return lines_df.withColumn("reason", reason).drop("fault")


def profile_files(files: CsvFiles) -> DataFrame:
    """Count each file's rows, malformed lines and feature columns (all but the key and label)."""
    column_count = array_size("names")
    return files.line_counts().select(
        *files.file_key,
        col("row_count").alias("num_samples"),
        when(column_count < 2, 0).otherwise(column_count - 2).alias("num_features"),
        "malformed_lines",
    )


def check_headers(files: CsvFiles, expected_columns: Sequence[str]) -> DataFrame:
    """Return each file's shape and its number of missing, extra and misplaced columns.

    A tool that binds features by position would silently score a file with a mismatched header.
    """
    header = coalesce("names", array())
    positions = transform(
        constant_array(expected_columns), lambda name: array_position(header, name)
    )
    found_count = size(F.filter(positions, lambda pos: pos > 0))
    moved_count = size(
        F.filter(positions, lambda pos, index: (pos > 0) & (pos != index + 1))
    )
    report_df = files.line_counts().select(
        *files.file_key,
        "row_count",
        size(header).alias("column_count"),
        (len(expected_columns) - found_count).alias("missing_columns"),
        (size(header) - found_count).alias("extra_columns"),
        moved_count.alias("moved_columns"),
    )
    mismatch_count = expr("missing_columns + extra_columns + moved_columns")
    return report_df.withColumn("matches", mismatch_count == 0)
