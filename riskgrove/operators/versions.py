"""Deduplicate uploads into dataset versions and diff each version against the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    struct,
)

from riskgrove.functions.columns import hash_columns
from riskgrove.operators.joins import join_lookup
from riskgrove.sources.scratch import checkpoint

VERSION_KEY = ["dataset_name", "dataset_version"]

_IN_THIS, _IN_PREVIOUS, _IN_BOTH = 1, 2, 3


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Keep each version's earliest upload, breaking ties by lowest ID, and count `skipped_uploads`."""
    first_upload = F.min(struct("submitted_at", "upload_id", "description")).alias(
        "first"
    )
    return (
        uploads.groupBy(VERSION_KEY)
        .agg(first_upload, (count("*") - 1).alias("skipped_uploads"))
        .select(*VERSION_KEY, "first.*", "skipped_uploads")
    )


def diff_versions(
    uploads: DataFrame, upload_rows: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Per version, count the keys added, removed, changed and unchanged since the previous one.

    A key is unchanged if it has the same set of distinct `compare_cols` values in both versions.
    Each row's hash is emitted for both its own version and the next, which avoids a self-join.
    """
    # This window runs over version metadata only, not over the dataset rows.
    history_window = Window.partitionBy("dataset_name").orderBy(
        "submitted_at", "upload_id"
    )
    versions_df = checkpoint(
        deduplicate_uploads(uploads).select(
            *VERSION_KEY,
            "upload_id",
            lag("dataset_version").over(history_window).alias("previous_version"),
            lead("upload_id").over(history_window).alias("next_upload_id"),
        )
    )
    keyed_df = upload_rows.filter(isnotnull(key))
    hashed_df = keyed_df.select(
        "upload_id", key, hash_columns(compare_cols).alias("row")
    )
    stack_expr = f"stack(2, upload_id, {_IN_THIS}, next_upload_id, {_IN_PREVIOUS})"
    counts_df = (
        join_lookup(
            hashed_df, versions_df.select("upload_id", "next_upload_id"), ["upload_id"]
        )
        .selectExpr(key, "row", f"{stack_expr} AS (upload_id, seen)")
        .filter(isnotnull("upload_id"))
        .groupBy("upload_id", key, "row")
        .agg(bit_or("seen").alias("seen"))
        .groupBy("upload_id", key)
        .agg(bit_or("seen").alias("any_row"), bit_and("seen").alias("every_row"))
        .groupBy("upload_id")
        .agg(
            count_if(col("any_row") == _IN_THIS).alias("added"),
            count_if(col("any_row") == _IN_PREVIOUS).alias("removed"),
            count_if(
                (col("any_row") == _IN_BOTH) & (col("every_row") != _IN_BOTH)
            ).alias("changed"),
            count_if(col("every_row") == _IN_BOTH).alias("unchanged"),
        )
    )
    return (
        versions_df.join(counts_df, "upload_id", "left")
        .drop("upload_id", "next_upload_id")
        .fillna(0)
    )
