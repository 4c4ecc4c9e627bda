"""A many-to-one join that handles large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from riskgrove.functions.columns import quoted
from riskgrove.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 1_000_000

# At most this many of the most frequent keys are salted. Any key beyond this limit accounts for
# less than 1/10,000 of the rows and is joined without salting.
MAX_SALTED_KEYS = 10_000


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to a lookup table that has one row per join key.

    Estimating the lookup's size triggers a scan, so pass a stored or checkpointed table. A small
    lookup is broadcast to avoid shuffling `rows`. A large one is shuffled, with hot keys salted.
    """
    if _estimate_size_bytes(lookup_df) <= (max_broadcast_bytes or MAX_BROADCAST_BYTES):
        return rows.join(broadcast(lookup_df), list(on), how)
    return _salted_join(rows, lookup_df, list(on), how)


def _estimate_size_bytes(df: DataFrame) -> int:
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size_exprs.append(
                f"coalesce(octet_length(string({quoted(field.name)})), 0)"
            )
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Salt hot keys to spread their rows across tasks, replicating the lookup row for each salt."""
    key_hash = xxhash64(*on)
    hot_keys_df = checkpoint(
        rows.groupBy(key_hash.alias("_key_hash"))
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast(hot_keys_df), key_hash == col("_key_hash"), "left"
        )
        return joined_df.drop("_key_hash").fillna({"_salts": 1})

    # Hash the partition ID too, since column values alone would send duplicate rows to one task.
    # Map columns are excluded because Spark cannot hash them.
    hashable_cols = [quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype]
    row_salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), "_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted_df = with_salt_count(rows).withColumn("_salt", row_salt).drop("_salts")
    replicated_df = (
        with_salt_count(lookup_df).withColumn("_salt", all_salts).drop("_salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
