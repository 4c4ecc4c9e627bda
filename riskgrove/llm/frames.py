"""Shared helpers for the text operators: column packing, materialization and Arrow batching."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from riskgrove.functions.columns import column
from riskgrove.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
PARQUET_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
BATCH_BYTES = 2 << 20
CONVERSION_BATCH_ROWS = 256


def pack_columns(table: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with `temp_columns`."""
    aliased_columns = [value.alias(name) for name, value in temp_columns.items()]
    return table.select(struct("*").alias("row"), *aliased_columns)


def unpack_columns(table: DataFrame, **results: Column) -> DataFrame:
    """Unpack the `row` struct and append `results`, overwriting columns with the same names."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return table.select(row.alias("row")).select("row.*")


def to_valid_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, treating null as an empty string."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def to_utf8_bytes(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def use_small_batches(spark: SparkSession) -> None:
    """Configure a small Arrow batch size for the session, unless one is already set.

    The JVM and its Python workers each retain several times the size of their largest batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def stored(table: DataFrame, settings: Mapping[str, str] | None = None) -> DataFrame:
    """Eagerly materialize a DataFrame to the shared directory and clean up its shuffle files.

    `settings` overrides the session configuration for the duration of this call.
    """
    spark = table.sparkSession
    use_small_batches(spark)
    settings = {SHUFFLE_CLEANUP_CONF: "true", **(settings or {})}
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return materialize(table)
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def iter_arrow_rows(arrays: Sequence[pa.Array]) -> Iterator[tuple]:
    """Yield rows of Arrow columns as Python tuples, converting them in small batches."""
    for start in range(0, len(arrays[0]), CONVERSION_BATCH_ROWS):
        yield from zip(
            *(a.slice(start, CONVERSION_BATCH_ROWS).to_pylist() for a in arrays)
        )


def map_in_batches(
    function: Callable, result_type: str, *arguments: Column | str
) -> Column:
    """Apply `function` to each row's `arguments` using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(starmap(function, iter_arrow_rows(arrays))), arrow_type)

    return arrow_udf(apply, result_type)(*arguments)


def flat_map_rows(
    table: DataFrame, function: Callable[..., Iterable], schema: str
) -> DataFrame:
    """Flat-map `function` over the rows, emitting the output in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_bytes = 64 * len(arrow_schema)
    variable_width_fields = [
        (index, 1 if field.type == pa.binary() else 8)
        for index, field in enumerate(arrow_schema)
        if field.type == pa.binary() or pa.types.is_list(field.type)
    ]

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for values in (
            values for batch in batches for values in iter_arrow_rows(batch.columns)
        ):
            for row in function(*values):
                rows.append(row)
                buffered_bytes += row_bytes
                for index, item_bytes in variable_width_fields:
                    buffered_bytes += (
                        0 if row[index] is None else item_bytes * len(row[index])
                    )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return table.mapInArrow(flat_map_partition, schema)


def map_groups(
    table: DataFrame,
    key: str,
    function: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
    rows_at_once: int,
) -> DataFrame:
    """Apply `function` to batches of complete groups, sorted by the integer column `key`.

    Each call receives about `rows_at_once` rows plus the remainder of the last group, so the caller
    must bound the group size. Unlike `applyInArrow`, this has no per-group overhead.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows > rows_at_once:
                keys = buffer[key].to_numpy()
                split_index = int(
                    np.searchsorted(keys, keys[rows_at_once - 1], "right")
                )
                if split_index == len(keys):
                    break
                yield function(buffer.slice(0, split_index))
                buffer = buffer.slice(split_index)
        if buffer is not None and buffer.num_rows:
            yield function(buffer)

    return (
        table.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(map_partition, schema)
    )
