"""Column expressions over arrays of half-open spans, `struct<start, end>`, in ascending order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType

from riskgrove.llm.frames import let, unpack_columns

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def spans_or_empty(spans: Column | str) -> Column:
    return coalesce(spans, array().cast(SPANS_SCHEMA))


def complement_spans(spans: Column, total_length: Column) -> Column:
    """Return the gaps in `[0, total_length)` left by `spans`, which may be adjacent or overlap."""

    def find_gaps(bound_spans: Column) -> Column:
        starts = concat(array(lit(0)), bound_spans["end"])
        ends = concat(bound_spans["start"], array(total_length))
        return F.filter(
            zip_with(starts, ends, span), lambda gap: gap["start"] < gap["end"]
        )

    return let(spans, find_gaps)


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + (s["end"] - s["start"])
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. The result may not be valid UTF-8."""

    def concat_gaps(bound_data: Column) -> Column:
        segments = transform(
            complement_spans(spans, length(bound_data)),
            lambda gap: _slice_bytes(bound_data, gap["start"], gap["end"]),
        )
        return array_join(segments, "").cast("binary")

    return let(data, concat_gaps)


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Remove UTF-8 byte spans from `text`. Partially covered characters are removed entirely."""

    def concat_gaps(data: Column) -> Column:
        segments = transform(
            complement_spans(spans, length(data)),
            lambda gap: _slice_bytes(
                data,
                _find_char_boundary(data, gap["start"], 1),
                _find_char_boundary(data, gap["end"], -1),
            ),
        )
        return array_join(segments, "")

    return when(size(spans) > 0, let(text.cast("binary"), concat_gaps)).otherwise(text)


def remove_document_spans(packed_df: DataFrame) -> DataFrame:
    """Unpack documents and remove their `spans` from `text`.

    If there is a numeric `n_chars` column, it is recomputed for the modified texts.
    """
    spans = col("spans")
    cleaned_df = packed_df.withColumn("text", remove_text_spans(col("row.text"), spans))
    field_types = {
        field.name: field.dataType for field in packed_df.schema["row"].dataType
    }
    if not isinstance(field_types.get("n_chars"), NumericType):
        return unpack_columns(cleaned_df, text=col("text"))
    n_chars = when(size(spans) > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_columns(cleaned_df, text=col("text"), n_chars=n_chars)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substr(data, start + 1, end - start).cast("string")


def _find_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from `position` in `direction` (1 or -1)."""

    def boundary_or_null(offset: Column) -> Column:
        is_continuation_byte = substr(data, offset + 1, lit(1)).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        return when(~is_continuation_byte, offset)

    return coalesce(
        *(boundary_or_null(position + direction * distance) for distance in range(4)),
        position
    )
