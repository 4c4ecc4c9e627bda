"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A window is a substring of `min_length` bytes. The job identifies unique windows and treats the rest
as duplicates. A unique window has one location, so results never fan out to a group of duplicates.

1. Each run of windows emits the hash of its anchor. If an anchor occurs once in the corpus, its run
   is unique. This resolves most of the text without shuffling it.
2. Each remaining run emits its context, the bytes its windows cover. Identical contexts are
   deduplicated before the shuffle. If an anchor has too many distinct contexts, they are split
   again using longer anchors.
3. All contexts of an anchor go to one task, which builds two sparse suffix arrays: one of the text
   starting at the anchors and one of the reversed text preceding them. Two windows are equal if and
   only if their anchors have long enough common prefixes in both arrays.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from riskgrove.llm.anchors import AnchorSelector
from riskgrove.llm.frames import (
    to_utf8_bytes,
    flat_map_rows,
    map_groups,
    pack_columns,
    stored,
    unpack_columns,
)
from riskgrove.llm.spans import (
    remove_document_spans,
    complement_spans,
    spans_or_empty,
    span,
)
from riskgrove.llm.suffix_sort import sort_suffixes
from riskgrove.operators.joins import join_lookup

MIN_LENGTH = 200
MAX_BUCKET_SIZE = 4096
CONTEXTS_PER_BATCH = 4096
UNBOUNDED_END = 2**31 - 1

# Join key for matching results to input rows: two hashes of the id and text, 96 bits in total.
DOCUMENT_KEY_COLUMNS = ["key", "check"]
LOCATION_SCHEMA = "key long, check int, start int"


def find_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add `spans`, the maximal UTF-8 byte ranges of `text` covered by repeated substrings.

    A substring of `min_length` bytes is repeated if it also occurs at any other position, in the
    same document or another. Overlapping occurrences count, all occurrences are marked, and matches
    never cross document boundaries. `max_bucket` limits the number of contexts sorted together. It
    affects performance only, not the result.

    Null text is treated as empty, and text shorter than `min_length` has no spans. Duplicate rows
    count as repeats of each other, `doc_id` may be null or non-unique, and long texts are processed
    in chunks. An existing `spans` column is replaced. Empty input returns no rows.
    """
    return unpack_columns(
        _with_repeated_spans(documents, min_length, max_bucket), spans=col("spans")
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, including partially covered characters.

    Documents fully covered by one span are dropped. Documents without spans are returned unchanged,
    even if their text is null or empty. Otherwise only `text` and, if present, `n_chars` change.
    """
    text, spans = col("row.text"), col("spans")
    spans_df = _with_repeated_spans(documents, min_length, max_bucket)
    is_fully_repeated = spans == array(span(lit(0), F.length(to_utf8_bytes(text))))
    return remove_document_spans(spans_df.filter(~is_fully_repeated))


def _with_repeated_spans(
    documents: DataFrame, length: int, max_bucket: int
) -> DataFrame:
    if length < 1:
        raise ValueError("min_length must be at least 1")
    packed_df = pack_columns(
        documents, key=xxhash64("doc_id", "text"), check=F.hash("text", "doc_id")
    )
    text_bytes = to_utf8_bytes(col("row.text"))
    texts_df = packed_df.select(*DOCUMENT_KEY_COLUMNS, text_bytes.alias("data"))

    # The last level anchors on the whole window, so no bucket of distinct contexts stays oversized.
    anchor_sizes = sorted({max(1, length // 3), length - length // 8, length})
    selectors = [AnchorSelector(length, anchor_size) for anchor_size in anchor_sizes]

    resolved_df = _merge_runs_per_document(
        _find_unique_anchor_runs(texts_df, selectors[0])
    )
    segments_df = _extract_unresolved_segments(
        texts_df.join(resolved_df, DOCUMENT_KEY_COLUMNS, "left"), length
    )
    unique_run_dfs = [
        resolved_df.select(*DOCUMENT_KEY_COLUMNS, inline("unique")),
        *_find_unique_runs_by_level(segments_df, selectors, max_bucket),
    ]
    unique_runs_df = _merge_runs_per_document(
        reduce(DataFrame.unionByName, unique_run_dfs)
    )

    num_bytes = F.length(text_bytes)
    repeated_windows = complement_spans(
        spans_or_empty("unique"), num_bytes - (length - 1)
    )
    byte_spans = transform(
        repeated_windows, lambda run: span(run["start"], run["end"] + (length - 1))
    )
    merged_spans = complement_spans(complement_spans(byte_spans, num_bytes), num_bytes)
    return packed_df.join(unique_runs_df, DOCUMENT_KEY_COLUMNS, "left").select(
        "row", merged_spans.alias("spans")
    )


def _merge_runs_per_document(runs_df: DataFrame) -> DataFrame:
    """Collect each document's runs into `unique`, merge adjacent runs and materialise the result."""
    sorted_runs = sort_array(collect_list(struct("start", "end")))
    merged_runs = complement_spans(
        complement_spans(col("unique"), lit(UNBOUNDED_END)), lit(UNBOUNDED_END)
    )
    return stored(
        runs_df.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sorted_runs.alias("unique"))
        .withColumn("unique", merged_runs)
    )


def _find_unique_anchor_runs(
    texts_df: DataFrame, selector: AnchorSelector
) -> DataFrame:
    """Return the runs whose anchor is not shared with any other run."""

    def extract_runs(key: int, check: int, data: bytes) -> Iterator[tuple]:
        for runs in selector.runs(data):
            yield key, check, runs.start.astype(np.int32), runs.end.astype(
                np.int32
            ), runs.anchor

    schema = "key long, check int, start array<int>, end array<int>, anchor array<long>"
    location_columns = [*DOCUMENT_KEY_COLUMNS, "start", "end"]
    return (
        flat_map_rows(texts_df, extract_runs, schema)
        .select(*DOCUMENT_KEY_COLUMNS, inline(arrays_zip("start", "end", "anchor")))
        .groupBy("anchor")
        .agg(
            count("*").alias("runs"),
            *(F.max(name).alias(name) for name in location_columns),
        )
        .filter(col("runs") == 1)
        .select(location_columns)
    )


def _extract_unresolved_segments(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the `context` bytes for each range of windows not yet known to be `unique`."""
    start, end = col("start"), col("end")
    unresolved_windows = complement_spans(
        spans_or_empty("unique"), F.length("data") - (length - 1)
    )
    context = substr("data", start + 1, end - start + (length - 1))
    return texts_df.select(
        *DOCUMENT_KEY_COLUMNS, "data", inline(unresolved_windows)
    ).select(
        *DOCUMENT_KEY_COLUMNS, "start", context.alias("context"), lit(1).alias("copies")
    )


def _find_unique_runs_by_level(
    segments_df: DataFrame, selectors: list[AnchorSelector], max_bucket: int
) -> Iterator[DataFrame]:
    """Yield the runs of unique windows per level, deferring oversized buckets to the next level."""
    for selector in selectors:
        contexts_df = _deduplicate_contexts(segments_df, selector)
        find_unique_runs = partial(
            map_groups,
            key="anchor",
            function=partial(_find_unique_runs, selector.length),
            schema=f"{LOCATION_SCHEMA}, end int",
            rows_at_once=CONTEXTS_PER_BATCH,
        )
        bucket_sizes_df = contexts_df.groupBy("anchor").agg(count("*").alias("crowd"))
        oversized_df = bucket_sizes_df.filter(col("crowd") > max_bucket)
        if (
            selector is selectors[-1]
            or (oversized_df := stored(oversized_df)).isEmpty()
        ):
            yield find_unique_runs(contexts_df)
            return
        flagged_df = join_lookup(contexts_df, oversized_df, ["anchor"], "left")
        yield find_unique_runs(flagged_df.filter(col("crowd").isNull()).drop("crowd"))
        segments_df = flagged_df.filter(col("crowd").isNotNull()).select(
            segments_df.columns
        )


def _deduplicate_contexts(
    segments_df: DataFrame, selector: AnchorSelector
) -> DataFrame:
    """Split segments into one context per run, deduplicate them and count their `copies`.

    `offset` is the anchor's position within the context. The location columns are only valid when
    `copies` is 1, in which case they identify that occurrence.
    """

    def extract_contexts(
        key: int, check: int, segment_start: int, data: bytes, copies: int
    ) -> Iterator[list]:
        for runs in selector.runs(data):
            rows_by_context: dict[bytes, list] = {}
            for start, end, position, anchor in zip(
                *(values.tolist() for values in runs)
            ):
                context = data[start : end + selector.length - 1]
                row = [
                    anchor,
                    position - start,
                    context,
                    key,
                    check,
                    segment_start + start,
                    0,
                ]
                rows_by_context.setdefault(context, row)[-1] += copies
            yield from rows_by_context.values()

    schema = f"anchor long, offset int, context binary, {LOCATION_SCHEMA}, copies long"
    location_aggs = [
        F.max(name).alias(name) for name in [*DOCUMENT_KEY_COLUMNS, "start"]
    ]
    grouped_contexts = flat_map_rows(segments_df, extract_contexts, schema).groupBy(
        "anchor", "offset", "context"
    )
    return stored(grouped_contexts.agg(*location_aggs, F.sum("copies").alias("copies")))


def _find_unique_runs(length: int, contexts: pa.Table) -> pa.RecordBatch:
    """Return the runs of windows that occur once, given all contexts for a batch of anchors."""
    buckets, offsets, copies = (
        contexts[name].to_numpy() for name in ("anchor", "offset", "copies")
    )
    context_bytes = contexts["context"].to_pylist()
    context_sizes = np.fromiter(map(len, context_bytes), np.int64)
    windows = sliding_window_view(
        np.frombuffer(
            b"".join([bytes(length), *context_bytes, bytes(length)]), np.uint8
        ),
        length,
    )
    suffix_lengths = context_sizes - offsets
    anchor_positions = length + np.cumsum(context_sizes) - suffix_lengths
    forward_order, forward_lcp = sort_suffixes(
        windows[anchor_positions], suffix_lengths, buckets
    )
    backward_order, backward_lcp = sort_suffixes(
        windows[anchor_positions - length, ::-1], offsets, buckets
    )
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)

    # Column j + 1 corresponds to the window starting at byte j of the context.
    is_unique = np.zeros((len(context_bytes), length + 2), np.int8)
    for prefix_length in range(offsets.max() + 1):
        rows = np.flatnonzero(
            (offsets >= prefix_length) & (suffix_lengths >= length - prefix_length)
        )
        prefix_group = np.cumsum(backward_lcp < prefix_length)[backward_rank[rows]]
        suffix_group = np.cumsum(forward_lcp < length - prefix_length)[
            forward_rank[rows]
        ]
        _, first_indices, counts = np.unique(
            prefix_group << 32 | suffix_group, return_index=True, return_counts=True
        )
        singleton_rows = rows[first_indices[counts == 1]]
        is_unique[singleton_rows, offsets[singleton_rows] - prefix_length + 1] = (
            copies[singleton_rows] == 1
        )

    rows, boundaries = np.nonzero(np.diff(is_unique))
    boundaries = (contexts["start"].to_numpy()[rows] + boundaries).astype(np.int32)
    document_keys = [
        contexts[name].to_numpy()[rows[::2]] for name in DOCUMENT_KEY_COLUMNS
    ]
    return pa.record_batch(
        [*document_keys, boundaries[::2], boundaries[1::2]],
        [*DOCUMENT_KEY_COLUMNS, "start", "end"],
    )
