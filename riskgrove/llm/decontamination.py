"""Detect and remove benchmark contamination in training documents.

The benchmark is compiled into a suffix automaton and shipped to the tasks, which match documents
against it without a shuffle. A benchmark too large for one automaton is processed in multiple
passes, and only the hits from each pass are retained.
"""

import math
import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    pmod,
    sha2,
    size,
    struct,
    try_divide,
    xxhash64,
)

from riskgrove.functions.columns import with_columns_evaluated_once
from riskgrove.llm.frames import (
    map_in_batches,
    to_utf8_bytes,
    pack_columns,
    stored,
    unpack_columns,
    use_small_batches,
)
from riskgrove.llm.spans import SPANS_SCHEMA, total_span_length, remove_document_spans
from riskgrove.llm.suffix_automaton import SuffixAutomaton
from riskgrove.llm.words import normalise_text
from riskgrove.operators.joins import join_lookup

WINDOW_WORDS = 13
MAX_COVERAGE = 0.05

# An automaton uses about 150 times the byte size of its items in Python worker memory.
PASS_BYTES = 2 << 20

HITS_SCHEMA = f"struct<words: {SPANS_SCHEMA}, item_ids: array<string>>"
CONTAMINATION_SCHEMA = f"struct<n_words: long, words: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}, item_ids: array<string>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Measure how much of each document's `text` overlaps with `benchmark` (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A word in
    a document is a hit if it falls within any matching window. The following columns are added,
    overwriting existing columns with the same names:

    - `n_words` and `n_hit`: the total word count and the number of hits;
    - `spans`: contiguous ranges of hits, as UTF-8 byte offsets into the text;
    - `item_ids`: the distinct ids of items with a matching window, sorted as strings;
    - `contaminated`: true if there is at least one hit and `n_hit / n_words >= max_coverage`.

    The benchmark size is computed first. If it exceeds `pass_bytes`, the benchmark is
    hash-partitioned into shards of about that size and the documents are scanned once per shard.
    Sharding does not affect the result.

    Null text has zero words, and an item with no words matches nothing. An item with a null id
    produces hits but is omitted from `item_ids`. Duplicate items count once. Each document row is
    evaluated on its own text, regardless of length, so ids may be null or duplicated. Either input
    may be empty.
    """
    contamination_df = _compute_contamination(
        documents, benchmark, window, max_coverage, pass_bytes
    )
    output_columns = ["n_words", "n_hit", "spans", "item_ids", "contaminated"]
    return unpack_columns(
        contamination_df, **{name: col(name) for name in output_columns}
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Drop documents that reach the coverage threshold and remove matched spans from the rest.

    Uses the same matching rules as `find_contamination`. Documents with no hits, including those
    with null text, are returned unchanged. Otherwise only `text` and, if present, `n_chars` change.
    """
    contamination_df = _compute_contamination(
        documents, benchmark, window, max_coverage, pass_bytes
    )
    return remove_document_spans(contamination_df.filter(~col("contaminated")))


def _compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_coverage: float,
    pass_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    use_small_batches(documents.sparkSession)
    *previous_shards, last_shard = _parts(benchmark, pass_bytes)
    hits_df = _with_shard_hits(
        _with_previous_hits(pack_columns(documents), previous_shards, window),
        last_shard,
        window,
    )
    n_hit = col("n_hit")
    return (
        hits_df.select("row", "found.*")
        .withColumn("n_hit", total_span_length("words"))
        .withColumn(
            "contaminated", (n_hit > 0) & (try_divide(n_hit, "n_words") >= max_coverage)
        )
    )


def _with_previous_hits(
    rows: DataFrame, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Add an `earlier` column with the word spans and item ids matched by `shards`, or null if none.

    Each pass materializes one row per distinct matched text, keyed by the text's digest.
    """
    base_df = rows.withColumn("earlier", lit(None).cast(HITS_SCHEMA))
    if not shards:
        return base_df
    digest = sha2(to_utf8_bytes(col("row.text")), 256).alias("digest")

    def find_shard_hits(shard: DataFrame) -> DataFrame:
        shard_hits_df = _with_shard_hits(base_df, shard, window).select(
            digest, "found.words", "found.item_ids"
        )
        return stored(shard_hits_df.filter(size("words") > 0).distinct())

    hits_df = reduce(DataFrame.union, map(find_shard_hits, shards))
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("words", "item_ids")
    ]
    hits_by_digest_df = stored(
        hits_df.groupBy("digest").agg(struct(*agg_exprs).alias("earlier"))
    )
    return join_lookup(
        rows.select("row", digest), hits_by_digest_df, ["digest"], "left"
    )


def _with_shard_hits(rows: DataFrame, shard: DataFrame, window: int) -> DataFrame:
    """Add a `found` column that merges the hits for one benchmark shard with the `earlier` hits."""
    tokenised_items = [
        (item_id, normalise_text(bytes(data)).split())
        for item_id, data in shard.collect()
    ]
    search = partial(_search_text, SuffixAutomaton(tokenised_items, window))
    hits_col = map_in_batches(
        search, CONTAMINATION_SCHEMA, to_utf8_bytes(col("row.text")), "earlier"
    )
    return with_columns_evaluated_once(rows, found=hits_col)


def _parts(benchmark: DataFrame, pass_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more shards of up to roughly `pass_bytes`."""
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        to_utf8_bytes(col("text")).alias("data"),
    ).distinct()
    item_size = length("data") + coalesce(length("item_id"), lit(0))
    n_shards = max(
        1, math.ceil((items_df.agg(F.sum(item_size)).first()[0] or 0) / pass_bytes)
    )
    shard_col = pmod(xxhash64("item_id", "data"), lit(n_shards))
    return [items_df.filter(shard_col == shard_id) for shard_id in range(n_shards)]


def _search_text(
    automaton: SuffixAutomaton, data: bytes, earlier: dict | None
) -> tuple:
    """Match one text against the automaton and merge the result with hits from earlier passes."""
    text = normalise_text(data)
    words = text.split()
    hits = (
        [(span["start"], span["end"]) for span in earlier["words"]] if earlier else []
    )
    item_ids = set(earlier["item_ids"] if earlier else ())
    for start, end, matched_ids in automaton.occurrences(words):
        hits.append((start, end))
        item_ids |= matched_ids
    word_spans = _merge_spans(hits)
    return (
        len(words),
        word_spans,
        _to_byte_spans(text, word_spans),
        sorted(item_ids - {None}),
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _to_byte_spans(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    if not runs:
        return []
    boundary_indices = {index for start, end in runs for index in (start, end - 1)}
    words = enumerate(re.finditer(rb"[^ ]+", text))
    byte_offsets = {
        index: word.span() for index, word in words if index in boundary_indices
    }
    return [(byte_offsets[start][0], byte_offsets[end - 1][1]) for start, end in runs]
