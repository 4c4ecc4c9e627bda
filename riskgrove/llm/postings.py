"""Sharded inverted index, with each size-bounded shard of texts stored in one DataFrame row."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from riskgrove.llm.frames import iter_arrow_rows
from riskgrove.llm.words import normalise_text

# Small enough for a text's slot (its index within the shard) to fit in 16 bits.
MAX_SHARD_TEXTS = 1 << 13

# Temporary arrays use about 50 bytes per posting, so posting lists are processed in batches.
POSTINGS_PER_BATCH = 1 << 16

# Large arrays are packed into binary columns to avoid per-element overhead in Spark.
SHARD_SCHEMA = "ids array<long>, lengths array<long>, terms binary, sizes binary, slots binary, counts binary"


class Shard(NamedTuple):
    """An index shard: text ids and word counts indexed by slot, plus one posting list per term.

    Posting lists are concatenated, and `sizes` holds the length of each. A posting consists of a
    text's slot and the term frequency in that text. `counts` stores the frequencies in the smallest
    unsigned integer type that fits the shard's maximum.
    """

    ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    sizes: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "Shard":
        """Create a view over a row produced by `build_inverted_shards`."""
        slots = np.frombuffer(row["slots"].as_buffer(), np.uint16)
        counts = row["counts"].as_buffer()
        bytes_per_count = len(counts) // len(slots) if len(counts) else 1
        return cls(
            row["ids"].values,
            row["lengths"].values.to_numpy(),
            *_decode_vocabulary(row["terms"], row["sizes"]),
            slots,
            np.frombuffer(counts, f"u{bytes_per_count}"),
        )


def build_inverted_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Index (id, UTF-8 text) rows into shards of up to roughly `shard_bytes`, without a shuffle."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, normalised_texts, buffered_bytes = [], [], 0
        for text_id, data in (
            row for batch in batches for row in iter_arrow_rows(batch.columns)
        ):
            ids.append(text_id)
            normalised_texts.append(normalise_text(data).strip() or None)
            buffered_bytes += len(data)
            if buffered_bytes >= shard_bytes or len(ids) == MAX_SHARD_TEXTS:
                yield _build_shard(ids, normalised_texts)
                ids, normalised_texts, buffered_bytes = [], [], 0
        if ids:
            yield _build_shard(ids, normalised_texts)
        # Workers are reused, and Arrow would otherwise retain the memory used for tokenisation.
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(index_partition, SHARD_SCHEMA).withColumn(
        "number", monotonically_increasing_id()
    )


def explode_vocabularies(shards: DataFrame) -> DataFrame:
    """Return a row per shard `number` and `term`, with its index (`place`) and posting list `size`."""

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, *blobs in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            terms, sizes = _decode_vocabulary(*blobs)
            columns = [
                pa.repeat(shard_id, len(terms)),
                terms,
                np.arange(len(terms)),
                sizes,
            ]
            yield pa.record_batch(columns, ["number", "term", "place", "size"])

    schema = "number long, term binary, place long, size long"
    return shards.select("number", "terms", "sizes").mapInArrow(
        explode_partition, schema
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each pair of start and size."""
    indices = (starts - sizes.cumsum() + sizes).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def iter_posting_batches(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices of complete posting lists, each totalling about `POSTINGS_PER_BATCH` postings."""
    boundaries = np.flatnonzero(np.diff(sizes.cumsum() // POSTINGS_PER_BATCH)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def _decode_vocabulary(
    terms: pa.BinaryScalar, sizes: pa.BinaryScalar
) -> tuple[pa.Array, np.ndarray]:
    decoded_sizes = np.frombuffer(sizes.as_buffer(), np.uint16).astype(np.int64)
    return pc.split_pattern(terms, " ").values[: len(decoded_sizes)], decoded_sizes


def _build_shard(ids: list[int | None], texts: list[bytes | None]) -> pa.RecordBatch:
    words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    lengths = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    encoded_words = words.flatten().dictionary_encode()
    del words

    term_text_pairs = encoded_words.indices.to_numpy().astype(np.int64)
    term_text_pairs <<= 16
    term_text_pairs |= np.repeat(np.arange(len(ids), dtype=np.uint16), lengths)
    term_text_pairs, counts = np.unique(term_text_pairs, return_counts=True)
    text_indices = term_text_pairs.astype(np.uint16)
    sizes = np.bincount(term_text_pairs >> 16)

    order = _order_by_similarity(text_indices, sizes, lengths)
    list_columns = [pa.array(ids, pa.int64()).take(order), pa.array(lengths[order])]
    terms = pc.binary_join(_to_single_list_array(encoded_words.dictionary), " ").view(
        pa.binary()
    )
    slots = np.argsort(order).astype(np.uint16)[text_indices]
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    posting_arrays = [sizes.astype(np.uint16), slots, counts]
    blobs = [pa.array([values.tobytes()], pa.binary()) for values in posting_arrays]
    return pa.record_batch(
        [*map(_to_single_list_array, list_columns), terms, *blobs], Shard._fields
    )


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _order_by_similarity(
    text_indices: np.ndarray, sizes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Order texts by the document frequency of their most common term, then by length, descending.

    The first key tends to group texts by language. Blocks of similar texts have tighter block-max
    bounds, so they can be skipped more often.
    """
    max_doc_freq = np.zeros(len(lengths), np.int64)
    np.maximum.at(max_doc_freq, text_indices, np.repeat(sizes, sizes))
    return np.lexsort((-lengths, -max_doc_freq))
