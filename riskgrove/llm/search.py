"""Exact top-k BM25 search over a sharded inverted index.

Documents are indexed within their input partitions and never shuffled. Global corpus statistics are
sent with the queries, so each shard produces the same scores as a single index would. Query blocks
are cross-joined with the shards, and the partial top-k results are merged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
)

from riskgrove.llm.frames import (
    PARQUET_BATCH_SIZE_CONF,
    map_in_batches,
    to_utf8_bytes,
    stored,
)
from riskgrove.llm.postings import (
    MAX_SHARD_TEXTS,
    Shard,
    build_inverted_shards,
    concat_ranges,
    iter_posting_batches,
    explode_vocabularies,
)
from riskgrove.llm.wand import BlockMaxIndex, QueryBlock
from riskgrove.operators.ordered import top_n_per_group

SHARD_BYTES = 16 << 20

# Fixed-point scale: per-document term weights are rounded up to a multiple of 1 / SCORE_SCALE.
SCORE_SCALE = 2**30

# A task reuses its score thresholds across at most this many index partitions. A higher limit would
# improve pruning, but lose more work when an executor fails.
MAX_PARTITIONS_PER_TASK = 32
TASKS_PER_CORE = 3

HITS_SCHEMA = "block long, slot long, query_id long, doc_id long, score double"


@dataclass(frozen=True)
class Bm25:
    """BM25 with the inverse document frequency `ln(1 + (N - df + 0.5) / (df + 0.5))`."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return np.log(1 + (self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        return self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)


@dataclass(frozen=True)
class SearchIndex:
    """Index shards, the document frequency `df` of each `term`, and document and word counts."""

    shards: DataFrame
    frequencies: DataFrame
    documents: int
    words: int


def build_index(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> SearchIndex:
    """Build an inverted index over each row's full `text`, keyed by its integer `doc_id`.

    Rows with a null id are dropped because results could not identify them. Null text is treated as
    an empty document, which counts in the statistics but never matches. Duplicate rows and ids are
    indexed as separate documents. Other columns are ignored, and the input may be empty.
    """
    valid_docs = documents.filter(isnotnull("doc_id"))
    texts = valid_docs.select(
        col("doc_id").cast("long"), to_utf8_bytes(col("text")).alias("data")
    )
    shards = stored(build_inverted_shards(texts, shard_bytes))
    doc_freqs = (
        explode_vocabularies(shards).groupBy("term").agg(F.sum("size").alias("df"))
    )
    doc_lengths = shards.select(explode("lengths").alias("length"))
    n_docs, n_words = doc_lengths.agg(F.count("*"), F.sum("length")).first()
    return SearchIndex(shards, stored(doc_freqs), n_docs, n_words or 0)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the top `k` documents per row of `queries`, which has an integer `query_id` and `text`.

    Returns `query_id`, a 1-based `rank`, `doc_id` and `score`. A query is treated as a set of terms.
    Ties are broken by ascending `doc_id`. A document must contain at least one query term to match,
    so null or empty queries return no rows. Each query row is evaluated independently, even with a
    null or duplicate id. Shard and block sizes affect only performance, not results.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be at least 1, k1 at least 0, and b between 0 and 1")
    mean_length = index.words / index.documents if index.words else 1.0
    scoring = Bm25(index.documents, mean_length, k1, b)
    blocks = _build_query_blocks(index, queries, block_bytes)

    n_index_partitions = index.shards.rdd.getNumPartitions()
    target_tasks = TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(
        target_tasks / max(1, blocks.rdd.getNumPartitions()),
        n_index_partitions / MAX_PARTITIONS_PER_TASK,
    )
    shards = index.shards.select(struct("*").alias("shard")).coalesce(
        math.ceil(target_partitions)
    )
    shard_block_pairs = shards.join(
        blocks.select(struct("*").alias("block")).hint("shuffle_replicate_nl")
    )
    partial_hits = shard_block_pairs.mapInArrow(
        partial(_search_shards, scoring, k), HITS_SCHEMA
    )
    # Each row is an entire shard, so avoid the default Parquet read batch of thousands of rows.
    hits = stored(partial_hits, {PARQUET_BATCH_SIZE_CONF: "1"})

    top_hits = top_n_per_group(
        hits, ["block", "slot"], [desc("score"), "doc_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "doc_id", "score")


def _build_query_blocks(
    index: SearchIndex, queries: DataFrame, block_bytes: int
) -> DataFrame:
    """Index the queries into blocks and add `df`, the corpus document frequency of each term."""
    query_id = col("query_id").cast("long")
    text_bytes = to_utf8_bytes(col("text")).alias("data")
    texts = stored(queries.select(query_id, text_bytes))
    n_queries, total_bytes = texts.agg(F.count("*"), F.sum(length("data"))).first()

    # Leave 10% headroom so that uneven partitions rarely overflow into a tiny second block.
    n_partitions = 1 + int(
        1.1 * max((total_bytes or 0) / block_bytes, n_queries / MAX_SHARD_TEXTS)
    )
    blocks = build_inverted_shards(texts.repartition(n_partitions), block_bytes)
    # Queries are term sets, so clear their term frequencies rather than send them to every shard.
    blocks = stored(blocks.withColumn("counts", lit(b"")))
    block_doc_freqs = (
        explode_vocabularies(blocks)
        .join(index.frequencies, "term", "left")
        .groupBy("number")
        .agg(sort_array(collect_list(struct("place", "df")))["df"].alias("df"))
        .withColumn("df", map_in_batches(_serialize_counts, "binary", "df"))
    )
    return stored(
        blocks.join(block_doc_freqs, "number").repartitionByRange(
            n_partitions, "number"
        )
    )


def _serialize_counts(counts: list[int | None]) -> bytes:
    return np.array([count or 0 for count in counts], np.int64).tobytes()


def _search_shards(
    scoring: Bm25, k: int, visits: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_blocks: dict[int, QueryBlock] = {}
    for shard, block in (row for batch in visits for row in zip(*batch.columns)):
        block_id = block["number"].as_py()
        query_shard = Shard.of(block)
        if block_id not in query_blocks:
            query_blocks[block_id] = QueryBlock(query_shard, k)
        doc_freqs = np.frombuffer(block["df"].as_buffer(), np.int64)
        _build_block_max_index(
            Shard.of(shard), query_shard.terms, doc_freqs, scoring
        ).search(query_blocks[block_id])
    for block_id, query_block in query_blocks.items():
        slots, ranks = np.nonzero(query_block.scores)
        hit_columns = [
            query_block.documents[slots, ranks],
            query_block.scores[slots, ranks] / SCORE_SCALE,
        ]
        yield pa.record_batch(
            [
                np.full(len(slots), block_id),
                slots,
                query_block.ids.take(slots),
                *hit_columns,
            ],
            ["block", "slot", "query_id", "doc_id", "score"],
        )


def _build_block_max_index(
    shard: Shard, terms: pa.Array, doc_freqs: np.ndarray, scoring: Bm25
) -> BlockMaxIndex:
    """Index the shard's posting lists for `terms`, weighted using global corpus statistics."""
    term_indices = pc.index_in(terms, shard.terms).fill_null(-1).to_numpy()
    sizes = np.append(shard.sizes, 0)[term_indices]
    starts = np.append(0, np.cumsum(shard.sizes))[term_indices]
    length_norms = scoring.damping(shard.lengths)
    scaled_idf = scoring.idf(doc_freqs) * ((scoring.k1 + 1) * SCORE_SCALE)

    slots = np.empty(sizes.sum(), np.uint16)
    weights = np.empty(sizes.sum())
    offset = 0
    for term_batch in iter_posting_batches(sizes):
        postings = concat_ranges(starts[term_batch], sizes[term_batch])
        out_slice, term_freqs = slice(
            offset, offset := offset + len(postings)
        ), shard.counts.take(postings)
        slots[out_slice] = shard.slots.take(postings)
        saturated_tf = term_freqs / (length_norms.take(slots[out_slice]) + term_freqs)
        weights[out_slice] = np.ceil(
            saturated_tf * scaled_idf[term_batch].repeat(sizes[term_batch])
        )
    return BlockMaxIndex(shard.ids.to_numpy(), sizes, slots, weights)
