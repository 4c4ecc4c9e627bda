"""Near-duplicate clustering using SimHash fingerprints (Charikar, STOC 2002) and Golay code keys.

Identical fingerprints are deduplicated before any comparison. Distinct fingerprints are bucketed by
their locality-sensitive keys, and exact Hamming distances are checked within each bucket. Each task
emits a spanning forest of its matches rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from riskgrove.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from riskgrove.llm.frames import (
    map_in_batches,
    to_utf8_bytes,
    map_groups,
    pack_columns,
    stored,
    unpack_columns,
)
from riskgrove.llm.golay import MAX_DISTANCE, GolayCode
from riskgrove.operators.joins import join_lookup

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BUCKET_SIZE = 1024
SHINGLES_PER_BATCH = 1 << 14
MEMBERS_PER_BATCH = 1 << 16


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    The text is split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words`
    consecutive words joined by spaces, or all the words if there are fewer, and is counted once per
    occurrence. A bit is 1 if it is set in the XXH64 hash of more than half of the shingles. Text
    with no words returns zero.
    """
    words = data.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + offset : start + offset + SHINGLES_PER_BATCH]
            for offset in range(shingle_size)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's `doc_id`, the `fingerprint` of its `text`, and its `component_id`.

    Fingerprints are connected if their Hamming distance is at most `max_distance` (0 to 3). The
    component id is the minimum `doc_id` in the document's connected component. `max_bucket_size`
    affects only performance, not results.

    Null and blank texts have fingerprint zero and are clustered normally. Duplicate rows and ids
    are preserved. A document with a null id still connects its neighbours, but the component id is
    null only if all ids in the component are null. Other columns are ignored, and empty input
    produces no rows.
    """
    fingerprints = stored(documents.select("doc_id", _compute_simhash(shingle_words)))
    representatives = min_rank_per_cluster(
        fingerprints, col("doc_id"), max_distance, max_bucket_size
    )
    return join_lookup(fingerprints, representatives, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each cluster found by `cluster_near_duplicates`.

    The row with the minimum `doc_id` is kept, with nulls sorted last. Ties are broken by a hash of
    the text and then by the other columns, so exact duplicate rows are also reduced to one.
    """
    primary_hash = xxhash64("doc_id", "text")
    secondary_hash = F.hash("text", "doc_id")
    row_key = struct(primary_hash.alias("key"), secondary_hash.alias("check")).alias(
        "address"
    )
    fingerprints = stored(
        documents.select("doc_id", row_key, _compute_simhash(shingle_words))
    )
    rank = struct(isnull("doc_id").alias("unnamed"), "doc_id", "address")
    representatives = min_rank_per_cluster(
        fingerprints, rank, max_distance, max_bucket_size
    )
    duplicate_keys = stored(
        join_lookup(fingerprints, representatives, ["fingerprint"])
        .groupBy("address", (col("address") == col("least.address")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )

    packed_df = pack_columns(documents, address=row_key)
    deduplicated_df = packed_df.join(duplicate_keys, "address", "left_anti").select(
        "row"
    )
    tied_keys = duplicate_keys.filter("leads")
    if not tied_keys.isEmpty():
        tied_groups = packed_df.join(tied_keys, "address", "left_semi").groupBy(
            "address"
        )
        deduplicated_df = deduplicated_df.union(
            tied_groups.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return unpack_columns(deduplicated_df)


def min_rank_per_cluster(
    fingerprints: DataFrame,
    rank: Column,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Map each `fingerprint` in a multi-row cluster to the cluster's minimum `rank`, as `least`."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    distinct_df = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(rank).alias("least"), count("*").alias("rows")
        )
    )
    edges = _find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = stored(
        distinct_df.join(roots, "fingerprint", "left")
        .withColumn("root", coalesce("parent", "fingerprint"))
        .drop("parent")
    )
    clusters = stored(
        members.groupBy("root")
        .agg(F.min("least").alias("least"), F.sum("rows").alias("rows"))
        .filter(col("rows") > 1)
        .drop("rows")
    )
    labelled_df = join_lookup(members.select("fingerprint", "root"), clusters, ["root"])
    return stored(labelled_df.drop("root"))


def _compute_simhash(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash_fn = partial(simhash, shingle_words=shingle_words)
    return map_in_batches(simhash_fn, "long", to_utf8_bytes(col("text"))).alias(
        "fingerprint"
    )


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within `max_distance`.

    To limit skew, a bucket larger than `max_bucket_size` is hash-partitioned into parts of about
    that size, and each pair of parts becomes a new bucket.
    """
    golay_code = GolayCode()

    def generate_bucket_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(golay_code.keys(batch[0].to_numpy())), ["bucket", "fingerprint"]
            )

    # Each fingerprint expands to dozens of rows, so use more partitions than the input size implies.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = fingerprints.repartition(n_partitions, "fingerprint")
    members = repartitioned_df.mapInArrow(
        generate_bucket_keys, "bucket long, fingerprint long"
    )
    n_parts = col("parts")
    own_part = col("own")
    other_part = col("other")
    part_counts = members.groupBy("bucket").agg(
        ceil(count("*") / max_bucket_size).alias("parts")
    )
    oversized_buckets = stored(part_counts.filter(n_parts > 1))
    if not oversized_buckets.isEmpty():
        pair_key = xxhash64(
            "bucket", least(own_part, other_part), greatest(own_part, other_part)
        )
        members = (
            join_lookup(members, oversized_buckets, ["bucket"], "left")
            .withColumn("own", pmod(xxhash64("fingerprint"), n_parts) + 1)
            .withColumn(
                "other",
                explode_outer(array_remove(sequence(lit(1), n_parts), own_part)),
            )
            .select(pair_key.alias("bucket"), "fingerprint")
        )
    verify_candidates = partial(_find_close_pairs_in_buckets, max_distance)
    return map_groups(
        members, "bucket", verify_candidates, EDGE_SCHEMA, MEMBERS_PER_BATCH
    )


def _find_close_pairs_in_buckets(
    max_distance: int, members: pa.Table
) -> pa.RecordBatch:
    """Compare all pairs in each bucket by increasing offset and return a forest of the matches."""
    buckets = members["bucket"].to_numpy()
    fingerprints = members["fingerprint"].to_numpy()
    same_bucket = buckets[1:] == buckets[:-1]
    has_candidates = np.append(same_bucket, False) | np.append(False, same_bucket)
    buckets = buckets[has_candidates]
    fingerprints = fingerprints[has_candidates]

    union_find = UnionFind(fingerprints)
    bits = fingerprints.view(np.uint64)
    indices = np.arange(len(bits))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    offset = 1
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        union_find.link(matches, matches + offset)
        offset += 1
    return union_find.stars()
