import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash

from riskgrove.llm import queries
from riskgrove.llm.components import connected_components
from riskgrove.llm.golay import GolayCode
from riskgrove.llm.simhash import (
    drop_near_duplicates,
    min_rank_per_cluster,
    cluster_near_duplicates,
    simhash,
)
from riskgrove.sources.tables import create_local_df
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def fingerprint_by_votes(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_brute_force(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    cluster_ids = {i: i for i in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance and cluster_ids[a] != cluster_ids[b]:
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                i: low if cluster_id == high else cluster_id
                for i, cluster_id in cluster_ids.items()
            }
    return cluster_ids


@pytest.mark.parametrize(
    "text", ["", " \n", "A", "É b", "a\x0bb\tc\x1c d", prose(1, 40_000)], ids=len
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == fingerprint_by_votes(text)


def test_fingerprints_within_hamming_distance_three_share_a_key():
    flip_masks = [
        sum(1 << b for b in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    code, rng = GolayCode(), random.Random(0)
    for center in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]:
        hamming_ball = (np.array(flip_masks, np.uint64) ^ np.uint64(center)).view(
            np.int64
        )
        keys, fingerprints = code.keys(hamming_ball)
        assert len(
            set(fingerprints[np.isin(keys, keys[fingerprints == hamming_ball[0]])])
        ) == len(flip_masks)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys, _ = GolayCode().keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 35 * 20_000 and len(keys) - len(set(keys)) < 30


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(3, 1024), (2, 6)])
def test_clusters_match_brute_force(spark, max_distance, max_bucket):
    rng = random.Random(max_bucket)
    fingerprints = {0: -5}
    for i in range(1, 400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randrange(5)))
        fingerprints[i] = fingerprints[rng.choice([0, i - 1, i - 1])] ^ flip_mask
    df = create_local_df(spark, fingerprints.items(), "doc_id long, fingerprint long")
    cluster_ids = dict(
        min_rank_per_cluster(df, df.doc_id, max_distance, max_bucket).collect()
    )
    assert {
        i: cluster_ids.get(fp, i) for i, fp in fingerprints.items()
    } == cluster_brute_force(fingerprints, max_distance)


def test_connected_components_merges_chain_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    chain = random.Random(0).sample(range(40), 40)
    edges_df = create_local_df(
        spark, [*zip(chain, chain[1:]), (77, 78), (99, 99)], "a long, b long"
    )
    assert_same_rows(
        connected_components(edges_df), [*((n, 0) for n in range(1, 40)), (78, 77)]
    )


def test_near_duplicates_matches_brute_force_on_sample_tables(spark, sample_tables):
    documents_pdf = pd.read_parquet(f"{sample_tables}/documents.parquet")
    fingerprints = dict(
        zip(documents_pdf.doc_id, map(fingerprint_by_votes, documents_pdf.text))
    )
    expected = [
        (i, f"{fingerprints[i]:016x}", cluster_id)
        for i, cluster_id in cluster_brute_force(fingerprints).items()
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_tables), expected)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = prose(1, 20_000)
    rows = [
        (7, long_text),
        (5, long_text + " more"),
        (None, long_text),
        (3, None),
        (2, " "),
        (None, "no id"),
    ]
    rows += [
        (None, "no id"),
        (9, "said twice"),
        (9, "said twice"),
        (9, "something else entirely"),
    ]
    documents_df = make_documents_df(
        spark, [text for _, text in rows], [i for i, _ in rows]
    )
    documents_df = with_conflicting_columns(documents_df, "fingerprint")
    assert_same_rows(
        cluster_near_duplicates(documents_df).drop("fingerprint"),
        zip([i for i, _ in rows], [5, 5, 5, 2, 2, None, None, 9, 9, 9]),
    )
    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    assert preserves_conflicting_columns(deduplicated_rows)
    assert_same_rows(
        [row[:2] for row in deduplicated_rows], [rows[i] for i in (1, 4, 5, 7, 9)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
