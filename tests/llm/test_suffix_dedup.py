import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskgrove.llm import queries, suffix_sort
from riskgrove.llm.suffix_dedup import find_repeats, remove_repeats
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def find_duplicate_spans_brute_force(texts, length: int) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        b[i : i + length] for b in encoded_texts for i in range(len(b) - length + 1)
    )
    spans_per_text = []
    for encoded in encoded_texts:
        duplicate_mask = bytearray(len(encoded))
        for start in range(len(encoded) - length + 1):
            if window_counts[encoded[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans_per_text.append(
            [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        )
    return spans_per_text


def make_random_suffixes(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    text = rng.choice(np.array([0, 1, 255], np.uint8), (count, 9), p=[0.8, 0.1, 0.1])
    return text, rng.integers(0, 10, count), np.sort(rng.integers(0, 4, count))


def assert_sorted(text, lengths, buckets, order, lcp_lengths) -> None:
    keys = [
        (bucket, bytes(row[:size])) for bucket, row, size in zip(buckets, text, lengths)
    ]
    assert list(order) == sorted(range(len(keys)), key=keys.__getitem__)
    for prev_index, index, lcp_length in zip(order, order[1:], lcp_lengths[1:]):
        (bucket_a, a), (bucket_b, b) = keys[prev_index], keys[index]
        assert lcp_length == max(n for n in range(len(a) + 1) if a[:n] == b[:n]) * (
            bucket_a == bucket_b
        )


def test_suffixes_are_sorted_within_buckets():
    suffixes = make_random_suffixes(500)
    assert_sorted(*suffixes, *suffix_sort.sort_suffixes(*suffixes))


def test_sort_retries_on_hash_collision(monkeypatch):
    attempts, merge_sort = [], suffix_sort._merge_sort
    monkeypatch.setattr(
        suffix_sort,
        "_merge_sort",
        lambda *args: attempts.append(1) or merge_sort(*args),
    )
    first_base = random.Random(0).randrange(2, 251)
    suffixes = (
        np.array([[first_base, 0, 5], [0, 1, 5]], np.uint8),
        np.full(2, 3),
        np.zeros(2),
    )
    assert_sorted(*suffixes, *suffix_sort.sort_suffixes(*suffixes, modulus=251))
    assert len(attempts) == 2


@pytest.mark.parametrize(("length", "max_bucket"), [(12, 4096), (17, 2), (2, 1)])
def test_duplicate_spans_match_brute_force(spark, length, max_bucket):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aaabé", k=rng.randrange(150))) for _ in range(40)]
    texts += ["xy" * 40, "z" * length, "q" * (length + 1), "0123456789ABCDEFGH"]
    repeats_df = find_repeats(make_documents_df(spark, texts), length, max_bucket)
    assert dict(repeats_df.select("doc_id", "spans").collect()) == dict(
        enumerate(find_duplicate_spans_brute_force(texts, length))
    )


def test_repeated_passages_matches_brute_force_on_sample_tables(spark, data_dir):
    documents_pdf = pd.read_parquet(data_dir / "sf0.001/documents.parquet")
    expected = []
    for row, spans in zip(
        documents_pdf.itertuples(),
        find_duplicate_spans_brute_force(documents_pdf.text, 200),
    ):
        encoded = row.text.encode()
        boundaries = [0, *(offset for span in spans for offset in span), len(encoded)]
        deduplicated = b"".join(
            encoded[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (
                row.doc_id,
                len(encoded),
                len(encoded) - len(deduplicated),
                len(spans),
                digest,
            )
        )
    assert any(0 < row[2] < row[1] for row in expected)
    assert_same_rows(
        queries.repeated_passages(spark, str(data_dir / "sf0.001")), expected
    )


def test_remove_repeats_leaves_valid_utf8_for_edge_case_rows(spark):
    passage = prose(1, 80)
    duplicate_text = prose(2, 80)
    long_text = prose(3, 40_000)

    # The characters adjacent to the passage share one of their two UTF-8 bytes across documents.
    rows = [
        (1, f"aé{passage}öb"),
        (1, f"cĩ{passage}üd"),
        (None, f"{long_text}<{passage}>"),
    ]
    rows += [
        (2, duplicate_text),
        (2, duplicate_text),
        (3, None),
        (None, ""),
        (5, "short"),
        (5, "short"),
    ]
    documents_df = make_documents_df(
        spark, [text for _, text in rows], [i for i, _ in rows]
    )
    deduplicated_rows = remove_repeats(
        with_conflicting_columns(documents_df, "spans")
    ).collect()
    assert preserves_conflicting_columns(deduplicated_rows)
    assert_same_rows(
        [row[:2] for row in deduplicated_rows],
        [(1, "ab"), (1, "cd"), (None, f"{long_text}<>"), *rows[5:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0
