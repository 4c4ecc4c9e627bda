import math
from collections import Counter

import numpy as np
import pytest

from riskgrove.llm.mixing import choose_exponent, mix_sources
from riskgrove.sources.tables import create_local_df
from tests.llm.support import (
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([9000, 900, 100])
ONCE = np.ones(3, int)


def expected_weights(exponent: float) -> np.ndarray:
    return SIZES**exponent / (SIZES**exponent).sum()


def test_exponent_meets_target_entropy():
    weights = expected_weights(choose_exponent(SIZES, ONCE, 1000, 0.9, 100))
    assert -(weights @ np.log(weights)) == pytest.approx(0.9 * math.log(3))
    assert choose_exponent(SIZES, ONCE, 1000, 0.1, 100) == 1
    assert choose_exponent(SIZES, ONCE, 1000, 1.0, 100) == pytest.approx(0, abs=1e-6)


def test_max_epochs_overrides_target_entropy():
    weights = expected_weights(choose_exponent(SIZES, ONCE, 10_000, 0.9, 3))
    assert weights[2] * 10_000 / 100 == pytest.approx(3)
    with pytest.raises(ValueError, match="fewer than 30001 tokens"):
        choose_exponent(SIZES, ONCE, 30_001, 0.9, 3)


def test_sampling_fills_each_quota_and_repeats_documents_evenly(spark):
    sources = ["web"] * 600 + ["books"] * 80 + [None] * 20
    rows = [(i, prose(i, 5 + i % 11), source) for i, source in enumerate(sources)]
    documents_df = create_local_df(spark, rows, SCHEMA)
    mixture = mix_sources(documents_df, target_entropy=0.8, max_epochs=6)
    sampled_rows = mixture.documents.collect()
    assert 0 < mixture.exponent < 1
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)

    token_budget = sum(len(text.split()) for _, text, _ in rows)
    for source, n_tokens, weight, quota in mixture.sources.collect():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert quota == int(weight * token_budget)
        assert quota - 15 < sum(len(row.text.split()) for row in source_rows) <= quota
        sample_counts = Counter(row.doc_id for row in source_rows)
        distinct_counts = {
            sample_counts[i] for i, _, doc_source in rows if doc_source == source
        }
        assert distinct_counts == {quota // n_tokens, quota // n_tokens + 1}
        first_half_tokens = sum(
            row.n_tokens for row in source_rows if row.position < 0.5
        )
        assert first_half_tokens == pytest.approx(quota / 2, rel=0.15)

    repartitioned_mixture = mix_sources(
        documents_df.repartition(3), target_entropy=0.8, max_epochs=6
    )
    assert collect_sorted_rows(repartitioned_mixture.documents) == collect_sorted_rows(
        mixture.documents
    )


def test_handles_edge_case_rows(spark):
    duplicate_row = (3, "x y", "a")
    rows = [
        (None, "x", "a"),
        (1, None, "a"),
        (2, " ", "b"),
        duplicate_row,
        duplicate_row,
        (4, "w " * 50_000, "a"),
    ]
    documents_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "epoch"
    )
    sampled_rows = mix_sources(documents_df).documents.collect()
    assert Counter((row.doc_id, row.n_tokens, row.epoch) for row in sampled_rows) == {
        (None, 1, 0): 1,
        (3, 2, 0): 2,
        (4, 50_000, 0): 1,
    }
    assert preserves_conflicting_columns(sampled_rows)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_local_df(spark, [], SCHEMA)).documents.count() == 0
