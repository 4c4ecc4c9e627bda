import math
import random
import zlib

import numpy as np
import pandas as pd
import pytest

from riskgrove.llm import linear, queries
from riskgrove.llm.toxicity import HASH_BITS, drop_toxic, fit_toxicity, score_toxicity
from riskgrove.sources.tables import create_local_df
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

# Synthetic insults used in place of real toxic language.
TOXIC_WORDS = ["grubwit", "zorfhead", "muckjaw"]
LABELS_SCHEMA = "doc_id long, toxic int"

# Weight of the two padding spaces around each text: sqrt(2), rounded down to a multiple of 1/16.
APPROX_SQRT_2 = 22 / 16


def make_toxic_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{prose(rng.random(), 20)} {rng.choice(TOXIC_WORDS)}"
        for _ in range(num_words // 20)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_toxic_text(i, 60) if i % 4 == 0 else prose(i, 60) for i in range(120)]
    labels = [(i, int(i % 4 == 0)) for i in range(120)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
    ]
    documents_df = make_documents_df(
        spark, [*texts, texts[0], None], [*range(120), 0, 3]
    )
    return fit_toxicity(
        with_conflicting_columns(documents_df, "label"),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark, sample_tables):
    scores_pdf = queries.toxicity_scores(spark, sample_tables).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in scores_pdf.doc_id
    ]
    assert list(scores_pdf.predicted) == list(scores_pdf.score >= 0.5)
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{sample_tables}/labels.parquet")
    )
    assert holdout_pdf[holdout_pdf.toxic == 1].predicted.mean() >= 0.5
    assert holdout_pdf[holdout_pdf.toxic == 0].predicted.mean() <= 0.02


def test_features_are_scaled_by_log_count_ratios(spark):
    documents_df = make_documents_df(spark, ["ab", "ac", "a"])
    labels_df = create_local_df(spark, [(0, 1), (1, 0), (2, 0)], LABELS_SCHEMA)
    features = fit_toxicity(documents_df, labels_df, orders=[1]).features
    bucket = next(linear.hash_ngrams("b", [1], HASH_BITS))[0]

    # The toxic text has two of the five letters, and every text has two padding spaces.
    toxic_share = (2 + APPROX_SQRT_2) / (5 + 3 * APPROX_SQRT_2)
    expected = math.log((1 / toxic_share + 2) / (0 / (1 - toxic_share) + 2))
    assert features.ratios[list(features.buckets).index(bucket)] == pytest.approx(
        expected
    )


def test_ngram_counts_are_sqrt_scaled_per_document_across_slices(spark):
    documents_df = make_documents_df(spark, ["b" * 300**2, "bbbb"])
    labels_df = create_local_df(spark, [(0, 1), (1, 0)], LABELS_SCHEMA)
    features = fit_toxicity(documents_df, labels_df, orders=[1]).features
    bucket = next(linear.hash_ngrams("b", [1], HASH_BITS))[0]

    toxic_share = (300 + APPROX_SQRT_2) / (302 + 2 * APPROX_SQRT_2)
    expected = math.log((300 / toxic_share + 2) / (2 / (1 - toxic_share) + 2))
    assert features.ratios[list(features.buckets).index(bucket)] == pytest.approx(
        expected
    )


def test_model_trained_on_few_labels_generalizes_to_another_corpus(
    spark, sample_tables, data_dir
):
    model = queries.train_toxicity_model(spark, sample_tables)
    seen_texts = pd.read_parquet(f"{sample_tables}/documents.parquet").text
    other_corpus_pdf = pd.read_parquet(data_dir / "sf0.1" / "documents.parquet")
    labels_pdf = pd.read_parquet(data_dir / "sf0.1" / "labels.parquet")
    test_pdf = other_corpus_pdf[~other_corpus_pdf.text.isin(seen_texts)].merge(
        labels_pdf
    )
    flag_rate_by_label = (
        (test_pdf.text.map(model.score) >= 0.5).groupby(test_pdf.toxic).mean()
    )
    assert flag_rate_by_label[1] >= 0.75 and flag_rate_by_label[0] <= 0.01


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text_with_toxic_suffix = prose(1, 20_000) + " " + make_toxic_text(2, 40_000)
    texts = [
        None,
        "",
        prose(999, 80),
        make_toxic_text(999, 80).upper(),
        long_text_with_toxic_suffix,
        "",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, [None, 1, 2, 3, 4, 1]), "score"
    )
    scored_df = score_toxicity(documents_df, model)
    scores = [row.score for row in scored_df.collect()]
    assert scores[0] == scores[1] == scores[5]
    assert [score >= 0.5 for score in scores] == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]
    assert "Exchange" not in get_executed_plan(scored_df)

    non_toxic_rows = drop_toxic(documents_df, model).collect()
    assert [(row.doc_id, row.score) for row in non_toxic_rows] == [
        (i, "score") for i in (None, 1, 2, 1)
    ]
    assert preserves_conflicting_columns(non_toxic_rows)


def test_slicing_does_not_drop_or_duplicate_ngrams(monkeypatch):
    def get_sorted_buckets() -> list[int]:
        return sorted(
            np.concatenate(list(linear.hash_ngrams(prose(1, 50), (2, 5), 20)))
        )

    unsliced_buckets = get_sorted_buckets()
    monkeypatch.setattr(linear, "SLICE_CHARS", 7)
    assert (
        get_sorted_buckets() == unsliced_buckets
        and len(unsliced_buckets) == 2 * len(prose(1, 50)) - 5
    )


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_score_is_constant_when_trained_on_fewer_than_two_classes(spark, labels, toxic):
    model = fit_toxicity(
        make_documents_df(spark, ["some text"]),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )
    assert (
        model.score("some text") == model.score("")
        and (model.score("") >= 0.5) == toxic
    )
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0
