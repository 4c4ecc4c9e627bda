"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

The classifier follows Wang and Manning, "Baselines and Bigrams" (ACL 2012). Naive Bayes estimates
each n-gram's likelihood ratio between toxic and clean text, each feature is multiplied by the log
of that ratio, and logistic regression is fitted on the scaled features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, log

from riskgrove.functions.columns import column
from riskgrove.llm.frames import map_in_batches, stored, to_valid_text, iter_arrow_rows
from riskgrove.llm.linear import (
    LinearModel,
    SparseVector,
    bounded_sample,
    fit_logistic,
    hash_ngrams,
)

HASH_BITS = 22
BUCKETS_PER_BATCH = 1 << 17
COUNT_PARTITIONS = 16
THRESHOLD = 0.5

# Additive smoothing: a pseudo-count per n-gram, split between classes in proportion to their totals.
SMOOTHING = 2.0

# G statistic at p = 0.0001. With few labels, n-grams below this threshold would let the regression
# overfit, so they are only used to reach MIN_FEATURES, highest statistic first.
SIGNIFICANCE_THRESHOLD = 15.1
MIN_FEATURES = 256

# Added to the text length so that a single n-gram in a very short text cannot get an extreme rate.
PADDING_CHARS = 300


class NgramFeatures:
    """Converts text to the rates of selected n-grams, each scaled by its log-count ratio.

    A rate is the square root of the occurrences per thousand characters. This normalises for text
    length and stops one frequently repeated n-gram from outweighing several distinct ones.
    """

    def __init__(self, orders: Sequence[int], buckets: np.ndarray, ratios: np.ndarray):
        self.orders = orders
        self.buckets = buckets
        self.ratios = ratios
        self._slots = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_slots": None}

    def __call__(self, text: str) -> SparseVector:
        if self._slots is None:
            self._slots = np.zeros(
                1 << HASH_BITS, np.min_scalar_type(len(self.buckets))
            )
            self._slots[self.buckets] = np.arange(1, len(self.buckets) + 1)
        counts = np.zeros(len(self.buckets), np.int64)
        for buckets in _hash_to_buckets(text, self.orders):
            slots = self._slots.take(buckets)
            counts += np.bincount(slots[slots > 0] - 1, minlength=len(counts))
        indices = np.flatnonzero(counts)
        rates = np.sqrt(counts[indices] * (1000 / (len(text) + PADDING_CHARS)))
        return indices, rates * self.ratios[indices]


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    linear: LinearModel

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        return self.linear.probability(self.features(text))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    orders: Sequence[int] = (4, 5, 6),
    max_features: int = 2048,
    penalty: float = 2.0,
    max_training_rows: int = 20_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a toxicity model on document `text`, joined by `doc_id` to 0/1 `labels`.

    At most `max_training_rows` labelled ids are sampled by hash. Only the sample is broadcast, so
    the documents are not shuffled. Features are the n-grams with a significant G statistic, limited
    to the top `max_features`.

    Null ids and labels other than 0 and 1 are ignored, and an id with both labels is treated as
    toxic. Null text is treated as empty, and examples are deduplicated. Unless both classes are
    present, every text gets the same score, which is below the threshold unless all examples are
    toxic.
    """
    labels_df = labels.select("doc_id", column(label).cast("double").alias("label"))
    valid_labels_df = labels_df.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sample_df = broadcast(bounded_sample(doc_labels_df, max_training_rows, seed))
    texts_df = documents.select("doc_id", to_valid_text("text").alias("text"))
    examples_df = stored(
        texts_df.join(sample_df, "doc_id").select("label", "text").distinct()
    )

    buckets, ratios = _select_discriminative_ngrams(
        _compute_damped_counts(examples_df, orders), max_features
    )
    features = NgramFeatures(tuple(orders), buckets, ratios)
    return ToxicityModel(
        features, fit_logistic(examples_df, features, len(buckets), penalty)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that the full `text` is toxic.

    Every row, including duplicates, is scored without a shuffle. Null text is scored as empty, very
    long text is processed in chunks, and no other column is read.
    """
    return documents.withColumn("score", _build_score_column(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, unchanged."""
    return documents.filter(_build_score_column(model) < threshold)


def _build_score_column(model: ToxicityModel) -> Column:
    return map_in_batches(model.score, "double", to_valid_text("text"))


def _hash_to_buckets(text: str, orders: Sequence[int]) -> Iterator[np.ndarray]:
    """Hash lower-cased n-grams, with spaces marking word boundaries at newlines and both ends."""
    return hash_ngrams(f" {text.lower()} ".replace("\n", " "), orders, HASH_BITS)


def _compute_damped_counts(examples_df: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Return the damped count of each `bucket` in the `clean` and `toxic` texts.

    Each text contributes the square root of its occurrence count, matching the features. Sums use
    fixed-point integers scaled by `COUNT_PARTITIONS`, so they do not depend on row order.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        text_counts = np.zeros(1 << HASH_BITS, np.int32)
        for label, text in (
            row for batch in batches for row in iter_arrow_rows(batch.columns)
        ):
            new_buckets = []
            for buckets in _hash_to_buckets(text, orders):
                distinct_buckets, occurrences = np.unique(buckets, return_counts=True)
                previous_counts = text_counts.take(distinct_buckets)
                new_buckets.append(distinct_buckets[previous_counts == 0])
                text_counts[distinct_buckets] = previous_counts + occurrences
            text_buckets = np.concatenate(new_buckets).astype(np.intp)
            counts[label][text_buckets] += (
                np.sqrt(text_counts[text_buckets]) * COUNT_PARTITIONS
            ).astype(np.int32)
            text_counts[text_buckets] = 0
        for start in range(0, 1 << HASH_BITS, BUCKETS_PER_BATCH):
            nonzero_buckets = start + np.flatnonzero(
                counts[:, start : start + BUCKETS_PER_BATCH].any(axis=0)
            )
            yield pa.record_batch(
                [nonzero_buckets, *counts[:, nonzero_buckets]],
                ["bucket", "clean", "toxic"],
            )

    partial_counts_df = examples_df.mapInArrow(
        count_partition, "bucket long, clean int, toxic int"
    )
    sums = [(F.sum(name) / COUNT_PARTITIONS).alias(name) for name in ("clean", "toxic")]
    return stored(partial_counts_df.groupBy("bucket").agg(*sums))


def _select_discriminative_ngrams(
    counts_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets with the highest G statistic and their log-count ratios."""
    clean, toxic = col("clean"), col("toxic")
    total_clean, total_toxic = counts_df.agg(F.sum(clean), F.sum(toxic)).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_fraction = total_toxic / (total_toxic + total_clean)

    def compute_g_term(observed: Column, expected_fraction: float) -> Column:
        return observed * log(
            greatest(observed, lit(1)) / ((clean + toxic) * expected_fraction)
        )

    g_statistic = 2 * (
        compute_g_term(toxic, toxic_fraction)
        + compute_g_term(clean, 1 - toxic_fraction)
    )
    log_ratio = log(
        (toxic / toxic_fraction + SMOOTHING)
        / (clean / (1 - toxic_fraction) + SMOOTHING)
    )
    top_buckets_df = counts_df.orderBy(g_statistic.desc(), "bucket").limit(max_features)
    top_buckets_table = top_buckets_df.select(
        "bucket", log_ratio, g_statistic
    ).toArrow()
    buckets, ratios, g_statistics = (
        values.to_numpy() for values in top_buckets_table.columns
    )
    num_features = max(
        MIN_FEATURES, np.count_nonzero(g_statistics > SIGNIFICANCE_THRESHOLD)
    )
    return buckets[:num_features], ratios[:num_features]
