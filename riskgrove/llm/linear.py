"""Character n-gram feature hashing and logistic regression on sparse features."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskgrove.llm.frames import iter_arrow_rows

SLICE_CHARS = 1 << 16
EXAMPLES_PER_TASK = 4096
MAX_ITERATIONS = 40

# Odd 32-bit multipliers: the FNV prime for the rolling hash, and the golden ratio for bit mixing.
ROLL, SPREAD = 0x01000193, 0x9E3779B1

SparseVector = tuple[np.ndarray, np.ndarray]


def hash_ngrams(text: str, orders: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """Hash n-grams of the given orders into `2**bits` buckets, yielding one array per text chunk."""
    max_order = max(orders)
    for start in range(0, len(text), SLICE_CHARS):
        chunk = text[start : start + SLICE_CHARS + max_order - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes, ngram_hashes = code_points, []
        for order in range(1, max_order + 1):
            if order > 1:
                hashes = hashes[:-1] * np.uint32(ROLL) + code_points[order - 1 :]
            if order in orders:
                ngram_hashes.append(hashes[:SLICE_CHARS])
        yield (np.concatenate(ngram_hashes) * np.uint32(SPREAD)) >> np.uint32(32 - bits)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    def probability(self, features: SparseVector) -> float:
        """Return the probability of label 1 for a sparse vector of (indices, values)."""
        indices, values = features
        return 0.5 + 0.5 * math.tanh(
            (self.weights[indices] @ values + self.intercept) / 2
        )


def bounded_sample(rows: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by content hash. Expects distinct rows."""
    return rows.orderBy(xxhash64(lit(seed), *rows.columns)).limit(max_rows)


def fit_logistic(
    examples: DataFrame,
    features: Callable[..., SparseVector],
    n_features: int,
    l2_penalty: float,
) -> LinearModel:
    """Fit a logistic regression minimising the summed log loss plus `l2_penalty * ||w||^2 / 2`.

    `examples` is a materialized DataFrame with an integer `label` (0 or 1) followed by the arguments
    to `features`. If either class is missing or there are no features, returns an intercept-only
    model that predicts the smoothed positive rate. With no examples, that model favours label 0.
    """
    n_examples, n_positives = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_positives in (0, n_examples) or not n_features:
        return LinearModel(
            np.zeros(n_features),
            math.log((n_positives + 0.5) / (n_examples - n_positives + 1)),
        )

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sparse_vectors = (
                features(*arguments) for arguments in iter_arrow_rows(batch.columns[1:])
            )
            rows = [
                (0, n_features, indices.astype(np.int32), values)
                for indices, values in sparse_vectors
            ]
            yield pa.record_batch([batch["label"], rows], schema=arrow_schema)

    estimator = LogisticRegression(
        regParam=l2_penalty / n_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    n_partitions = math.ceil(n_examples / EXAMPLES_PER_TASK)
    model = estimator.fit(
        examples.mapInArrow(vectorise, schema).repartition(n_partitions)
    )
    return LinearModel(model.coefficients.toArray(), model.intercept)
