"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskgrove.sources.tables import create_local_df

# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "check",
    "data",
    "found",
    "address",
    "block",
    "ticket",
    "_salt",
    "a.b",
]


def make_documents_df(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return create_local_df(
        spark, zip(ids, texts, strict=True), "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a skewed, Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("aberlonést"[int(digit)] for digit in str(7 * r)) for r in ranks
    )
