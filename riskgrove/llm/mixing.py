"""Temperature sampling: rebalance the sources of a corpus and sample up to a token budget.

A source with fraction `p` of all tokens gets a weight proportional to `p ** exponent`. An exponent
of 1 preserves the original distribution, and 0 weights all sources equally. Lowering the exponent
increases both the entropy of the weights and the number of epochs over the smallest source.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskgrove.llm.frames import pack_columns, stored, to_valid_text, unpack_columns
from riskgrove.operators.joins import join_lookup

BISECTION_STEPS = 60
MAX_SAMPLING_KEY = 2**63 - 1

# Prevents floating-point error from rounding an integer quota down.
ROUNDING_MARGIN = 1 + 1e-14


@dataclass(frozen=True)
class Mixture:
    """The exponent, the `tokens`, `weight` and `quota` per `source`, and the sampled documents."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    documents: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 42,
) -> Mixture:
    """Sample `budget` tokens (default: the corpus size) using temperature-scaled `source` weights.

    Uses the highest exponent whose weights reach `target_entropy`, expressed as a fraction of the
    entropy of uniform weights, raising it if needed so that no source exceeds `max_epochs` epochs.
    `tokens` is the token count per row and defaults to the number of whitespace-separated words.

    Each source is hash-partitioned into blocks, which are read in a new seeded order every epoch.
    Sampling stops within a block, before the first document that would exceed the source's quota.
    A document is therefore repeated only after all others from its source have been used. Each
    output row has the document's columns plus `n_tokens`, a zero-based `epoch`, and its block's
    `position` between 0 and 1. Sorting by `position` interleaves the sources in proportion to their
    weights.

    A null `source` is treated as a separate source. Rows with no tokens, such as those with null or
    empty text, are never sampled. Rows with the same `doc_id` and `text`, including nulls, are
    sampled together. The three added columns overwrite existing columns with the same names. Empty
    input returns no rows. Raises `ValueError` if the budget cannot be met within `max_epochs`.
    """
    token_count = (
        regexp_count(to_valid_text("text"), lit(r"(\S+)")) if tokens is None else tokens
    )
    packed_df = pack_columns(
        documents,
        origin=struct("source"),
        ticket=xxhash64(lit(seed), "doc_id", "text"),
        tokens=token_count.cast("long"),
    )
    token_counts_df = stored(packed_df.drop("row")).filter(col("tokens") > 0)
    source_totals_df = stored(
        token_counts_df.groupBy("origin").agg(
            F.sum("tokens").alias("total"), count("*").alias("rows")
        )
    )

    # Equal-sized sources have equal weights, so collect one row per size. A corpus of T tokens has
    # fewer than sqrt(2T) distinct source sizes.
    size_histogram = (
        source_totals_df.groupBy("total")
        .agg(count("*"), F.max("rows"))
        .toArrow()
        .sort_by("total")
    )
    sizes, source_counts, max_row_counts = (
        values.to_numpy() for values in size_histogram.columns
    )
    budget = int(sizes @ source_counts) if budget is None else budget
    exponent = choose_exponent(sizes, source_counts, budget, target_entropy, max_epochs)

    weight = F.pow("total", exponent) / float(sizes**exponent @ source_counts)
    quota = least(weight * budget, col("total") * float(max_epochs)) * ROUNDING_MARGIN
    quotas_df = source_totals_df.select(
        "origin", "total", weight.alias("weight"), floor(quota).alias("quota")
    )

    # About sqrt(n) blocks of sqrt(n) rows keeps window partitions small, even for the largest source.
    block = pmod("ticket", lit(math.isqrt(int(max_row_counts.max(initial=1)))))
    schedule_df = _build_sampling_schedule(
        token_counts_df.withColumn("block", block), quotas_df, seed
    )
    sampled_df = (
        join_lookup(
            packed_df.withColumn("block", block), schedule_df, ["origin", "block"]
        )
        .select("row", "ticket", "tokens", inline("readings"))
        .filter(when(col("tokens") > 0, col("ticket")) <= col("last_ticket"))
    )
    return Mixture(
        exponent,
        quotas_df.select(
            "origin.source", col("total").alias("tokens"), "weight", "quota"
        ),
        unpack_columns(
            sampled_df,
            n_tokens=col("tokens"),
            epoch=col("epoch"),
            position=col("position"),
        ),
    )


def choose_exponent(
    sizes: np.ndarray,
    source_counts: np.ndarray,
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Return the exponent for a corpus with `source_counts[i]` sources of `sizes[i]` tokens each."""
    if not 0 <= target_entropy <= 1 or budget < 0:
        raise ValueError(
            "target_entropy must lie between 0 and 1, and budget must not be negative"
        )
    if not len(sizes):
        return 1.0
    if budget > max_epochs * (sizes @ source_counts):
        raise ValueError(
            f"{max_epochs} epochs of the corpus hold fewer than {budget} tokens"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy < target_entropy * math.log(source_counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= max_epochs

    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Binary search [0, 1] for the lowest exponent satisfying `predicate`, or 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _build_sampling_schedule(
    token_counts_df: DataFrame, quotas_df: DataFrame, seed: int
) -> DataFrame:
    """Build each block's `readings`: the epoch, position and maximum sampling key of each read."""
    tokens, total, quota, offset = map(col, ["tokens", "total", "quota", "offset"])
    blocks_df = stored(
        token_counts_df.groupBy("origin", "block").agg(F.sum(tokens).alias("tokens"))
    )
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        xxhash64(lit(seed), "origin", "epoch", "block"), "block"
    )
    block_reads_df = stored(
        join_lookup(blocks_df, quotas_df, ["origin"])
        .withColumn("epoch", explode(sequence(lit(0), (quota / total).cast("int"))))
        .withColumn(
            "offset", col("epoch") * total + F.sum(tokens).over(epoch_window) - tokens
        )
        .filter(offset < quota)
        .select(
            "origin",
            "block",
            "epoch",
            ((offset + least(offset + tokens, quota)) / (2 * quota)).alias("position"),
            when(offset + tokens > quota, quota - offset).alias("allowance"),
        )
    )

    is_full_block = col("allowance").isNull()
    partial_blocks_df = block_reads_df.filter(~is_full_block).select(
        "origin", "block", "allowance"
    )
    cutoffs_df = (
        join_lookup(token_counts_df, partial_blocks_df, ["origin", "block"])
        .groupBy("origin", "block", "allowance", "ticket")
        .agg(F.sum(tokens).alias("tokens"))
        .withColumn(
            "used", F.sum(tokens).over(Window.partitionBy("origin").orderBy("ticket"))
        )
        .filter(col("used") <= col("allowance"))
        .groupBy("origin", "block")
        .agg(F.max("ticket").alias("stop"))
    )
    cutoff_key = (
        when(is_full_block, MAX_SAMPLING_KEY)
        .otherwise(col("stop"))
        .alias("last_ticket")
    )
    return stored(
        block_reads_df.join(cutoffs_df, ["origin", "block"], "left")
        .groupBy("origin", "block")
        .agg(collect_list(struct("epoch", "position", cutoff_key)).alias("readings"))
    )
