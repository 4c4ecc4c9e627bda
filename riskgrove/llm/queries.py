"""Predefined corpus reports. Each takes a Spark session and the directory of the input tables."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskgrove.llm.chat import ChatFormat
from riskgrove.llm.decontamination import find_contamination
from riskgrove.llm.frames import to_utf8_bytes
from riskgrove.llm.html_extraction import extract_main_text
from riskgrove.llm.mixing import mix_sources
from riskgrove.llm.search import build_index, search
from riskgrove.llm.simhash import cluster_near_duplicates
from riskgrove.llm.spans import total_span_length, remove_byte_spans
from riskgrove.llm.suffix_dedup import find_repeats
from riskgrove.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from riskgrove.sources.tables import read_table

FOLDS = 5
QUERY_SAMPLE_INTERVAL = 20
CHAT_DIGESTS_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, loss_tokens long"
)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out 20% for testing."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample of a corpus-sized mixture with roughly balanced sources."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"))
    exponent = lit(mixture.exponent).alias("exponent")
    return mixture.documents.select(
        "doc_id", "source", "n_tokens", "epoch", "position", exponent
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate 200-byte substrings and a digest of the rest."""
    text_bytes = to_utf8_bytes(col("text"))
    spans = col("spans")
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        length(text_bytes).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_byte_spans(text_bytes, spans), 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 20th document, using its full text as the query."""
    documents = read_table(spark, data_dir, "documents")
    query_docs = documents.where(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search(
        build_index(documents),
        query_docs.select(col("doc_id").alias("query_id"), "text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate cluster's minimum id."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def compute_chat_digests(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Compute digests of formatted conversations for auditing against their source.

    `turns_sha256` hashes the role, a newline, the text and a newline for each turn parsed from
    `text`. `loss_chars` and `loss_sha256` cover the decoded tokens selected by the loss mask.
    Hashing is sequential, so the parts of an oversized conversation are streamed in order through
    a single task.
    """
    input_cols = ["text", "input_ids", "loss_mask"]
    digest_type = to_arrow_type(DataType.fromDDL(CHAT_DIGESTS_SCHEMA))

    @arrow_udf(CHAT_DIGESTS_SCHEMA)
    def digest_unsplit(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [_digest_conversation(chat_format, [row]) for row in zip(*columns)],
            digest_type,
        )

    def digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for conv_id, parts in groupby(rows, key=lambda row: row[0]):
            digests = pa.array(
                [_digest_conversation(chat_format, (row[1:] for row in parts))],
                digest_type,
            )
            yield pa.record_batch(
                [pa.repeat(conv_id, 1), digests], ["conv_id", "digests"]
            )

    unsplit_df = formatted_df.where(isnull("part"))
    unsplit_digests = unsplit_df.select(
        "conv_id", digest_unsplit(*input_cols).alias("digests")
    )
    parts_df = formatted_df.where(isnotnull("part")).repartition("conv_id")
    sorted_parts = parts_df.sortWithinPartitions("conv_id", "part").select(
        "conv_id", *input_cols
    )
    return unsplit_digests.union(
        sorted_parts.mapInArrow(digest_parts, unsplit_digests.schema)
    ).select("conv_id", "digests.*")


def _digest_conversation(
    chat_format: ChatFormat, parts: Iterable[Sequence[pa.Scalar]]
) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = loss_tokens = 0
    for text_scalar, *list_scalars in parts:
        text = text_scalar.as_py()
        input_ids, loss_mask = (
            scalar.values.to_numpy(zero_copy_only=False) for scalar in list_scalars
        )
        for role, content in chat_format.turns(text):
            turns_digest.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        loss_text = chat_format.learned_text(input_ids, loss_mask)
        loss_digest.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_tokens += len(input_ids)
        loss_tokens += np.count_nonzero(loss_mask)
    turns_sha256 = turns_digest.hexdigest()
    loss_sha256 = loss_digest.hexdigest()
    return (
        n_turns,
        turns_sha256,
        loss_chars,
        loss_sha256,
        formatted_chars,
        n_tokens,
        loss_tokens,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
