"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the previous stage's output and the table directory. All stages
except the last preserve the input columns. See each stage's operator for how it handles nulls,
empty or very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrove.llm.decontamination import decontaminate
from riskgrove.llm.frames import stored
from riskgrove.llm.mixing import mix_sources
from riskgrove.llm.queries import train_toxicity_model
from riskgrove.llm.simhash import drop_near_duplicates
from riskgrove.llm.suffix_dedup import remove_repeats
from riskgrove.llm.toxicity import drop_toxic
from riskgrove.sources.tables import read_table


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents that become empty."""
    return remove_repeats(docs, min_length=200)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents at the 5% benchmark overlap limit and strip benchmark text from the rest."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), window=13, max_coverage=0.05
    )


def mixed_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to balance the sources at the same total token count, with one row per sample."""
    return mix_sources(docs, target_entropy=0.95, max_epochs=4).documents


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_text),
    ("source_mixing", mixed_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
