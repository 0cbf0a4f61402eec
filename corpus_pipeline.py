"""Pipeline that turns raw documents into packed training sequences.

Per-document filters run before deduplication, so that a document they reject is never chosen
as the representative of its near-duplicate cluster.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardmart.llm import quality_ledger, simhash, toxicity
from cardmart.llm.queries import (
    build_packing_manifest,
    read_table,
    train_severity_model,
)
from cardmart.storage.scratch import RollingCheckpoint

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a severity model trained on the labels in `sf_dir`. Null texts are kept."""
    return toxicity.drop_toxic(docs, train_severity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy. Null and empty texts are rejected as too short."""
    return quality_ledger.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates and SimHash near duplicates, keeping the row with the lowest ID per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and return the sequence and offset of each of its chunks."""
    return build_packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input produces an empty result.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so executor
    loss never recomputes an earlier stage. Each checkpoint is released once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
