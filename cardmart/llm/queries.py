"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm import (
    bpe,
    chat,
    context_mixing,
    packing,
    quality_ledger,
    sharding,
    simhash,
    toxicity,
)
from cardmart.llm.embedding_dedup import find_near_duplicate_vectors
from cardmart.llm.unigram import unigram_scores
from cardmart.storage.scratch import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SHARDS = 8
FOLDS, HELD_OUT_FOLD = 5, 1
TOXIC_GRADES = 3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.read_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality ledger, and return each document's metrics, failure bitmask and filter decision."""
    return quality_ledger.apply_policy(_materialize_ledger(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_ledger.BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "policy_version",
        "failure_bits",
        "decisive_bits",
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per policy version, the documents that fail each rule and those that removing it would recover."""
    return quality_ledger.compute_ablations(_materialize_ledger(spark, folder))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation once per speaker, with that speaker as the assistant, and mask the others' tokens."""
    examples = chat.rotate_perspectives(read_table(spark, folder, "conversations"))
    return chat.with_token_masks(examples, load_production_vocabulary())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with context-mixing and unigram models, both trained with one of five folds held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    documents = read_table(spark, folder, "documents").select(
        F.struct("doc_id", F.xxhash64("text").alias("content")).alias("document"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "text",
    )
    model = context_mixing.train(documents.filter("NOT held_out"))
    # Score separately and join: running both models in one pass would need two Python workers per task.
    mixing_df = (
        context_mixing.score(documents, model)
        .drop("held_out", "text")
        .dropDuplicates(["document"])
    )
    unigram_df = unigram_scores(documents, ~F.col("held_out"))
    return unigram_df.join(mixing_df, "document", "left").select(
        "document.doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-math.log10(2) * F.col("bits")).alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings within each label that are linked by a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints are linked by a Hamming distance of at most 2."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the ids and decoded text."""
    vocabulary = load_production_vocabulary()
    encoded = bpe.encode(read_table(spark, folder, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary, output="decoded").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the documents to eight shards whose row counts differ by at most one."""
    doc_sizes = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(_text_bytes()) + 1).cast("bigint").alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_sizes, SHARDS).select(
        *doc_sizes.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1024-token sequences, and return each chunk's placement."""
    return build_packing_manifest(read_table(spark, folder, "documents"))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    chunks = packing.chunk_documents(
        documents, load_production_vocabulary(), SEQUENCE_TOKENS, END_TOKEN
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity, from 0 (harmless) to 3, and classify it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(documents, train_severity_model(spark, folder)).drop("text")


def train_severity_model(spark: SparkSession, folder: str) -> toxicity.SeverityModel:
    """Train a model of mild, moderate and severe toxicity on the folder's labelled documents."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    return toxicity.train(documents, labels, "toxic", split_into=TOXIC_GRADES)


def _materialize_ledger(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{create_scratch_folder(spark, 'quality').path}/ledger"
    return quality_ledger.write_ledger(read_table(spark, folder, "documents"), path)


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")
