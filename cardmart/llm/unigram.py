"""Smoothed unigram scoring, used as a baseline for stronger language models.

The vocabulary of a large corpus cannot be broadcast, and a shuffle join of every token to its count is
expensive and skewed by common words. Instead, texts are dictionary-encoded in blocks. Only the per-block
dictionaries are aggregated across the corpus, and the global counts are joined back to each block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmart.llm.arrays import (
    lengths_to_offsets,
    encode_varints,
    to_lists,
    decode_varints,
)
from cardmart.llm.frames import column, columns_except
from cardmart.llm.texts import split_words, text_slices
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy
from cardmart.storage.scratch import materialize_with_metrics

SMOOTHING = 0.5
BLOCK_BYTES = 12 << 20
_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")
_ENCODED_SCHEMA = "training boolean, block bigint, codes binary, first_code int, words array<binary>, uses array<bigint>"
_COUNT_SUMS_SCHEMA = "n_words bigint, known_words bigint, log_counts double"


def unigram_scores(
    df: DataFrame,
    is_training: Column,
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the text with its log10 probability under a unigram model fitted on rows where `is_training` is true.

    Tokens are the ASCII-lowercased words plus one end-of-sequence (EOS) token. A token seen c times in training
    has probability (c + 0.5) / (N + 0.5 * (V + 1)), for N training tokens of which V are distinct.

    Adds or replaces `n_tokens`, `n_known` (tokens with c > 0), `train_tokens` (N) and `base_score`. A null
    text is treated as empty and a null `is_training` as false. Duplicate rows are each counted.
    """
    # The first field is a placeholder because Parquet cannot store an empty struct.
    texts = df.select(
        F.struct(
            F.lit(0).alias(_RESULT_COLUMNS[0]),
            *columns_except(df, text_column, *_RESULT_COLUMNS),
        ).alias("row"),
        F.coalesce(is_training, F.lit(False)).alias("training"),
        column(text_column).alias("text"),
    )
    encoded, text_metrics = materialize_with_metrics(
        texts.mapInArrow(
            partial(_dictionary_encode_blocks, block_bytes),
            _schema_with_row(texts, _ENCODED_SCHEMA),
        ),
        ends=F.count_if("training"),
    )
    entries = _dictionary_entries(encoded)
    vocabulary, vocab_metrics = materialize_with_metrics(
        entries.filter("uses > 0").groupBy("word").agg(F.sum("uses").alias("times")),
        words=F.sum("times"),
    )
    # Use a sort-merge join: even a vocabulary small enough on disk to broadcast is many times larger as a hash table.
    counts = lookup(
        entries,
        vocabulary.hint("merge"),
        ["word"],
        "inner",
        skew=SkewStrategy(entries, "in_block"),
    )
    eos_count = text_metrics["ends"]
    train_tokens = (vocab_metrics["words"] or 0) + eos_count
    vocab_size = vocab_metrics["rows"] + (eos_count > 0)

    # Both sides of the cogroup derive from `encoded`, so re-alias the columns to avoid ambiguous references.
    count_sums = (
        encoded.selectExpr("block AS block", "row AS row", "codes AS codes")
        .groupBy("block")
        .cogroup(counts.select("in_block", "code", "times").groupBy("in_block"))
        .applyInArrow(_sum_counts, _schema_with_row(encoded, _COUNT_SUMS_SCHEMA))
    )
    n_tokens = F.col("n_words") + 1
    log_counts = F.col("log_counts") + F.log10(F.lit(eos_count + SMOOTHING))
    return count_sums.select(
        *(
            F.col("row")[name].alias(name)
            for name in texts.schema["row"].dataType.names[1:]
        ),
        n_tokens.alias("n_tokens"),
        (F.col("known_words") + int(eos_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts
            - n_tokens * F.log10(F.lit(train_tokens + SMOOTHING * (vocab_size + 1)))
        ).alias("base_score"),
    )


def _schema_with_row(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([df.schema["row"], *StructType.fromDDL(fields_ddl)])


def _dictionary_encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode texts per block, storing each dictionary entry with the first text that uses it."""
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for chunk in text_slices(batch["text"], block_bytes):
            words = split_words(batch["text"][chunk])
            codes, dictionary = words.coded()
            is_training = batch["training"][chunk]
            train_mask = np.repeat(
                is_training.to_numpy(zero_copy_only=False), np.diff(words.text_offsets)
            )
            entry_offsets = np.append(0, np.maximum.accumulate(codes) + 1)[
                words.text_offsets
            ]
            yield pa.record_batch(
                {
                    "row": batch["row"][chunk],
                    "training": is_training,
                    "block": np.full(len(is_training), next(block_ids)),
                    "codes": _delta_encode(codes, words.text_offsets),
                    "first_code": entry_offsets[:-1].astype(np.int32),
                    "words": to_lists(dictionary.cast(pa.binary()), entry_offsets),
                    "uses": to_lists(
                        np.bincount(codes[train_mask], minlength=len(dictionary)),
                        entry_offsets,
                    ),
                }
            )


def _delta_encode(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each text's codes as varints. Word order is irrelevant, so codes are sorted to keep deltas small."""
    lengths = np.diff(offsets)
    sorted_codes = np.sort(
        np.repeat(np.arange(len(lengths)) << 32, lengths) | codes
    ).astype(np.int32)
    deltas = np.diff(sorted_codes, prepend=np.int32(0))
    starts = offsets[:-1][lengths > 0]
    deltas[starts] = sorted_codes[starts]
    return encode_varints(deltas, offsets)


def _dictionary_entries(encoded: DataFrame) -> DataFrame:
    """Return one row per block (`in_block`) and `word`, with its block-local `code` and training count (`uses`)."""
    entries = encoded.select(
        "block", "first_code", F.posexplode(F.arrays_zip("words", "uses"))
    )
    return entries.selectExpr(
        "block AS in_block", "first_code + pos AS code", "col.words AS word", "col.uses"
    )


def _sum_counts(texts: pa.Table, counts: pa.Table) -> pa.Table:
    deltas, offsets = decode_varints(texts["codes"].combine_chunks())
    n_words = np.diff(offsets)
    prefix_sums = lengths_to_offsets(deltas)
    codes = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], n_words)
    frequencies = np.zeros(codes.max(initial=0) + 1)
    frequencies[counts["code"].to_numpy()] = counts["times"].to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    return pa.table(
        {
            "row": texts["row"],
            "n_words": n_words,
            "known_words": np.bincount(
                text_indices[(frequencies > 0)[codes]], minlength=len(texts)
            ),
            "log_counts": np.bincount(
                text_indices, np.log10(frequencies + SMOOTHING)[codes], len(texts)
            ).astype(float),
        }
    )
