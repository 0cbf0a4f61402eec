"""Pack tokenised documents into fixed-capacity training sequences with as little padding as possible.

The corpus is packed globally rather than per partition: Spark counts the chunks of each length,
`packing_plan` turns those counts into quotas, and Spark assigns the chunks to the quotas.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import (
    expand_ranges,
    from_bytes,
    from_lists,
    lengths_to_offsets,
)
from cardmart.llm.bpe import ENCODING_SLICE_BYTES, Vocabulary
from cardmart.llm.frames import column, columns_except, literal_table
from cardmart.llm.packing_plan import plan_packing
from cardmart.llm.quotas import assign_quotas, group_sizes
from cardmart.llm.texts import text_slices
from cardmart.storage.scratch import materialize

LENGTH_GROUPS = 256
SMALL_CHUNK_FRACTION = 1 / 4


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_token: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append `end_token`, and split it into chunks only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32). Every chunk of a document except the first is full. Null or empty text yields only
    the end token. Null ids are preserved, and duplicate rows are chunked independently.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = documents.select(
        column(id_column).alias("doc_id"), column(text_column).alias("text")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], ENCODING_SLICE_BYTES):
                ids, offsets = from_lists(vocabulary.encode(batch["text"][part]))
                token_counts = np.diff(offsets) + 1
                chunk_counts = -(-token_counts // capacity)
                doc_idx, chunk_idx = expand_ranges(
                    np.zeros_like(chunk_counts), chunk_counts
                )
                end = token_counts[doc_idx] - capacity * (
                    chunk_counts[doc_idx] - 1 - chunk_idx
                )
                length = np.minimum(end, capacity)
                terminated_ids = np.insert(ids, offsets[1:], end_token).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][part].take(doc_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": from_bytes(
                            terminated_ids, lengths_to_offsets(length)
                        ).cast(pa.binary()),
                    }
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches,
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    groups: int = LENGTH_GROUPS,
    small_fraction: float = SMALL_CHUNK_FRACTION,
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` in that sequence, leaving no gaps.

    Chunks longer than `small_fraction` of the capacity have their lengths rounded up within `groups` equal-count
    groups. This adds at most one group's worth of sequences, so more groups pack more tightly.

    Chunks of equal `length` are assigned by a hash of `key_columns`, which also shuffles the corpus.
    Duplicate rows are placed separately, empty input gives empty output, and existing `sequence_id` or
    `offset` columns are replaced. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    if groups < 1:
        raise ValueError("groups must be positive")
    length = F.col("length")
    materialized = materialize(
        chunks.select(
            F.struct(*columns_except(chunks, "sequence_id", "offset")).alias("row"),
            F.when(length.between(1, capacity), length).cast("int").alias("group"),
            F.xxhash64(*map(column, key_columns)).alias("draw"),
        )
    )
    counts = group_sizes(materialized)
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    quotas = literal_table(
        chunks.sparkSession,
        (
            quota._asdict()
            for quota in plan_packing(
                counts, capacity, groups, int(capacity * small_fraction)
            )
        ),
        "group: int, first: bigint, size: bigint, first_sequence: bigint, per_sequence: int, offset: bigint",
    )
    return assign_quotas(materialized, counts, quotas).select(
        "row.*",
        F.expr("first_sequence + place DIV per_sequence").alias("sequence_id"),
        (
            F.col("offset") + F.col("place") % F.col("per_sequence") * F.col("group")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, and its chunks' `doc_ids` and `lengths` for attention masks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
