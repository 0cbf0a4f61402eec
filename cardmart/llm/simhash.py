"""Near-duplicate text detection using SimHash (Charikar, 2002) and BK-tree search by Hamming distance.

Fingerprints are deduplicated first, so exact copies add no search cost. The distinct fingerprints are
partitioned into shards of bounded size such that every near-duplicate pair shares a shard. Each shard's
tree is built once and joined to the blocks of fingerprints that probe it. The search is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.arrays import fixed_size_slices, expand_ranges
from cardmart.llm.bk_tree import BkTree
from cardmart.llm.components import with_component_min, union_sets
from cardmart.llm.frames import column, collection_literal
from cardmart.llm.texts import map_texts, split_words
from cardmart.operators.joins import lookup, union_all
from cardmart.operators.skew import SkewStrategy
from cardmart.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
SHARD_SIZE = 16_384
_PROBE_BLOCKS = 4
_PROBES_AT_ONCE, _SHINGLES_AT_ONCE = 256, 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text as a signed 64-bit integer.

    A bit is 1 if it is set in more than half of the shingles' XXH64 hashes, including duplicates. A shingle
    is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a
    single shingle. A text that is null or has no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "bigint")


def find_near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Fingerprints are connected if they differ in at most `max_distance` bits; texts without words share a
    component. `component_id` is null only if every id in the component is null. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        documents.select(
            column(id_column).alias("doc_id"),
            fingerprint(column(text_column), shingle_words).alias("node"),
        )
    )
    distinct = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    groups = with_component_min(
        distinct,
        find_near_duplicate_edges(distinct, max_distance, shard_size),
        "first_id",
    )
    return lookup(
        fingerprints, groups, ["node"], skew=SkewStrategy(fingerprints, "doc_id")
    ).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group, the one with the smallest id, even if ids are null or duplicated."""
    doc_id = column(id_column)
    text = column(text_column)
    row_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("content"),
    )
    keyed = documents.select(
        row_key.alias("doc_id"), text.alias("text"), F.struct("*").alias("row")
    )
    groups = find_near_duplicate_groups(
        keyed, shingle_words=shingle_words, max_distance=max_distance
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    # Match the materialized key's exact type so the join needs no cast and reuses the window's shuffle of the texts.
    join_key = F.col("doc_id").cast(groups.schema["doc_id"].dataType)
    return (
        keyed.select(join_key.alias("doc_id"), "row")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .join(groups.filter("doc_id = component_id"), "doc_id", "left_semi")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`node`, `other`) that yield the same connected components as all near-duplicate pairs.

    The input's `node` column holds distinct fingerprints. The trees are materialized so that Spark knows
    their size. Spark broadcasts them if they fit within the session's broadcast threshold, and otherwise
    shuffles each tree only to the probes of its own shard.
    """
    if not 0 <= max_distance < shard_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and shard_size at least 2 to its power"
        )
    members = _shard_members(fingerprints, max_distance, shard_size)
    trees = materialize(
        members.groupBy("shard").applyInArrow(
            _build_tree, "shard bigint, nodes binary, edges binary"
        )
    )
    block = F.pmod(F.hash("node"), F.lit(_PROBE_BLOCKS))
    probes = members.groupBy("shard", block.alias("block")).agg(
        F.collect_list("node").alias("probes")
    )
    return probes.join(trees, "shard", "left").mapInArrow(
        partial(_probe_trees, max_distance), "node bigint, other bigint"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    n_words = np.diff(words.text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices, first_word_indices = expand_ranges(
        words.text_offsets[:-1], n_shingles
    )
    starts = words.word_offsets[first_word_indices]
    ends = (
        words.word_offsets[
            first_word_indices + np.minimum(n_words, shingle_words)[text_indices]
        ]
        - 1
    )

    data = words.data.tobytes()
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for chunk in fixed_size_slices(len(starts), _SHINGLES_AT_ONCE):
        shingles = [
            data[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        # Sum eight one-byte counters per uint64. Runs are capped at 255 shingles so no counter overflows.
        run_starts = np.union1d(
            np.flatnonzero(np.diff(text_indices[chunk])) + 1,
            np.arange(0, len(bits), 255),
        )
        run_bit_counts = np.add.reduceat(bits.view(np.uint64), run_starts).view(
            np.uint8
        )
        np.add.at(
            bit_counts, text_indices[chunk][run_starts], run_bit_counts.astype(np.int64)
        )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None]).view(">i8").astype(np.int64)
    )


def _shard_members(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Pair each `node` with every `shard` it belongs to, using LSH banding.

    Near-duplicate fingerprints match on at least one of `max_distance + 1` bit bands, so they share that
    band's bucket. Buckets larger than `shard_size` are split by banding the remaining bits, which preserves
    this guarantee. Singleton buckets have no edges and are dropped. Small buckets share a shard.
    """
    pending, masks = fingerprints.select(
        "node", F.lit(0).cast("bigint").alias("mask")
    ), {0}
    is_oversized = F.col("count") > shard_size
    completed, n_members = [], 0
    while masks:
        next_masks = {str(mask): _band_masks(mask, max_distance + 1) for mask in masks}
        band_masks = collection_literal(next_masks, "map<string, array<bigint>>")[
            F.col("mask").cast("string")
        ]
        banded = pending.select("node", F.explode(band_masks).alias("mask")).withColumn(
            "bits", F.expr("node & mask")
        )
        bucket_sizes = banded.groupBy("mask", "bits").count().filter("count > 1")
        candidates, metrics = materialize_with_metrics(
            lookup(
                banded,
                bucket_sizes,
                ["mask", "bits"],
                "inner",
                skew=SkewStrategy(banded, "node"),
            ),
            crowded=F.count_if(is_oversized),
        )
        completed.append(candidates.filter(~is_oversized))
        n_members += metrics["rows"] - metrics["crowded"]
        pending, masks = candidates.filter(is_oversized), (
            set().union(*next_masks.values()) if metrics["crowded"] else set()
        )
    shard = F.pmod(F.xxhash64("mask", "bits"), F.lit(n_members // shard_size + 1))
    return union_all(completed).select("node", shard.alias("shard"))


def _band_masks(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits evenly into `n_bands` bands and OR each with `mask`. Masks are signed, like fingerprints."""
    unset_bits = [
        bit
        for bit in [*(1 << shift for shift in range(63)), -(1 << 63)]
        if not mask & bit
    ]
    return [mask | sum(unset_bits[band::n_bands]) for band in range(n_bands)]


def _build_tree(members: pa.Table) -> pa.Table:
    tree = BkTree.build(np.sort(members["node"].to_numpy()))
    return pa.table(
        {
            "shard": members["shard"][:1],
            "nodes": [tree.values.tobytes()],
            "edges": [tree.edges.tobytes()],
        }
    )


def _probe_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, nodes, edges in zip(batch["probes"], batch["nodes"], batch["edges"]):
            tree = BkTree(
                np.frombuffer(nodes.as_py(), np.int64),
                np.frombuffer(edges.as_py(), np.int64),
            )
            probe_indices = np.flatnonzero(
                np.isin(tree.values, block.values.to_numpy())
            )
            roots = np.arange(len(tree.values))
            for chunk in fixed_size_slices(len(probe_indices), _PROBES_AT_ONCE):
                matched_probes, matched_nodes = tree.search(
                    tree.values[probe_indices[chunk]], radius
                )
                union_sets(roots, probe_indices[chunk][matched_probes], matched_nodes)
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"node": tree.values[non_roots], "other": tree.values[roots[non_roots]]}
            )
