"""Find near-duplicate embeddings: binary codes prune most pairs, and the rest are verified by exact cosine similarity.

Identical vectors are deduplicated first, and the edges within a dense cluster are derived from its size
(see `vector_cores`). All other pairs within a label are compared in tiles of two bounded blocks, which spreads a
looser cluster over many tasks. Labels large enough to benefit are first bucketed by random-hyperplane LSH, with as
many hash tables as `miss_rate` requires; their cost then grows roughly linearly with size. Tasks emit counts and
spanning edges, never all pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import (
    as_matrix,
    fixed_size_slices,
    from_bytes,
    from_lists,
    to_bytes,
    to_lists,
)
from cardmart.llm.binary_codes import Codes, random_rotation
from cardmart.llm.components import with_component_min, union_sets
from cardmart.llm.frames import column
from cardmart.llm.vector_cores import (
    NO_CORE,
    find_dense_centroids,
    find_core_edges,
    assign_cores,
)
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy
from cardmart.storage.scratch import RollingCheckpoint, materialize

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_BUCKET_KEYS = [*_VECTOR_SPACE_KEYS, "table", "bucket"]
_MAX_BUCKET_BITS = 30
_BATCH_ROWS = 256


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. A match needs a cosine similarity of at least `threshold`, which is always verified exactly.

    The confidence bound and LSH each miss a true match with probability at most `miss_rate`.
    A task holds two blocks of about `block_rows` vectors.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-9
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.block_rows > 0
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and block_rows be positive"
            )

    def tables(self, bucket_bits: int) -> int:
        """Return the number of hash tables needed to miss a pair at the threshold with at most `miss_rate`."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bucket_bits
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if bucket_bits
            else 1
        )

    def bucket_bits(self, num_vectors: int) -> int:
        """Return the number of hyperplanes per table that minimizes the number of tiles per vector."""
        num_blocks = num_vectors / self.block_rows
        return min(
            range(_MAX_BUCKET_BITS + 1),
            key=lambda bits: self.tables(bits) * math.ceil(num_blocks / 2**bits),
        )


def find_near_duplicate_vectors(
    df: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return one row per vector: `vec_id`, `n_links`, `component_id` (the minimum id in its component) and `kept`.

    Vectors are compared only if they have the same non-null label and the same length. A vector that is null,
    empty or zero, or has a null or non-finite element, matches nothing. Duplicate rows match each other like
    any identical vectors. `component_id` is null only if every id in the component is null. Other
    columns are ignored, and empty input produces empty output.
    """
    vectors_df = df.select(
        column(id_column).alias("vec_id"),
        column(vector_column).alias("vector"),
        column(label_column).alias("label"),
    )
    is_comparable = F.coalesce(
        F.col("label").isNotNull() & _is_finite_nonzero(F.col("vector")), F.lit(False)
    )
    content_hash = F.array(
        *(F.xxhash64(F.lit(seed), "label", "vector") for seed in range(2))
    )
    comparable_df = vectors_df.filter(is_comparable)

    distinct_df = materialize(
        comparable_df.groupBy("label", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "content": content_hash,
                "dimensions": F.size("vector"),
            }
        )
    )
    clustered_df = _materialize_with_cores(distinct_df, config)
    edges_df = materialize(
        _find_tile_edges(clustered_df, config).unionByName(
            find_core_edges(clustered_df)
        )
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    components_df = with_component_min(
        distinct_df.select("node", "content", "first_id", "copies"),
        edges_df,
        "first_id",
    )
    node_stats_df = lookup(components_df, degrees_df, ["node"])

    hashes_df = materialize(
        vectors_df.select(
            "vec_id", F.when(is_comparable, content_hash).alias("content")
        )
    )
    component_id = F.coalesce("least", "vec_id")
    return lookup(
        hashes_df, node_stats_df, ["content"], skew=SkewStrategy(hashes_df, "vec_id")
    ).select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(partners, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _materialize_with_cores(distinct_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Materialize the vectors with their codes, buckets and cores.

    The density cutoff is a fraction of a block, because even a cluster that fills one block spans several cells.
    """
    checkpoint = RollingCheckpoint()
    encoded_df = checkpoint.advance(_with_codes(distinct_df, config))
    return checkpoint.advance(
        assign_cores(
            encoded_df,
            find_dense_centroids(encoded_df, config.block_rows // 8),
            config.threshold,
        )
    )


def _with_codes(distinct_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Add each vector's `signs`, its correction `factor`, and its bucket in each hash table."""

    @F.arrow_udf("signs binary, factor double, buckets array<int>")
    def encode_batch(vectors: pa.Array, label_sizes: pa.Array) -> pa.Array:
        sizes, inverse = np.unique(label_sizes.to_numpy(), return_inverse=True)
        bucket_bits = np.array([config.bucket_bits(size) for size in sizes])[inverse]
        group_keys = np.stack(
            [pc.list_value_length(vectors).to_numpy(), bucket_bits], axis=1
        )
        groups = [
            np.flatnonzero((group_keys == key).all(axis=1))
            for key in np.unique(group_keys, axis=0)
        ]
        encoded_groups = [
            _encode(vectors.take(indices), int(bucket_bits[indices[0]]), config)
            for indices in groups
        ]
        return pa.concat_arrays(encoded_groups).take(np.argsort(np.concatenate(groups)))

    large_labels_df = materialize(
        distinct_df.groupBy(*_VECTOR_SPACE_KEYS)
        .count()
        .filter(F.col("count") > config.block_rows)
    )
    sized_df = lookup(
        distinct_df,
        large_labels_df,
        _VECTOR_SPACE_KEYS,
        skew=SkewStrategy(distinct_df, "node"),
    ).fillna({"count": 1})
    return sized_df.withColumn("code", encode_batch("vector", "count")).select(
        *_VECTOR_SPACE_KEYS, "node", "copies", "vector", "code.*"
    )


def _encode(vectors: pa.Array, bucket_bits: int, config: SearchConfig) -> pa.Array:
    matrix, norms = as_matrix(vectors)
    num_vectors, dimensions = matrix.shape
    codes = Codes.of(matrix / norms[:, None] @ random_rotation(dimensions, config.seed))
    shape = (config.tables(bucket_bits), dimensions, bucket_bits)
    hyperplanes = np.random.default_rng([config.seed, *shape]).standard_normal(shape)
    buckets = np.stack(
        [
            (matrix @ planes > 0) @ (1 << np.arange(bucket_bits))
            for planes in hyperplanes
        ],
        axis=1,
    )
    signs = from_bytes(
        codes.signs.ravel(), np.arange(num_vectors + 1) * codes.signs.shape[1]
    ).cast(pa.binary())
    bucket_lists = to_lists(
        buckets.ravel().astype(np.int32), np.arange(num_vectors + 1) * len(hyperplanes)
    )
    return pa.StructArray.from_arrays(
        [signs, codes.factors, bucket_lists], ["signs", "factor", "buckets"]
    )


def _assign_tiles(clustered_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector once per `tile` in each of its buckets, with its own `block` and the `opposite` block.

    In an oversized bucket, the largest core gets the last blocks. These pair with the other blocks but not each other.
    """
    bucketed_df = clustered_df.select(
        "*", F.posexplode("buckets").alias("table", "bucket")
    )
    largest_core = F.max(F.when(F.col("core") != NO_CORE, F.struct("count", "core")))
    core_size = F.coalesce("greatest.count", F.lit(0))
    hot_buckets_df = materialize(
        bucketed_df.groupBy(*_BUCKET_KEYS, "core")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(F.sum("count").alias("crowd"), largest_core.alias("greatest"))
        .filter(F.col("crowd") > block_rows)
        .select(
            *_BUCKET_KEYS,
            F.col("greatest.core").alias("greatest_core"),
            F.ceil((F.col("crowd") - core_size) / block_rows).alias("loose_blocks"),
            F.ceil(core_size / block_rows).alias("core_blocks"),
        )
    )
    loose_blocks = F.col("loose_blocks")
    total_blocks = F.col("loose_blocks") + F.col("core_blocks")
    in_largest_core = F.col("core") == F.col("greatest_core")
    node_hash = F.xxhash64("node")
    return (
        lookup(
            bucketed_df,
            hot_buckets_df,
            _BUCKET_KEYS,
            skew=SkewStrategy(bucketed_df, "node"),
        )
        .fillna({"loose_blocks": 1, "core_blocks": 0})
        .filter(loose_blocks > 0)
        .withColumn(
            "block",
            F.when(
                in_largest_core, loose_blocks + F.pmod(node_hash, "core_blocks")
            ).otherwise(F.pmod(node_hash, loose_blocks)),
        )
        .withColumn("buckets", F.slice("buckets", 1, F.col("table")))
        .withColumn(
            "opposite",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest_core, loose_blocks).otherwise(total_blocks) - 1,
                )
            ),
        )
        .withColumn(
            "tile",
            F.least("block", "opposite") * total_blocks
            + F.greatest("block", "opposite"),
        )
        .drop("greatest_core", "loose_blocks", "core_blocks")
    )


def _find_tile_edges(clustered_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per tile and `node` with matches outside its core.

    `partners` counts its matches in the tile, including duplicates, and `other` is a node in the same component.
    """

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(config, tile)

    tiles = _assign_tiles(clustered_df, config.block_rows).groupBy(
        *_BUCKET_KEYS, "tile"
    )
    return tiles.applyInArrow(compare, "node bigint, other bigint, partners bigint")


def _compare_tile(config: SearchConfig, tile: pa.Table) -> pa.Table:
    matrix, norms = as_matrix(tile["vector"])
    num_vectors, dimensions = matrix.shape
    codes = Codes(
        to_bytes(tile["signs"].combine_chunks())[0].reshape(num_vectors, -1),
        tile["factor"].to_numpy(),
    )
    estimators = codes.estimators(dimensions)
    min_estimates = config.threshold - codes.error_bounds(
        dimensions, config.threshold, config.miss_rate
    )
    earlier_buckets = from_lists(tile["buckets"])[0].reshape(num_vectors, -1)

    nodes, copies, cores = (
        tile[name].to_numpy() for name in ("node", "copies", "core")
    )
    block = tile["block"].to_numpy()
    opposite = tile["opposite"].to_numpy()
    left_idx = np.flatnonzero(block <= opposite)
    right_idx = np.flatnonzero(block >= opposite)
    rotated = (
        matrix[right_idx]
        / norms[right_idx, None]
        @ random_rotation(dimensions, config.seed)
    ).astype(np.float32)
    roots = np.arange(num_vectors)
    degrees = np.zeros(num_vectors, np.int64)
    for chunk in fixed_size_slices(len(left_idx), _BATCH_ROWS):
        batch_idx = left_idx[chunk]
        is_candidate = (
            estimators[batch_idx] @ rotated.T >= min_estimates[batch_idx, None]
        )
        is_candidate &= (cores[batch_idx, None] != cores[right_idx]) | (
            cores[right_idx] == NO_CORE
        )
        if block[0] == opposite[0]:
            is_candidate &= nodes[batch_idx, None] < nodes[right_idx]
        candidate_rows = is_candidate.any(axis=1)
        candidate_columns = is_candidate.any(axis=0)
        left = batch_idx[candidate_rows]
        right = right_idx[candidate_columns]
        cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        is_match = is_candidate[candidate_rows][:, candidate_columns] & (
            cosines >= config.threshold
        )
        # Count a pair only in the first hash table where it shares a bucket.
        for buckets in earlier_buckets.T:
            is_match &= buckets[left, None] != buckets[right]
        degrees[left] += is_match @ copies[right]
        degrees[right] += copies[left] @ is_match
        row_idx, col_idx = np.nonzero(is_match)
        union_sets(roots, left[row_idx], right[col_idx])
    has_edge = degrees > 0
    return pa.table(
        {
            "node": nodes[has_edge],
            "other": nodes[roots[has_edge]],
            "partners": degrees[has_edge],
        }
    )
