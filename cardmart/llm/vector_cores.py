"""Cores: dense vector clusters in which every pair is guaranteed to meet the similarity threshold.

Two vectors that are both within half the threshold angle of a centroid are within that angle of each other.
The edges in a core therefore follow from its size without pairwise comparison, making the cost of a cluster
of near duplicates linear rather than quadratic. The choice of centroids affects performance, not correctness.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import as_matrix
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy

NO_CORE = -1
MAX_CENTROIDS = 256
_CELL_BYTES = 3
# Prevents rounding error in the two cosines from matching a pair just outside the threshold.
_MARGIN = 1e-9


def find_dense_centroids(
    encoded: DataFrame, size_threshold: int, max_centroids: int = MAX_CENTROIDS
) -> list[np.ndarray]:
    """Return unit-length centroids of the largest buckets with more than `size_threshold` vectors, largest first.

    Each `vector` is bucketed into a `cell` by its dimension count and the leading bits of its `signs` code.
    """
    bucketed = encoded.select(
        F.xxhash64("dimensions", F.substring("signs", 1, _CELL_BYTES)).alias("cell"),
        F.col("vector").cast("array<double>").alias("vector"),
    )
    dense_buckets = (
        bucketed.groupBy("cell")
        .count()
        .filter(F.col("count") > size_threshold)
        .orderBy(F.desc("count"), "cell")
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    sums = (
        bucketed.join(F.broadcast(dense_buckets.limit(max_centroids)), "cell")
        .withColumn("norm", norm)
        .select("cell", "count", "norm", F.posexplode("vector").alias("axis", "part"))
        .groupBy("cell", "count", "axis")
        .agg(F.sum(F.try_divide("part", "norm")).alias("sum"))
        .groupBy("cell", "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "sum")))["sum"].alias(
                "direction"
            )
        )
        .collect()
    )
    directions = (
        np.array(row.direction, float)
        for row in sorted(sums, key=lambda row: (-row["count"], row.cell))
    )
    return [
        direction / length
        for direction in directions
        if (length := np.linalg.norm(direction)) > _MARGIN
    ]


def assign_cores(
    encoded: DataFrame, centroids: list[np.ndarray], threshold: float
) -> DataFrame:
    """Add `core`, the index of the first centroid within half the angle of `threshold`, or `NO_CORE` if none."""
    min_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN

    @F.arrow_udf("int")
    def find_core(vectors: pa.Array) -> pa.Array:
        cores = np.full(len(vectors), NO_CORE, np.int32)
        vector_dims = pc.list_value_length(vectors).to_numpy()
        centroid_dims = np.array([len(centroid) for centroid in centroids], int)
        for dim in np.intersect1d(vector_dims, centroid_dims):
            row_indices, core_ids = np.flatnonzero(vector_dims == dim), np.flatnonzero(
                centroid_dims == dim
            )
            matrix, norms = as_matrix(vectors.take(row_indices))
            is_near = (
                matrix @ np.stack([centroids[i] for i in core_ids], axis=1)
                >= min_cosine * norms[:, None]
            )
            cores[row_indices] = np.where(
                is_near.any(axis=1), core_ids[is_near.argmax(axis=1)], NO_CORE
            )
        return pa.array(cores)

    return encoded.withColumn("core", find_core("vector"))


def find_core_edges(assigned: DataFrame) -> DataFrame:
    """Return an edge from each core `node` to `other`, the minimum node with the same label and core.

    `partners` counts the remaining nodes with that label and core, including their duplicates.
    """
    members = assigned.filter(F.col("core") != NO_CORE).select(
        "label", "core", "node", "copies"
    )
    totals = members.groupBy("label", "core").agg(
        F.min("node").alias("other"), F.sum("copies").alias("all_copies")
    )
    return lookup(
        members, totals, ["label", "core"], skew=SkewStrategy(members, "node")
    ).select("node", "other", (F.col("all_copies") - F.col("copies")).alias("partners"))
