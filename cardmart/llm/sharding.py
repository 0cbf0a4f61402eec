"""Consistent hashing with virtual nodes and bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard owns many points on a ring of 64-bit hashes. A row maps to the first point at or after
the hash of its key. If that point's shard is full, the row overflows clockwise to the next with capacity.

Rows are assigned per arc, the ring segment that ends at a point. All rows in an arc follow the same
overflow order, so the row counts per arc determine how many go to each shard. Only those counts
are collected to the driver; the rows stay in Spark's built-in operators throughout.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.frames import (
    column,
    columns_except,
    collection_literal,
    literal_table,
)
from cardmart.llm.quotas import assign_quotas, group_sizes

VIRTUAL_NODES = 256


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    row_id: str | None = None,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's zero-based `shard` and its contiguous, zero-based `slot` within that shard.

    A shard holds at most `1 + slack` times the average load, rounded up. With no slack, shard sizes
    differ by at most one; with positive slack, fewer rows move when rows or shards are added.

    Null is treated as an ordinary key. Rows with the same key map to one point and overflow as usual.
    For skewed keys, pass a `row_id` column that distinguishes the rows to spread them across tasks.
    Duplicate rows get separate slots, empty input gives empty output, and existing `shard` or `slot`
    columns are replaced. The key columns are evaluated three times and must be deterministic.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    spark = df.sparkSession
    points, owners = zip(*build_hash_ring(spark, n_shards, virtual_nodes))
    hashed = df.select(
        F.struct(*columns_except(df, "shard", "slot")).alias("row"),
        _find_ring_index(F.xxhash64(column(key)), points).alias("group"),
        F.xxhash64(F.lit("queue"), column(key), column(row_id or key)).alias("draw"),
    )
    arc_sizes = group_sizes(hashed)
    quotas = literal_table(
        spark,
        _allocate_ring_quotas(
            arc_sizes,
            owners,
            shard_capacities(sum(arc_sizes.values()), n_shards, slack),
        ),
        "group: int, first: bigint, size: bigint, shard: int, first_slot: bigint",
    )
    assigned = assign_quotas(hashed, arc_sizes, quotas)
    return assigned.select(
        "row.*", "shard", (F.col("first_slot") + F.col("place")).alias("slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Within a shard, file name order matches slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return (point, shard) pairs in clockwise order. A shard's points do not depend on the other shards."""
    nodes = spark.range(n_shards, numPartitions=1).select(
        F.col("id").alias("shard"),
        F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("node"),
    )
    return sorted(
        map(
            tuple,
            nodes.select(F.xxhash64(F.lit("ring"), "shard", "node"), "shard").collect(),
        )
    )


def shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count per shard. Without slack, any remainder goes to the first shards, one row each."""
    base_size, remainder = divmod(n_rows, n_shards)
    if slack:
        return [
            max(math.ceil((1 + slack) * n_rows / n_shards), base_size + (remainder > 0))
        ] * n_shards
    return [base_size + (shard < remainder) for shard in range(n_shards)]


def _find_ring_index(key_hash: Column, points: Sequence[int]) -> Column:
    """Binary search for the index of the first point at or after `key_hash`, wrapping around to 0."""
    ring_points = collection_literal(points, "array<bigint>")
    strides = [1 << power for power in reversed(range(len(points).bit_length()))]
    insertion_index = F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda acc, stride: acc
        + F.when(F.get(ring_points, acc + stride - 1) < key_hash, stride).otherwise(0),
    )
    return insertion_index % len(points)


def _allocate_ring_quotas(
    sizes: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> Iterator[dict]:
    """Yield the quotas for each arc. Every quota exhausts an arc or fills a shard, which bounds their number."""
    loads = [0] * len(capacities)
    for arc in sorted(sizes):
        allocated, ring_index = 0, arc
        while allocated < sizes[arc]:
            shard = owners[ring_index % len(owners)]
            if size := min(sizes[arc] - allocated, capacities[shard] - loads[shard]):
                yield {
                    "group": arc,
                    "first": allocated,
                    "size": size,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                allocated += size
                loads[shard] += size
            ring_index += 1
