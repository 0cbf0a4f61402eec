"""Connected components by randomised contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy
from cardmart.storage.scratch import RollingCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` that shares an edge (`node`, `other`) with a different node.

    The label is an arbitrary member of the component. Each iteration relabels every node as
    the node with the lowest hash within two hops and drops the resulting self-loops. A star of
    any size contracts in one iteration and a chain shrinks to about a third, so there are O(log n)
    iterations, each cheaper than the last. Neighbours are only aggregated to a minimum, never collected.
    """
    checkpoint = RollingCheckpoint()
    directed_edges, metrics = checkpoint.advance_counted(_symmetrise_edges(edges))
    leader_mappings = []
    while metrics["rows"]:
        leader_mapping = materialize(
            _find_local_leaders(directed_edges, seed=len(leader_mappings))
        )
        leader_mappings.append(leader_mapping)
        directed_edges, metrics = checkpoint.advance_counted(
            _symmetrise_edges(
                _relabel_edges(directed_edges.filter("node < other"), leader_mapping)
            )
        )
    if not leader_mappings:
        return directed_edges.select("node", F.col("other").alias("component"))

    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leader_mapping in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        components = lookup(
            leader_mapping,
            leader_components,
            ["leader"],
            skew=SkewStrategy(leader_mapping, "node"),
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, and return each remaining edge in both directions."""
    return (
        edges.filter("node <> other")
        .select(
            F.least("node", "other").alias("low"),
            F.greatest("node", "other").alias("high"),
        )
        .distinct()
        .selectExpr("stack(2, low, high, high, low) AS (node, other)")
    )


def _find_local_leaders(directed_edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("leader")
        )

    one_hop = directed_edges.groupBy("other").agg(
        F.min(F.least(hash_priority("node"), hash_priority("other"))).alias("ticket")
    )
    two_hops = lookup(
        directed_edges, one_hop, ["other"], skew=SkewStrategy(directed_edges, "node")
    )
    return two_hops.groupBy("node").agg(F.min("ticket")["leader"].alias("leader"))


def _relabel_edges(edges: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    relabelled = edges.withColumn("edge", F.xxhash64("node", "other"))
    skew = SkewStrategy(edges, "edge")
    for endpoint in ("node", "other"):
        relabelled = lookup(
            relabelled,
            leader_mapping.withColumnRenamed("node", endpoint),
            [endpoint],
            skew=skew,
        )
        relabelled = relabelled.drop(endpoint).withColumnRenamed("leader", endpoint)
    return relabelled
