"""Group near duplicates into connected components without materializing the full edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.graph import connected_components
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy
from cardmart.storage.scratch import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply edges to a union-find array in place. Before and after, `roots` maps each item to its set's minimum.

    A task merges the edges it finds into `roots` and emits one edge per item instead of every pair.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_min(
    nodes_df: DataFrame, edges_df: DataFrame, value_column: str
) -> DataFrame:
    """Add `least`, the minimum of `value_column` over each `node`'s connected component, including itself.

    `edges_df` has the columns `node` and `other`. `nodes_df` has one row per node and should be cheap to scan.
    Only nodes with edges take part in the connected components search.
    """
    components_df = materialize(
        lookup(
            connected_components(edges_df),
            nodes_df.select("node", value_column),
            ["node"],
        )
    )
    min_df = components_df.groupBy("component").agg(F.min(value_column).alias("least"))
    node_min_df = lookup(
        components_df, min_df, ["component"], skew=SkewStrategy(components_df, "node")
    ).select("node", "least")
    return lookup(nodes_df, node_min_df, ["node"]).withColumn(
        "least", F.coalesce("least", value_column)
    )
