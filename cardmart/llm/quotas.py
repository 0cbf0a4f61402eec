"""Quota-based row assignment for a small number of arbitrarily large groups.

Sharding and packing both use only group sizes to decide how many rows of each group go to each
destination. This module computes the sizes and applies the resulting quotas with a single shuffle.
"""

from collections.abc import Mapping
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.frames import literal_table


def group_sizes(df: DataFrame) -> dict[int, int]:
    """Collect the row count per `group`. The caller's parameters must bound the number of groups."""
    return dict(df.groupBy("group").count().collect())


def assign_quotas(
    df: DataFrame, sizes: Mapping[int, int], quotas: DataFrame
) -> DataFrame:
    """Join each row to its quota and add `place`, its zero-based index within that quota.

    Rows in a `group` are ordered by `draw`, a 64-bit hash. A quota covers `size` rows of its `group`,
    starting at position `first`. Each group must have only a few quotas.

    A group of n rows is numbered in sqrt(n) stripes (range buckets of `draw`). Even with ten billion rows in
    one group, both the rows per stripe and the number of stripes stay on the order of 100,000.
    """
    stripe_counts = literal_table(
        df.sparkSession,
        ({"group": group, "stripes": isqrt(size)} for group, size in sizes.items()),
        "group: int, stripes: bigint",
    )
    striped = df.join(F.broadcast(stripe_counts), "group", "left").withColumn(
        "stripe",
        F.shiftright((F.shiftright("draw", 32) + 2**31) * F.col("stripes"), 32),
    )
    running_total = F.sum("count").over(Window.partitionBy("group").orderBy("stripe"))
    stripe_offsets = (
        striped.groupBy("group", "stripe")
        .count()
        .withColumn("ahead", running_total - F.col("count"))
    )
    numbered = (
        striped.withColumn(
            "in_stripe",
            F.row_number().over(Window.partitionBy("group", "stripe").orderBy("draw")),
        )
        .join(stripe_offsets, ["group", "stripe"], "left")
        .select(
            *df.columns, (F.col("ahead") + F.col("in_stripe") - 1).alias("position")
        )
    )
    quota_offset = F.col("position") - F.col("first")
    in_quota = (
        (F.col("group") == F.col("quota_group"))
        & (quota_offset >= 0)
        & (quota_offset < F.col("size"))
    )
    return (
        numbered.join(
            F.broadcast(quotas.withColumnRenamed("group", "quota_group")),
            in_quota,
            "left",
        )
        .withColumn("place", quota_offset)
        .drop("quota_group", "position", "first", "size")
    )
