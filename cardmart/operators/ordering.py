"""Order-dependent operators for tables and groups that are too large for a single task.

A window function processes each window partition in one task. These operators instead range-partition
the rows into evenly sized slices, process each slice independently, and propagate one summary row per
slice across slice boundaries. Slices are materialized first because their bounds come from a sample
and would change on recomputation.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.logic import all_of
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy, get_shuffle_partitions
from cardmart.storage.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort by `order_by`, adding the partition ID `_slice` and a zero-based `_position` in it."""
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn(
            "_position", F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Restore one partition per slice. Hash partitioning on so few IDs would cause collisions."""
    return sliced_df.repartitionById(get_shuffle_partitions(sliced_df), "_slice")


def _count_rows_per_slice(sliced_df: DataFrame) -> list[int]:
    """Return the row count of each slice. There are at most as many slices as shuffle partitions."""
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    return [
        slice_sizes.get(slice_id, 0)
        for slice_id in range(max(slice_sizes, default=0) + 1)
    ]


def _lookup_by_slice(values: Sequence[int | None]) -> Column:
    """Index `values` by each row's slice ID. The list is encoded as a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col("_slice")]


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, offset: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `offset + 1`. `order_by` must not have ties."""
    sliced_df = _range_partition(df, order_by)
    slice_starts = list(
        accumulate(_count_rows_per_slice(sliced_df), initial=offset + 1)
    )
    return sliced_df.withColumn(
        output_col, _lookup_by_slice(slice_starts) + F.col("_position")
    ).drop("_slice", "_position")


def with_previous_row(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the previous row in the same group as the struct `output_col`, or null for a group's first row.

    `order_by` must not have ties within a group. The last row of each slice is copied into the
    next non-empty slice, so a group can span any number of slices.
    """
    sliced_df = _range_partition(df, [*group_cols, *order_by])
    slice_sizes = _count_rows_per_slice(sliced_df)
    non_empty_slices = [slice_id for slice_id, size in enumerate(slice_sizes) if size]
    next_slice_ids = dict(zip(non_empty_slices, non_empty_slices[1:]))
    boundary_df = (
        sliced_df.filter(F.col("_position") == _lookup_by_slice(slice_sizes) - 1)
        .withColumn(
            "_slice",
            _lookup_by_slice(
                [next_slice_ids.get(slice_id) for slice_id in range(len(slice_sizes))]
            ).cast("int"),
        )
        .withColumn("_position", F.lit(-1))
    )
    is_same_group = all_of(
        F.col(output_col)[column].eqNullSafe(F.col(column)) for column in group_cols
    )
    slice_window = Window.partitionBy("_slice").orderBy("_position")
    return (
        _repartition_by_slice(sliced_df.unionByName(boundary_df))
        .withColumn(output_col, F.lag(F.struct(*df.columns)).over(slice_window))
        .filter("_position >= 0")
        .select(*df.columns, F.when(is_same_group, F.col(output_col)).alias(output_col))
    )


def compute_rank_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return one row per distinct `value_col` in each group, with exact row counts for ranking.

    Within a group, `lesser` counts rows with a smaller value, `equal` rows with this value, and `group_rows` all rows.
    Ties are aggregated first, so even a heavily skewed value takes only one row.
    """
    sliced_df = _range_partition(
        df.groupBy(group_col, value_col).agg(F.count("*").alias("equal")),
        [group_col, value_col],
    )
    group_window = Window.partitionBy(group_col)
    offsets_df = (
        sliced_df.groupBy(group_col, "_slice")
        .agg(F.sum("equal").alias("_rows"))
        .select(
            group_col,
            "_slice",
            (
                F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_rows")
            ).alias("_carried"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    running_count = F.sum("equal").over(
        Window.partitionBy("_slice", group_col).orderBy("_position")
    )
    counts_df = _repartition_by_slice(sliced_df).withColumn("_so_far", running_count)
    return lookup(
        counts_df,
        offsets_df,
        ["_slice", group_col],
        match_nulls=True,
        skew=SkewStrategy(sliced_df, value_col),
    ).select(
        group_col,
        value_col,
        F.expr("_carried + _so_far - equal").alias("lesser"),
        "equal",
        "group_rows",
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows, with their one-based rank as the first column.

    Each task keeps only its local top `n` rows, and the window runs over just the final `n`.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias(rank_col), "*")
