"""Deterministic surrogate keys that depend only on the input rows, so retries and rebuilds produce the same keys."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.operators.ordering import with_global_row_number
from cardmart.operators.placement import (
    TASK_COLUMN,
    PartitionAssignment,
    choose_task_count,
)
from cardmart.operators.small_tables import create_local_df
from cardmart.schemas import BIGINT, DATE, build_schema
from cardmart.storage.scratch import materialize

# Enough buckets that even a trillion-row load has at most a few million rows per bucket.
NUM_KEY_BUCKETS = 2**22
_BUCKETS_PER_PERIOD = 2**14


def hash_bucket(id_cols: Sequence[str]) -> Column:
    return F.expr(f"pmod(xxhash64({', '.join(id_cols)}), {NUM_KEY_BUCKETS})")


def bucketed_row_id(id_cols: Sequence[str], *partition_cols: str) -> Column:
    """Return a positive row ID, unique within each `partition_cols` group. Requires the bucket column `_stripe`."""
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(['_stripe', *partition_cols])} ORDER BY {', '.join(id_cols)})"
    return F.expr(f"1 + (bigint({row_number_sql}) - 1) * {NUM_KEY_BUCKETS} + _stripe")


def with_bucketed_keys(
    df: DataFrame, key_col: str, id_cols: Sequence[str], above: int
) -> DataFrame:
    """Add unique surrogate keys greater than `above` in a single pass. `id_cols` must uniquely identify each row.

    Rows are hashed into buckets and numbered within each bucket, and the buckets' sequences are interleaved.
    Buckets are numbered independently of each other, at the cost of gaps between the keys.
    """
    bucketed_df = df.withColumn("_stripe", hash_bucket(id_cols))
    return bucketed_df.withColumn(key_col, bucketed_row_id(id_cols) + above).drop(
        "_stripe"
    )


def _period_bucket(id_cols: Sequence[str], period: Column) -> Column:
    return F.pmod(
        period * _BUCKETS_PER_PERIOD + hash_bucket(id_cols) % _BUCKETS_PER_PERIOD,
        F.lit(NUM_KEY_BUCKETS),
    )


def assign_partitions_by_period(
    df: DataFrame, id_cols: Sequence[str], period: Column
) -> PartitionAssignment:
    """Assign rows to balanced partitions that each cover a few adjacent periods, without splitting key buckets.

    `period` is an integer index, such as a month number. Each period has its own bucket range, so a
    high-volume period is still spread over many partitions.
    """
    num_ranges = NUM_KEY_BUCKETS // _BUCKETS_PER_PERIOD
    # Safe to collect: there are only `num_ranges` counts, regardless of input size.
    counts_by_range = dict(
        df.groupBy(F.pmod(period, F.lit(num_ranges))).count().collect()
    )
    total_rows = sum(counts_by_range.values())
    num_tasks = choose_task_count(df, total_rows)
    tasks_per_range = [
        counts_by_range.get(range_id, 0) * num_tasks / max(total_rows, 1)
        for range_id in range(num_ranges)
    ]

    def lookup_by_range(values: Iterable[float]) -> str:
        return f"array({', '.join(f'{value}D' for value in values)})[int(_stripe DIV {_BUCKETS_PER_PERIOD})]"

    range_fraction_sql = f"(_stripe % {_BUCKETS_PER_PERIOD}) / {_BUCKETS_PER_PERIOD}"
    task_sql = f"coalesce(int({lookup_by_range(accumulate(tasks_per_range, initial=0))} + {lookup_by_range(tasks_per_range)} * {range_fraction_sql}), 0)"
    bucketed_df = df.withColumn("_stripe", _period_bucket(id_cols, period))
    return PartitionAssignment(
        bucketed_df.withColumn(TASK_COLUMN, F.expr(task_sql)).drop("_stripe"), num_tasks
    )


def with_keys_by_period(
    partitioned_df: DataFrame,
    key_col: str,
    id_cols: Sequence[str],
    period: Column,
    above: int,
) -> DataFrame:
    """Add surrogate keys like `with_bucketed_keys`, but without a shuffle.

    The input must already be partitioned according to `assign_partitions_by_period`. Buckets are
    recomputed here because hash values would not compress in that shuffle.
    """
    bucketed_df = partitioned_df.withColumn("_stripe", _period_bucket(id_cols, period))
    return bucketed_df.withColumn(
        key_col, bucketed_row_id(id_cols, TASK_COLUMN) + above
    ).drop("_stripe", TASK_COLUMN)


def with_replayed_keys(
    df: DataFrame, key_col: str, id_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Add the keys that `with_bucketed_keys` would assign if the rows were loaded daily in `date_col` order."""
    bucketed_df = df.withColumn("_stripe", hash_bucket(id_cols))
    numbered_df = materialize(
        bucketed_df.withColumn(key_col, bucketed_row_id(id_cols, date_col)).drop(
            "_stripe"
        )
    )
    # There is one row per day, so the result is small enough to collect and broadcast.
    max_key_by_day = dict(
        sorted(numbered_df.groupBy(date_col).agg(F.max(key_col)).collect())
    )
    offset_rows = (
        {date_col: day, "_above": offset}
        for day, offset in zip(
            max_key_by_day, accumulate(max_key_by_day.values(), initial=0)
        )
    )
    offsets_df = create_local_df(
        df.sparkSession, offset_rows, build_schema(**{date_col: DATE}, _above=BIGINT)
    )
    return (
        numbered_df.join(F.broadcast(offsets_df), date_col)
        .withColumn(key_col, F.col(key_col) + F.col("_above"))
        .drop("_above")
    )


def with_dense_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str], above: int = 0
) -> DataFrame:
    """Add consecutive keys `above + 1`, `above + 2`, ... in `order_by` order. Requires a global sort."""
    return with_global_row_number(df, order_by, key_col, above)
