"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.reuse import built_once


@built_once
def _row_number(groups: tuple[str, ...], order: tuple[str, ...]) -> Column:
    return F.row_number().over(
        Window.partitionBy(*groups).orderBy(*map(F.asc_nulls_last, order))
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by the `order` columns ascending with nulls last.

    Spark plans this filter as a window group limit before the shuffle, so each task shuffles at most
    one row per key regardless of the number of duplicates.
    """
    return (
        df.withColumn("_place", _row_number(tuple(keys), tuple(order)))
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_small_groups(df: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Like `keep_first_per_key`, for keys known to have few rows, such as one per extract.

    Such keys gain nothing from a group limit before the shuffle, so this avoids the extra sort.
    """
    is_first = F.lag(F.lit(False), 1, True).over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def mark_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], flag_column: str
) -> DataFrame:
    """Keep all rows, and set `flag_column` on the one per key that `keep_first_per_key` would keep.

    A window over the key alone would send all its rows to one task. Instead, rows are first ranked within
    their input partition, and only each partition's first row is ranked globally; the rest stay distributed.
    """
    row_number = _row_number((*keys, "_split"), tuple(order))
    is_first_in_partition = F.col("_local_place") == 1
    return (
        df.withColumn("_split", F.spark_partition_id())
        .withColumn("_local_place", row_number)
        .withColumn("_split", F.when(~is_first_in_partition, F.col("_split")))
        .withColumn(flag_column, is_first_in_partition & (row_number == 1))
        .drop("_split", "_local_place")
    )
