"""DataFrame helpers that avoid name collisions between an operator's columns and its caller's."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except `names`, which an operator is about to replace. Case-insensitive, as in Spark."""
    excluded_names = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded_names]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or mapping as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(collection_literal(list(rows), f"array<struct<{schema}>>"))
    )
