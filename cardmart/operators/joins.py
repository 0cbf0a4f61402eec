"""Joins from a large, possibly skewed table to one with few rows per key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.logic import all_of
from cardmart.functions.reuse import built_once
from cardmart.operators.skew import SALT_COLUMN, SkewStrategy


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    match_nulls: bool = False,
    skew: SkewStrategy | None = None,
) -> DataFrame:
    """Join `rows` to `table` using the join keys `on` and an optional extra condition `where`.

    No broadcast hint is used: Spark broadcasts `table` if it is small enough. Otherwise the hottest
    keys are salted according to `skew`, and adaptive query execution (AQE) handles the remaining skew. AQE only splits
    a join whose inputs both come directly from a shuffle and whose partitioning is not required downstream,
    so an aggregation on the same key before or after the join would prevent it. Also joining on the key's hash
    gives the join its own partitioning and a numeric sort key.
    """
    if skew and skew.needs_salt(table, on):
        return lookup(
            *skew.salted(rows, table, on), [*on, SALT_COLUMN], how, where, match_nulls
        ).drop(SALT_COLUMN)
    key_aliases = {name: f"_their_{name}" for name in on}
    join_condition = _build_join_condition(
        tuple(key_aliases), tuple(key_aliases.values()), match_nulls
    )
    joined = rows.join(
        table.withColumnsRenamed(key_aliases),
        join_condition if where is None else join_condition & where,
        how,
    )
    return joined.drop(*key_aliases.values())


@built_once
def _build_join_condition(
    ours: tuple[str, ...], theirs: tuple[str, ...], match_nulls: bool
) -> Column:
    key_pairs = [(F.col(left), F.col(right)) for left, right in zip(ours, theirs)]
    key_conditions = (
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    )
    return all_of([F.xxhash64(*ours) == F.xxhash64(*theirs), *key_conditions])


def without_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `others` (left anti join)."""
    return lookup(rows, others.select(*keys), keys, "left_anti")


def with_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `others` (left semi join)."""
    return lookup(rows, others.select(*keys), keys, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
