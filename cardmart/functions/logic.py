"""Null-safe comparisons and helpers for combining conditions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def differs(old: Column, new: Column) -> Column:
    """Test for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~old.eqNullSafe(new)


def contradicts(old: Column, new: Column) -> Column:
    """Return true if both values are non-null and differ, and false otherwise."""
    return is_true(old != new)
