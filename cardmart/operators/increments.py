"""Idempotent incremental loads: a repeated or retried increment is applied only once."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.errors import LoadOrderError
from cardmart.operators.placement import PartitionAssignment
from cardmart.storage.table import Table


def get_applied_extract_dates(table: Table) -> list[date]:
    """Return the dates of the extracts already applied to a table, oldest first."""
    return [date.fromisoformat(label) for label in table.version().extracts]


def iter_pending_dates(
    available: Iterable[date], applied: Sequence[date], target: str
) -> Iterator[date]:
    """Yield the available dates not yet applied, for a `target` that must be loaded in date order.

    Late-arriving dates, before the latest applied one, raise `LoadOrderError` after all others have been yielded.
    """
    pending = sorted(set(available) - set(applied))
    latest = max(applied, default=date.min)
    yield from (day for day in pending if day >= latest)
    if late_dates := ", ".join(day.isoformat() for day in pending if day < latest):
        raise LoadOrderError(
            f"the extracts of {late_dates} came after that of {latest} and are not in {target}"
        )


def filter_new_rows(
    table: Table, incoming: DataFrame | PartitionAssignment, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the table, reading only its keys. Keys must be unique on both sides.

    An anti join can only broadcast the stored side, so it would shuffle the whole history for every
    increment. The history is therefore first semi-joined to the incoming keys, which avoids shuffling it if
    the table is bucketed by the key, or if Spark finds the increment small enough to broadcast. This reads the keys
    of `incoming` a second time, so it should be backed by files.

    The rows of a `PartitionAssignment` stay in their partitions, which receive only the keys that already exist.
    """
    existing_keys = table.read().select(*keys)
    if isinstance(incoming, PartitionAssignment):
        return incoming.without(
            existing_keys.join(incoming.questions(*keys), list(keys))
        )
    matched_keys = existing_keys.join(incoming.select(*keys), list(keys), "left_semi")
    return incoming.join(matched_keys, list(keys), "left_anti")


def add_to_totals(
    totals: Table,
    increment: DataFrame,
    keys: Sequence[str],
    label: str | int,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Merge an aggregated increment into stored totals, unless `label` has already been applied.

    Columns are summed unless `combine` specifies another aggregate for them. The label is stored in
    the same commit as the sums.
    """
    if totals.has_applied(label):
        return
    combine = combine or {}
    aggregates = [
        combine.get(name, F.sum)(name).alias(name)
        for name in increment.columns
        if name not in keys
    ]
    totals.replace(
        totals.read().unionByName(increment).groupBy(*keys).agg(*aggregates), label
    )
