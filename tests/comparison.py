"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardmart.expected import build_expected_sql
from cardmart.schemas import SOURCE_TABLES


def expected_table(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(build_expected_sql(query)).to_arrow_table()


def expected_rows(source_dir: str, query: str) -> list[dict]:
    return expected_table(source_dir, query).to_pylist()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns, so that floating-point error cannot misalign two results."""
    sort_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(
        *(
            [_strip_timezone(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_same_table(
    found: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, including duplicates, ignoring row order."""
    found, wanted = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (found, wanted)
    )
    assert _column_types(found) == _column_types(
        wanted
    ), f"{_column_types(found)} is not {_column_types(wanted)}"
    for actual_row, expected_row in zip(_sorted_rows(found), _sorted_rows(wanted)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows instead of {wanted.num_rows}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


@contextmanager
def running(
    steps: Mapping[str, Callable[[], DataFrame]],
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run the steps concurrently and yield their futures. On small tables a single job leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            name: pool.submit(lambda step=step: step().toArrow())
            for name, step in steps.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)
