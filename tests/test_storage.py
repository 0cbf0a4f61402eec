"""Test that tables commit atomically, tolerate interrupted writes and can be queried through the catalog."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cardmart.errors import TableConflictError, WarehouseError
from cardmart.operators.increments import add_to_totals, filter_new_rows
from cardmart.schemas import BIGINT, STRING, TableSpec, build_schema
from cardmart.session import run_steps_concurrently
from cardmart.storage.scratch import RollingCheckpoint, materialize, scratch_scope
from cardmart.storage.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.samples import make_df

ITEMS = TableSpec("gold", "items", build_schema(id=BIGINT), key="id")
TOTALS = TableSpec("mart", "totals", build_schema(name=STRING, amount=BIGINT))


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def test_new_table_is_empty_with_declared_schema_in_storage_and_catalog(
    spark, warehouse
):
    table = warehouse.table(ITEMS)
    for df in (table.read(), spark.table(table.catalog_name)):
        assert df.schema == ITEMS.schema and df.isEmpty()


def test_writes_report_row_counts_and_preserve_snapshot_isolation(spark, warehouse):
    table = warehouse.table(ITEMS)
    table.append(spark.range(3))
    snapshot_df = table.read()
    report = table.append(spark.range(7, 9))
    assert (report.rows_written, report.rows_after, table.version().max_key) == (
        2,
        5,
        8,
    )
    assert ids(spark.table(table.catalog_name)) == [0, 1, 2, 7, 8]

    assert table.replace(table.read().filter("id = 7")).rows_after == 1
    assert ids(table.read()) == ids(spark.table(table.catalog_name)) == [7]
    assert ids(snapshot_df) == ids(table.read(1)) == [0, 1, 2]


def test_revision_rewrites_only_open_rows(spark, warehouse):
    table = warehouse.table(ITEMS)
    table.revise(spark.range(4), settled=F.col("id") < 2)
    settled_files = set(table.read().inputFiles()) - set(table.read_open().inputFiles())
    table.revise(table.read_open().union(spark.range(9, 10)), settled=F.col("id") < 3)
    assert (ids(table.read()), ids(table.read_open())) == ([0, 1, 2, 3, 9], [3, 9])
    assert settled_files < set(table.read().inputFiles())


def test_partition_overwrite_preserves_files_of_other_partitions(spark, warehouse):
    table = warehouse.table(ITEMS)
    partition_expr = F.expr("id DIV 10")
    table.replace_slices([], spark.range(5, 40, 5), partition_expr)
    unchanged_files = set(table.read_slices(["0", "3"]).inputFiles())
    table.replace_slices(["1", "2"], spark.range(11, 12), partition_expr)
    assert (
        ids(spark.table(table.catalog_name)) == [5, 11, 30, 35]
        and table.version().rows == 4
    )
    assert unchanged_files < set(table.read().inputFiles())
    assert [
        folder.removeprefix(table.path) for folder in table.superseded_folders()
    ] == ["/1/part=1", "/1/part=2"]


def test_failed_and_uncommitted_writes_are_not_visible(spark, warehouse):
    table = warehouse.table(ITEMS)
    table.append(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(50).filter("assert_true(id < 49) IS NULL"))
    table.stage_revision(spark.range(100, 103), settled=F.lit(False))

    table = warehouse.reopened().table(ITEMS)
    table.append(spark.range(5, 6))
    assert (ids(table.read()), table.version().max_key) == ([0, 5], 5)


def test_rejects_commit_based_on_stale_version(spark, warehouse):
    table = warehouse.table(ITEMS)
    staged = table.stage_revision(spark.range(3), settled=F.lit(False))
    warehouse.reopened().table(ITEMS).append(spark.range(1))
    with pytest.raises(TableConflictError, match="another writer"):
        table.commit(staged)


def test_rejects_schema_mismatch_prefix_conflict_and_missing_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.table(ITEMS)
    with pytest.raises(TableConflictError, match="holds"):
        warehouse.table(replace(ITEMS, schema=build_schema(id=STRING)))
    with pytest.raises(TableConflictError, match="schema prefix"):
        Warehouse(spark, str(tmp_path), warehouse.schema_prefix).table(ITEMS)
    with pytest.raises(WarehouseError, match="no warehouse"):
        Warehouse.existing(spark, str(tmp_path / "nothing"))


def test_compaction_preserves_rows_and_reports_superseded_folders(spark, warehouse):
    table = warehouse.table(ITEMS)
    table.append(spark.range(2))
    table.revise(spark.range(2, 5), settled=F.col("id") < 4)
    table.compact()
    assert (ids(table.read()), ids(table.read_open())) == ([0, 1, 2, 3, 4], [4])
    superseded = [
        folder.removeprefix(table.path) for folder in table.superseded_folders()
    ]
    assert superseded == ["/1/part=settled", "/2/part=settled"]


def test_filter_new_rows_excludes_existing_keys(spark, warehouse):
    table = warehouse.table(ITEMS)
    table.append(spark.range(5))
    assert ids(filter_new_rows(table, spark.range(3, 7), ["id"])) == [5, 6]


def test_add_to_totals_is_idempotent_per_batch(spark, warehouse):
    table = warehouse.table(TOTALS)
    for batch_id in (0, 0, 1, 0):
        add_to_totals(
            table,
            make_df(spark, "name string, amount bigint", [("a", 2), (None, 5)]),
            ["name"],
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [("a", 4), (None, 10)]


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_rolling_checkpoint_deletes_previous_files_only_after_successful_write(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.advance(spark.range(3))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    with pytest.raises(SparkRuntimeException):
        checkpoint.advance(first_df.filter("assert_true(id < 2) IS NULL"))
    assert files and all(file.exists() for file in files)

    second_df, metrics = checkpoint.advance_counted(
        first_df.selectExpr("id + 1 AS id"), highest=F.max("id")
    )
    assert (ids(second_df), metrics) == ([1, 2, 3], {"rows": 3, "highest": 3})
    assert not any(file.exists() for file in files)


def test_scratch_scope_cleans_up_only_its_own_files_even_on_failure(spark):
    def write_scratch_file():
        return Path(
            urlparse(materialize(spark.range(1, numPartitions=1)).inputFiles()[0]).path
        )

    existing_file = write_scratch_file()
    with pytest.raises(InterruptedError), scratch_scope(spark), ThreadPoolExecutor(
        1
    ) as pool:
        with scratch_scope(spark):
            inner_file = write_scratch_file()
        scoped_files = [
            write_scratch_file(),
            *run_steps_concurrently(spark, write_scratch_file),
        ]
        unscoped_file = pool.submit(write_scratch_file).result()
        assert not inner_file.exists() and all(file.exists() for file in scoped_files)
        raise InterruptedError
    assert not any(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and unscoped_file.exists()
        and write_scratch_file().parents[2] == existing_file.parents[2]
    )
