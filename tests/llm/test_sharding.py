from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardmart.llm.sharding import (
    assign_shards,
    build_hash_ring,
    shard_capacities,
    write_shards,
)
from tests.llm.corpus import make_documents_df, get_executed_plan


def ids(spark, count):
    return spark.range(count).select(F.col("id").alias("doc_id"))


def collect_shard_assignments(sharded_df):
    return {row.doc_id: (row.shard, row.slot) for row in sharded_df.collect()}


def assert_balanced_and_contiguous(rows, num_shards):
    loads = Counter(row.shard for row in rows)
    assert [loads[shard] for shard in range(num_shards)] == shard_capacities(
        len(rows), num_shards, 0
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in loads for slot in range(loads[shard])
    }


@pytest.mark.parametrize("slack", [0, 0.1])
def test_matches_sequential_assignment(spark, slack):
    ring_positions, owners = zip(*build_hash_ring(spark, 5, virtual_nodes=4))
    hashed_df = ids(spark, 1003).select(
        "doc_id", F.xxhash64("doc_id"), F.xxhash64(F.lit("queue"), "doc_id", "doc_id")
    )
    queue = sorted(
        (bisect_left(ring_positions, position) % 20, tiebreaker, key)
        for key, position, tiebreaker in hashed_df.collect()
    )
    capacities = shard_capacities(1003, 5, slack)
    loads = Counter()
    expected = {}
    for vnode_index, _, key in queue:
        shard = next(
            owner
            for owner in owners[vnode_index:] + owners
            if loads[owner] < capacities[owner]
        )
        expected[key] = (shard, loads[shard])
        loads[shard] += 1
    assert (
        collect_shard_assignments(
            assign_shards(ids(spark, 1003), 5, slack=slack, virtual_nodes=4)
        )
        == expected
    )


def test_adding_a_shard_reassigns_a_bounded_fraction_of_keys(spark):
    sharded_df = assign_shards(ids(spark, 20_001), 8)
    before = collect_shard_assignments(sharded_df)
    after = collect_shard_assignments(assign_shards(ids(spark, 20_001), 9))
    assert sum(before[key][0] != after[key][0] for key in before) < 20_001 * 1.5 / 9
    assert_balanced_and_contiguous(sharded_df.collect(), 8)
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "RDD", "SinglePartition")
    )


def test_handles_hot_null_and_duplicate_keys_and_column_name_collisions(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((n, "hot") for n in range(300)),
            (None, None),
            (None, None),
            (7, "hot"),
            (8, ""),
        ],
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("Shard", "group", "row", "size", "place", "a.b")
        }
    )
    actual = assign_shards(docs_df, 7, key="text", row_id="doc_id").collect()
    assert_balanced_and_contiguous(actual, 7)
    assert Counter(row[:-2] for row in actual) == Counter(
        map(tuple, docs_df.drop("Shard").collect())
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    actual = assign_shards(ids(spark, count), 8).collect()
    assert len(actual) == count
    assert_balanced_and_contiguous(actual, 8)


def test_written_shards_contain_all_rows(spark, tmp_path):
    sharded_df = assign_shards(ids(spark, 50), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_shard_assignments(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_shard_assignments(sharded_df)
