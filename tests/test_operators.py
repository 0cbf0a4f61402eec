"""Test the generic operators against brute-force results, using data with ties, nulls and key skew."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cardmart.functions.dates import MICROS_PER_MINUTE
from cardmart.operators.changes import diff_snapshots
from cardmart.operators.dedup import keep_first_per_key, mark_first_per_key
from cardmart.operators.graph import connected_components
from cardmart.operators.joins import lookup
from cardmart.operators.keys import with_dense_keys, with_bucketed_keys
from cardmart.operators.ordering import compute_rank_counts, with_previous_row
from cardmart.operators.small_tables import iter_config_batches
from cardmart.operators.time_windows import (
    find_candidate_sessions,
    merge_candidate_sessions,
    compute_rolling_sums,
)
from tests.comparison import collect_sorted_rows
from tests.samples import APRIL, FEBRUARY, JANUARY, MARCH, make_df


@pytest.fixture(autouse=True)
def many_partitions(configure):
    """Disable AQE partition coalescing so that groups span multiple tasks even on small inputs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture
def keyed_values(dice):
    return [
        (dice.choice(["hot", "hot", "hot", "a", "b", None]), dice.randrange(40), row_id)
        for row_id in range(300)
    ]


@pytest.fixture
def events(dice):
    """Generate three weeks of events around the Unix epoch, in five-minute steps to hit window boundaries exactly."""
    start = datetime(1969, 12, 22)
    return [
        (dice.choice("hhhhab"), start + timedelta(minutes=5 * dice.randrange(6000)))
        for _ in range(2500)
    ]


def test_first_per_key_orders_ascending_with_nulls_last(spark):
    df = make_df(
        spark,
        "key string, value int",
        [("a", None), ("a", 2), ("a", 1), ("a", 1), ("b", None), (None, 5)],
    )
    expected = [("a", 1), ("b", None), (None, 5)]
    assert collect_sorted_rows(keep_first_per_key(df, ["key"], ["value"])) == expected

    marked_df = mark_first_per_key(df.repartition(3), ["key"], ["value"], "is_first")
    assert collect_sorted_rows(marked_df, "key", "value") == collect_sorted_rows(df)
    assert collect_sorted_rows(marked_df.filter("is_first"), "key", "value") == expected


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"])) == [
        ("a", 1),
        ("b", None),
        (None, None),
    ]
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"], match_nulls=True)) == [
        ("a", 1),
        ("b", None),
        (None, 2),
    ]


def test_bucketed_keys_are_unique_above_offset_and_independent_of_partitioning(spark):
    ids_df = spark.range(20_000).select(F.concat(F.lit("T"), "id").alias("id"))
    keyed_rows = collect_sorted_rows(
        with_bucketed_keys(ids_df, "key", ["id"], above=2**40)
    )
    assert len({key for _, key in keyed_rows if key > 2**40}) == 20_000
    assert (
        collect_sorted_rows(
            with_bucketed_keys(ids_df.repartition(5), "key", ["id"], above=2**40)
        )
        == keyed_rows
    )


def test_dense_keys_follow_byte_order_without_gaps(spark, dice):
    ids = [f"{dice.choice(' aZé🙂ｚ')}{index}" for index in range(500)]
    keyed_df = with_dense_keys(
        make_df(spark, "id string", zip(ids)), "key", ["id"], above=70
    )
    assert collect_sorted_rows(keyed_df, "key", "id") == list(
        enumerate(sorted(ids, key=str.encode), start=71)
    )


def test_previous_row_is_found_across_partitions(spark, keyed_values):
    df = make_df(spark, "key string, value int, place int", keyed_values)
    expected = dict.fromkeys(range(len(keyed_values)))
    for group in {key for key, _, _ in keyed_values}:
        sorted_rows = sorted(
            (value, row_id) for key, value, row_id in keyed_values if key == group
        )
        expected.update(
            {
                current_id: previous_id
                for (_, previous_id), (_, current_id) in pairwise(sorted_rows)
            }
        )
    result_df = with_previous_row(df, ["key"], ["value", "place"], "previous")
    assert dict(result_df.select("place", "previous.place").collect()) == expected


def test_rank_counts_are_exact_across_partitions(spark, keyed_values):
    def count_ranks(group, value):
        values = [x for key, x, _ in keyed_values if key == group]
        return (
            group,
            value,
            sum(x < value for x in values),
            values.count(value),
            len(values),
        )

    ranks_df = compute_rank_counts(
        make_df(spark, "key string, value int, place int", keyed_values), "key", "value"
    )
    assert Counter(collect_sorted_rows(ranks_df)) == Counter(
        {count_ranks(key, value) for key, value, _ in keyed_values}
    )


def test_rolling_sums_include_both_bounds_and_span_time_buckets(spark, events):
    counts = Counter(events)
    df = make_df(
        spark,
        "key string, at timestamp_ntz, n bigint",
        ((*event, n) for event, n in counts.items()),
    )
    offsets = [timedelta(minutes=minutes) for minutes in (0, 5, 10)]
    expected = [
        (key, ts, sum(counts[key, ts - offset] for offset in offsets))
        for key, ts in counts
    ]
    assert collect_sorted_rows(
        compute_rolling_sums(df, "key", "at", 10 * MICROS_PER_MINUTE, ["n"])
    ) == sorted(expected)


def test_sessions_split_at_inactivity_gap_and_span_time_buckets(spark, events):
    events += [
        ("endless", datetime(2024, 1, 1) + timedelta(minutes=29 * step))
        for step in range(1200)
    ]
    sessions = []
    for key, ts in sorted(events):
        if (
            sessions
            and sessions[-1][0] == key
            and ts - sessions[-1][2] < timedelta(minutes=30)
        ):
            sessions[-1] = (key, sessions[-1][1], ts, sessions[-1][3] + 1)
        else:
            sessions.append((key, ts, ts, 1))
    gap = 30 * MICROS_PER_MINUTE
    candidates_df = find_candidate_sessions(
        make_df(spark, "key string, at timestamp_ntz", events), "key", "at", gap, 3
    )
    assert collect_sorted_rows(
        merge_candidate_sessions(candidates_df, "key", gap, 3)
    ) == [s for s in sessions if s[3] >= 3]


def test_connected_components_on_path_star_and_random_graphs(spark, dice):
    edges = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *((dice.randrange(2000, 2150), dice.randrange(2000, 2150)) for _ in range(100)),
    ]
    components: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]

    labelled_df = connected_components(
        make_df(spark, "node int, other int", [*edges, (7, None), (9999, 9999)])
    )
    actual = labelled_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, components)
    )


def test_diff_snapshots_treats_empty_snapshot_as_deletes(spark):
    rows = [
        ("a", JANUARY, 1, 1),
        ("a", FEBRUARY, None, 2),
        ("a", APRIL, None, 2),
        ("b", JANUARY, 1, 1),
    ]
    snapshots_df = make_df(spark, "id string, extract_date date, x int, y int", rows)
    changes_df = diff_snapshots(
        snapshots_df, [JANUARY, FEBRUARY, MARCH, APRIL], "id", ["x", "y"]
    )
    assert collect_sorted_rows(
        changes_df, "id", "extract_date", "change_type", "changed_columns"
    ) == [
        ("a", JANUARY, "INSERT", None),
        ("a", FEBRUARY, "UPDATE", "x,y"),
        ("a", MARCH, "DELETE", None),
        ("a", APRIL, "INSERT", None),
        ("b", JANUARY, "INSERT", None),
        ("b", FEBRUARY, "DELETE", None),
    ]


def test_iter_config_batches_yields_all_rows(spark):
    assert [len(batch) for batch in iter_config_batches(spark.range(12_001), 6000)] == [
        6000,
        6000,
        1,
    ]
