"""Tests for the shuffle, sort and write volume of loads with auto-broadcast disabled. All data is synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from cardmart.jobs import JOBS
from cardmart.operators import sieve
from cardmart.operators.joins import lookup, with_keys, without_keys
from cardmart.plans.bronze import bronze_transactions
from cardmart.plans.cleansing import TRANSACTIONS, cleanse
from cardmart.plans.dimensions import prepare_dimensions
from cardmart.plans.fact_variants import UpsertReport, upsert_facts
from cardmart.plans.facts import load_facts, read_facts_with_version_starts
from cardmart.plans.gold import summarise_gold_integrity, load_gold_extracts
from cardmart.plans.star import open_star_schema
from cardmart.schemas import DIM_CARD
from cardmart.sources.extracts import ParquetSource, StagedExtracts, read_table
from cardmart.storage.scratch import materialize
from cardmart.storage.warehouse import Warehouse
from tests.comparison import assert_same_table, expected_table, collect_sorted_rows
from tests.samples import (
    FEBRUARY,
    JANUARY,
    card,
    customer,
    merchant,
    make_raw_df,
    transaction,
)

ROW_COUNT = 4000


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def measured(spark):
    """Sum the block's task metrics from an event log. `wide` is shuffle bytes in units of one `make_incompressible_text` value."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield totals
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as events:
            tasks = [
                json.loads(line).get("Task Metrics")
                for line in events
                if "SparkListenerTaskEnd" in line
            ]
    for task in filter(None, tasks):
        shuffle = task["Shuffle Write Metrics"]
        totals.update(
            shuffled=shuffle["Shuffle Records Written"],
            wide=shuffle["Shuffle Bytes Written"] / len(make_incompressible_text()),
        )
        totals.update(
            memory=task["Peak Execution Memory"],
            written=task["Output Metrics"]["Records Written"],
        )


def make_incompressible_text():
    """Return random text that compresses poorly, so shuffling it is easy to detect in the metrics."""
    return "".join(uuid4().hex for _ in range(64))


def silver(spark, rows):
    return materialize(
        cleanse(make_raw_df(spark, "raw_transactions", rows), TRANSACTIONS)
    )


@pytest.mark.parametrize("row_bits", [20, 2])
def test_key_prefilter_preserves_results_at_any_saturation(
    spark, monkeypatch, row_bits
):
    monkeypatch.setattr(sieve, "_ROW_BITS", row_bits)
    left_df = spark.range(1100).selectExpr("nullif(id % 1000, 7) AS key", "id")
    right_df = spark.range(0, 1400, 7).selectExpr(
        "nullif(id % 1050, 14) AS key", "id AS value"
    )
    equivalent_joins = {
        sieve.with_few_keys: with_keys,
        sieve.without_few_keys: without_keys,
        sieve.lookup_few: lookup,
    }
    for prefiltered_join, plain_join in equivalent_joins.items():
        assert_same_table(
            prefiltered_join(left_df, right_df, ["key"]),
            plain_join(left_df, right_df, ["key"]),
        )
    possible_duplicates_df, unique_df = sieve.split_possible_duplicates(
        left_df, ["key"]
    )
    assert_same_table(possible_duplicates_df.union(unique_df), left_df)
    assert unique_df.filter("id % 1000 < 100").isEmpty()


def test_small_upsert_does_not_shuffle_existing_transactions(spark, warehouse):
    upsert_facts(
        warehouse,
        silver(spark, (transaction(f"T{i}") for i in range(ROW_COUNT))),
        JANUARY,
    )
    extract_df = silver(
        spark, [transaction("T1", FEBRUARY, amount="7"), transaction("new", FEBRUARY)]
    )
    with measured(spark) as metrics:
        assert upsert_facts(warehouse, extract_df, FEBRUARY) == UpsertReport(
            inserted=1, updated=1, corrected=1
        )
    assert 0 < metrics["shuffled"] < ROW_COUNT / 10


def test_staging_extracts_uses_no_sort_memory(spark, source_of):
    source_dir = source_of(
        raw_transactions=[transaction("T1", day) for day in (JANUARY, FEBRUARY) * 50]
    )
    raw_df = read_table(spark.newSession(), source_dir, "raw_transactions")
    with measured(spark) as metrics:
        staged = StagedExtracts(raw_df)
    assert (metrics["written"], metrics["memory"]) == (100, 0)
    assert [(day, df.count()) for day, df in staged] == [(JANUARY, 50), (FEBRUARY, 50)]


def test_unique_transactions_become_facts_without_shuffle(spark, source_of):
    initial_rows = [
        transaction(f"T{i}", channel=make_incompressible_text())
        for i in range(ROW_COUNT)
    ]
    duplicate_and_invalid_rows = [
        transaction("T1", FEBRUARY),
        transaction("T2", amount="0"),
        transaction("T2", FEBRUARY),
        transaction(None),
    ]
    star = open_star_schema(
        spark, source_of(raw_transactions=initial_rows + duplicate_and_invalid_rows)
    )
    with measured(spark) as metrics:
        facts = star.facts_in_place().toArrow()
    assert_same_table(facts, star.facts())
    assert metrics["wide"] < ROW_COUNT / 10


def test_load_compresses_landing_files_and_tables(spark, source_of, tmp_path):
    source_dir = source_of(
        raw_transactions=(transaction(f"T{i}") for i in range(ROW_COUNT))
    )
    bronze_df = bronze_transactions(
        spark, source_dir, Warehouse(spark, str(tmp_path), schema_prefix=None)
    )
    assert_same_table(
        bronze_df.drop("load_date"), read_table(spark, source_dir, "raw_transactions")
    )
    assert (
        0
        < sum(file.stat().st_size for file in (tmp_path / "landing").rglob("part-*"))
        < 20 * ROW_COUNT
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in bronze_df.inputFiles()
    } == {"ZSTD"}


@pytest.fixture
def wide_source(source_of):
    """Create a source with two transaction extracts with long currency values, plus their customer, card and merchant."""
    transactions = (
        transaction(
            f"T{i}", (JANUARY, FEBRUARY)[i % 2], currency=make_incompressible_text()
        )
        for i in range(ROW_COUNT)
    )
    dimension_sources = {"raw_customers": [customer()], "raw_merchants": [merchant()]}
    cards = [card(), card(extract_date=FEBRUARY, card_status="Blocked")]
    return source_of(
        raw_transactions=transactions, raw_cards=cards, **dimension_sources
    )


def count_full_row_shuffles(spark, source_dir, job_name):
    """Run a job, verify its output and return how many times it shuffles the full set of transaction rows."""
    expected = expected_table(source_dir, job_name)
    with measured(spark) as metrics:
        actual = JOBS[job_name](spark, source_dir).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    return round(metrics["wide"] / ROW_COUNT)


def test_key_lookups_do_not_shuffle_full_rows(spark, warehouse, wide_source):
    prepare_dimensions(warehouse, wide_source)
    extract_df = materialize(
        cleanse(read_table(spark, wide_source, "raw_transactions"), TRANSACTIONS)
    )
    with measured(spark) as metrics:
        assert load_facts(warehouse, extract_df, FEBRUARY).rows_written == ROW_COUNT
    assert round(metrics["wide"] / ROW_COUNT) == 1


def test_version_start_dates_handle_key_range_overlaps_and_gaps(
    spark, warehouse, wide_source
):
    JOBS["gold_fact_transactions"](spark, wide_source, warehouse)
    card_table = warehouse.table(DIM_CARD)
    expired_df = card_table.read().filter("NOT is_current")
    current_df = card_table.read().filter("is_current")

    def replace_and_collect_starts(versions_df):
        card_table.replace(versions_df)
        return collect_sorted_rows(
            read_facts_with_version_starts(warehouse).select("card_start").distinct()
        )

    def shift_keys(df, offset):
        return df.withColumn("card_key", df.card_key + offset)

    assert replace_and_collect_starts(
        expired_df.union(current_df).union(shift_keys(expired_df, 2**40))
    ) == [(JANUARY,), (FEBRUARY,)]
    assert replace_and_collect_starts(
        expired_df.union(shift_keys(current_df, -1)).union(shift_keys(current_df, 1))
    ) == [(JANUARY,), (None,)]


def test_gold_load_shuffles_full_rows_once(spark, warehouse, wide_source):
    with measured(spark) as metrics:
        load_gold_extracts(
            ParquetSource(spark, wide_source), warehouse, [JANUARY, FEBRUARY]
        )
    assert round(metrics["wide"] / ROW_COUNT) == 1


def test_dangling_key_check_does_not_shuffle_facts_per_dimension(
    spark, warehouse, wide_source
):
    def collect_dangling_counts():
        return collect_sorted_rows(
            summarise_gold_integrity(warehouse).filter(
                "table_name = 'gold_fact_transactions'"
            ),
            "dangling_rows",
        )

    JOBS["gold_fact_transactions"](spark, wide_source, warehouse)
    with measured(spark) as metrics:
        assert collect_dangling_counts() == [(0,)]
    assert metrics["shuffled"] < ROW_COUNT
    card_table = warehouse.table(DIM_CARD)
    card_table.replace(card_table.read().filter("is_current"))
    assert collect_dangling_counts() == [(ROW_COUNT / 2,)]
