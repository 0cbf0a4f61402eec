"""How new facts meet their dimension keys once no table is small enough to broadcast. All rows are made up."""

from collections import Counter
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from cardmart.operators.joins import lookup
from cardmart.operators.placement import MOST_ROWS_PER_TASK, choose_task_count
from cardmart.plans.dimensions import CARD, DIMENSIONS, build_dimension
from cardmart.plans.facts import id_index, load_facts, build_new_facts
from cardmart.schemas import FACT_TRANSACTIONS
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.samples import FEBRUARY, JANUARY, card, transaction
from tests.test_data_movement import (
    ROW_COUNT,
    measured,
    make_incompressible_text,
    silver,
)
from tests.test_history_shuffles import assert_no_stripes_are_shuffled


@pytest.fixture(autouse=True)
def one_stored_card(configure, warehouse, source_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    build_dimension(warehouse, CARD, source_of(raw_cards=[card()]))


def test_transaction_ids_stay_out_of_the_key_lookups(spark, warehouse):
    extract = silver(
        spark, (transaction(make_incompressible_text()) for _ in range(ROW_COUNT))
    )
    with measured(spark) as moved:
        assert load_facts(warehouse, extract, JANUARY).rows_written == ROW_COUNT
    # Only in its row, as an empty table need not be asked for resends.
    assert round(moved["wide"] / ROW_COUNT) == 1
    keys = warehouse.table(FACT_TRANSACTIONS).read().select("card_key").distinct()
    assert collect_sorted_rows(keys) == collect_sorted_rows(
        warehouse.table(CARD.table).read(), "card_key"
    )


def test_a_large_extract_gets_more_tasks_and_the_same_keys(
    spark, warehouse, monkeypatch
):
    extract = silver(spark, (transaction(f"T{number}") for number in range(ROW_COUNT)))
    facts = warehouse.table(FACT_TRANSACTIONS)
    usual = build_new_facts(warehouse, facts, extract, JANUARY).toArrow()
    monkeypatch.setattr("cardmart.operators.placement.MOST_ROWS_PER_TASK", 250)
    spread = (
        build_new_facts(warehouse, facts, extract, JANUARY)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_same_table(spread.drop_columns("task"), usual)
    tasks = Counter(spread["task"].to_pylist())
    assert len(tasks) == ROW_COUNT / 250 and max(tasks.values()) < 320


def test_only_the_ids_of_resends_come_back_from_the_index(spark, warehouse):
    resent = [f"T{number}" for number in range(20)]
    load_facts(warehouse, silver(spark, map(transaction, resent)), JANUARY)
    offered = resent + [make_incompressible_text() for _ in range(ROW_COUNT)]
    extract = silver(spark, (transaction(each, FEBRUARY) for each in offered))
    with measured(spark) as moved:
        assert load_facts(warehouse, extract, FEBRUARY).rows_written == ROW_COUNT
    # Once in its row, and once to ask the index.
    assert round(moved["wide"] / ROW_COUNT) == 2
    stored = (
        warehouse.table(FACT_TRANSACTIONS)
        .read()
        .toArrow()["transaction_id"]
        .to_pylist()
    )
    assert sorted(stored) == sorted(offered)


def test_a_large_extract_gets_whole_waves_of_tasks(spark):
    rows = spark.range(1)
    wave = choose_task_count(rows, MOST_ROWS_PER_TASK)
    full = wave * MOST_ROWS_PER_TASK
    assert [
        choose_task_count(rows, count) for count in (0, full, full + 1, 2 * full + 1)
    ] == [2, wave, 2 * wave, 3 * wave]


def test_the_index_and_the_lookups_are_prepared_side_by_side(
    spark, warehouse, monkeypatch
):
    all_begun = Barrier(1 + len(DIMENSIONS), timeout=60)

    def waiting(step):
        def run(*args, **options):
            all_begun.wait()
            return step(*args, **options)

        return run

    for step in (id_index, lookup):
        monkeypatch.setattr(f"cardmart.plans.facts.{step.__name__}", waiting(step))
    assert (
        load_facts(warehouse, silver(spark, [transaction("T1")]), JANUARY).rows_written
        == 1
    )


def test_new_facts_work_out_stripes_after_their_shuffle(spark, warehouse, capsys):
    facts = build_new_facts(
        warehouse,
        warehouse.table(FACT_TRANSACTIONS),
        silver(spark, [transaction("T1")]),
        JANUARY,
    )
    assert_no_stripes_are_shuffled(facts, capsys)
