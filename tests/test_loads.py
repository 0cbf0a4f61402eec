"""End-to-end tests for warehouse loads, covering persisted output and failure recovery."""

from datetime import date
from functools import partial
from inspect import signature

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cardmart.errors import LoadOrderError
from cardmart.expected import STATEMENTS
from cardmart.jobs import JOBS
from cardmart.operators.keys import with_bucketed_keys
from cardmart.plans.cleansing import TRANSACTIONS, cleanse
from cardmart.plans.fact_variants import (
    CORRECTED_FACTS,
    RELINKED_FACTS,
    UpsertReport,
    fact_late_key_repair,
    upsert_facts,
)
from cardmart.plans.facts import load_facts
from cardmart.plans.full_load import LOAD_LOG, run_load, run_pending_loads
from cardmart.plans.gold import gold_create_tables
from cardmart.plans.marts import DAILY_SUMMARY, star_flat_export
from cardmart.quality.audit import QUALITY_RESULTS
from cardmart.schemas import (
    BIGINT,
    DIM_CARD,
    FACT_TRANSACTIONS,
    GOLD_TABLES,
    TableSpec,
    build_schema,
)
from cardmart.sources.extracts import ParquetSource
from cardmart.storage.table import Table
from cardmart.storage.warehouse import Warehouse
from tests.comparison import assert_same_table, collect_sorted_rows, running
from tests.samples import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    card,
    customer,
    merchant,
    make_raw_df,
    transaction,
)

WAREHOUSE_READER_JOBS = [
    name
    for name in JOBS
    if name in STATEMENTS and "location" in signature(JOBS[name]).parameters
]


@pytest.fixture(scope="module")
def loaded(spark, rough_source):
    warehouse = Warehouse.temporary(spark, buckets=3)
    run_pending_loads(ParquetSource(spark, rough_source), warehouse)
    return warehouse


@pytest.fixture(scope="module")
def reports(spark, loaded, rough_source):
    def bind_job_inputs(job):
        extra_params = signature(job).parameters.keys() & {
            "reviews_dir",
            "rates_dir",
            "inherited_dir",
        }
        return partial(
            job, spark, loaded.root, **dict.fromkeys(extra_params, rough_source)
        )

    with running(
        {name: bind_job_inputs(JOBS[name]) for name in WAREHOUSE_READER_JOBS}
    ) as futures:
        yield futures


def silver(spark, *transactions):
    return cleanse(make_raw_df(spark, "raw_transactions", transactions), TRANSACTIONS)


def test_skips_completed_loads_and_rejects_out_of_order_loads(
    spark, loaded, rough_source, source_of
):
    source = ParquetSource(spark, rough_source)
    versions_before = [table.version() for table in loaded.stored_tables()]
    run_pending_loads(source, Warehouse(spark, loaded.root, "up_to_date_"))
    assert not spark.table("up_to_date_gold.dim_customer").isEmpty()
    with pytest.raises(LoadOrderError):
        run_load(source, loaded, date(2020, 1, 1))
    with pytest.raises(LoadOrderError, match=str(JANUARY)):
        run_pending_loads(ParquetSource(spark, source_of(raw_cards=[card()])), loaded)
    assert [table.version() for table in loaded.stored_tables()] == versions_before


def test_load_recovers_from_repeated_commit_failures(
    spark, warehouse, source_of, monkeypatch
):
    source_dir = source_of(
        raw_customers=[customer(), customer(extract_date=FEBRUARY, city="Southby")],
        raw_cards=[card(), card(extract_date=FEBRUARY, credit_limit="60000")],
        raw_merchants=[merchant(), merchant("M2", FEBRUARY)],
        raw_transactions=[
            transaction(),
            transaction("T1", FEBRUARY),
            transaction("T2", FEBRUARY),
        ],
    )
    source = ParquetSource(spark, source_dir)
    baseline = Warehouse.temporary(spark)
    original_commit = Table.commit
    run_pending_loads(source, baseline)

    def commit_with_injected_failure(table, staged):
        if table.spec == failing_spec:
            raise InterruptedError
        return original_commit(table, staged)

    run_load(source, warehouse, JANUARY)
    with monkeypatch.context() as patch:
        patch.setattr(Table, "commit", commit_with_injected_failure)
        for failing_spec in (DIM_CARD, FACT_TRANSACTIONS, LOAD_LOG):
            with pytest.raises(InterruptedError):
                run_pending_loads(source, warehouse.reopened())
    run_pending_loads(source, warehouse.reopened())
    for spec in (*GOLD_TABLES, DAILY_SUMMARY, LOAD_LOG, QUALITY_RESULTS):
        assert_same_table(warehouse.table(spec).read(), baseline.table(spec).read())


def test_task_retries_preserve_keys_and_row_counts(spark, warehouse):
    @F.udf("boolean", useArrow=False)
    def fail_on_first_attempt(key):
        if key % 500 == 0 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return True

    keyed_df = with_bucketed_keys(spark.range(20_000), "key", ["id"], above=0)
    table = warehouse.table(
        TableSpec("gold", "keyed", build_schema(id=BIGINT, key=BIGINT))
    )
    assert (
        table.append(keyed_df.filter(fail_on_first_attempt("key"))).rows_written
        == 20_000
    )
    assert_same_table(table.read(), keyed_df)


def test_rerunning_gold_table_creation_preserves_rows(spark, source_of):
    schema_df = gold_create_tables(
        spark, source_of(raw_transactions=[transaction(), transaction("T2", FEBRUARY)])
    )
    columns = collect_sorted_rows(schema_df)
    assert len(columns) == 64
    assert {(table, count) for table, *_, count in columns if count} == {
        ("gold_dim_date", 1)
    }
    assert ("gold_dim_card", "expiry_date", 6, "string", 0) in columns
    assert ("gold_fact_transactions", "fraud_score", 11, "decimal(5,2)", 0) in columns


def test_dense_fact_keys_continue_from_existing_max_key(spark, warehouse):
    for day, ids in {JANUARY: "db", FEBRUARY: "cba", MARCH: "abcd"}.items():
        load_facts(
            warehouse,
            silver(spark, *(transaction(txn_id, day) for txn_id in ids)),
            day,
            dense_keys=True,
        )
    facts_df = warehouse.table(FACT_TRANSACTIONS).read()
    assert collect_sorted_rows(facts_df, "transaction_key", "transaction_id") == list(
        enumerate("bdac", start=1)
    )


def test_upsert_distinguishes_corrections_from_redeliveries(spark, warehouse):
    extracts = [
        (JANUARY, "5"),
        (FEBRUARY, "5.00"),
        (MARCH, "7"),
        (MARCH, "7"),
        (APRIL, "unreadable"),
    ]
    reports = [
        upsert_facts(
            warehouse, silver(spark, transaction("T1", day, amount=amount)), day
        )
        for day, amount in extracts
    ]
    assert reports[:3] == [
        UpsertReport(inserted=1),
        UpsertReport(updated=1),
        UpsertReport(updated=1, corrected=1),
    ]
    assert reports[3:] == [UpsertReport()] * 2
    facts_df = spark.table(warehouse.table(CORRECTED_FACTS).catalog_name)
    assert collect_sorted_rows(
        facts_df, "first_amount", "amount", "last_extract", "corrections"
    ) == [(5, 7, MARCH, 1)]


def test_late_arriving_dimension_backfills_fact_key_with_first_version(
    spark, warehouse, source_of
):
    cards = [
        card(extract_date=FEBRUARY),
        card(extract_date=MARCH, card_status="Blocked"),
    ]
    source_dir = source_of(
        raw_transactions=[transaction()], raw_customers=[customer()], raw_cards=cards
    )
    repairs = collect_sorted_rows(
        fact_late_key_repair(spark, source_dir, warehouse),
        "dimension",
        "repaired_on",
        "days_waited",
    )
    assert repairs == [("card", FEBRUARY, 29), ("merchant", None, None)]
    first_version_df = warehouse.table(DIM_CARD).read().filter("NOT is_current")
    assert collect_sorted_rows(
        warehouse.table(RELINKED_FACTS).read(), "card_key"
    ) == collect_sorted_rows(first_version_df, "card_key")


def test_export_overwrites_previous_output(spark, source_of, tmp_path):
    for day in ("2023-12-24", "2024-01-02"):
        star_flat_export(
            spark,
            source_of(raw_transactions=[transaction(transaction_date=day)]),
            str(tmp_path),
        )
    (exported_file,) = tmp_path.rglob("*.parquet")
    assert exported_file.parent == tmp_path / "year=2024" / "month=1"
