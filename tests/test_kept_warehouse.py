"""Tests for a warehouse persisted across runs: late-arriving extracts and mixed batch and streaming fact loads."""

from functools import partial

import pytest

from cardmart.cli import main
from cardmart.errors import LoadOrderError
from cardmart.jobs import JOBS
from cardmart.plans.full_load import run_load
from cardmart.plans.gold import summarise_gold_integrity
from cardmart.schemas import (
    DIM_CARD,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_MERCHANT,
    FACT_TRANSACTIONS,
)
from cardmart.sources.extracts import ParquetSource
from cardmart.storage.warehouse import Warehouse
from cardmart.streaming.loads import FactStream
from tests import samples
from tests.comparison import running
from tests.samples import (
    FEBRUARY,
    JANUARY,
    MARCH,
    card,
    customer,
    merchant,
    transaction,
)

EXTRACTS = {
    "raw_customers": [
        customer(),
        customer("C1", FEBRUARY, city="Southby"),
        customer("C1", MARCH),
    ],
    "raw_cards": [
        card(),
        *(card("K1", day, card_status="Blocked") for day in (FEBRUARY, MARCH)),
    ],
    "raw_merchants": [merchant("M1", day) for day in (JANUARY, FEBRUARY, MARCH)],
    "raw_transactions": [
        transaction("old"),
        transaction("old", FEBRUARY, amount="1"),
        transaction(
            "only late", FEBRUARY, amount="20000", transaction_date="2024-02-02"
        ),
        transaction("resent", FEBRUARY, amount="30"),
        transaction("resent", MARCH),
        transaction("new", MARCH),
    ],
}
ORDER_INDEPENDENT_JOBS = (
    *("daily_summary_refresh", "gold_dim_date"),
    *("stream_fraud_alerts", "stream_card_sessions", "stream_quality_monitor"),
)
ORDER_DEPENDENT_JOBS = (
    *(
        "gold_dim_customer",
        "gold_dim_card",
        "gold_dim_merchant",
        "gold_fact_transactions",
        "warehouse_full_run",
    ),
    *(
        "scd2_merge_existing",
        "scd2_null_safe",
        "scd2_overwrite_untracked",
        "scd2_close_deleted",
    ),
    *(
        "fact_upsert_corrections",
        "fact_late_key_repair",
        "stream_fact_load",
        "stream_dim_card",
        "stream_daily_fraud",
    ),
)
FACT_LOAD_JOBS = ("gold_fact_transactions", "fact_late_key_repair", "stream_fact_load")


def write_extracts(tmp_path_factory, extract_dates, tables=tuple(EXTRACTS)):
    rows_by_table = {
        name: [row for row in EXTRACTS[name] if row["extract_date"] in extract_dates]
        for name in tables
    }
    return samples.write_source(tmp_path_factory.mktemp("source"), **rows_by_table)


@pytest.fixture(scope="module")
def on_time(tmp_path_factory):
    return write_extracts(tmp_path_factory, (JANUARY, MARCH))


@pytest.fixture(scope="module")
def complete(tmp_path_factory):
    return write_extracts(tmp_path_factory, (JANUARY, FEBRUARY, MARCH))


@pytest.fixture(scope="module")
def second_runs(spark, on_time, complete, tmp_path_factory):
    late_source_dir = write_extracts(tmp_path_factory, [FEBRUARY], ["raw_transactions"])

    def run_twice(name):
        warehouse = Warehouse.temporary(spark)
        JOBS[name](spark, on_time, warehouse)
        return JOBS[name](
            spark,
            late_source_dir if name in FACT_LOAD_JOBS else complete,
            warehouse.reopened(),
        )

    with running(
        {
            name: partial(run_twice, name)
            for name in ORDER_INDEPENDENT_JOBS + ORDER_DEPENDENT_JOBS
        }
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", ORDER_DEPENDENT_JOBS)
def test_order_dependent_job_rejects_late_extract(second_runs, job):
    with pytest.raises(LoadOrderError, match=str(FEBRUARY)):
        second_runs[job].result()


def test_reports_count_facts_from_batch_and_streaming_loads(
    spark, warehouse, complete, tmp_path
):
    def check_integrity_and_get_total():
        assert summarise_gold_integrity(warehouse).filter("dangling_rows > 0").isEmpty()
        return JOBS["fraud_summary"](spark, warehouse.root).first().total_transactions

    run_load(ParquetSource(spark, complete), warehouse, JANUARY)
    assert check_integrity_and_get_total() == 1
    samples.write_table(
        tmp_path / "february.parquet",
        "raw_transactions",
        EXTRACTS["raw_transactions"][1:4],
    )
    FactStream(warehouse, str(tmp_path)).catch_up()
    assert check_integrity_and_get_total() == 3
    JOBS["gold_fact_transactions"](spark, complete, warehouse)
    assert check_integrity_and_get_total() == 4
