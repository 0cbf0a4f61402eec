"""Test that streams produce the same tables regardless of micro-batch boundaries or restarts."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cardmart.plans.dimensions import prepare_dimensions
from cardmart.storage.warehouse import Warehouse
from cardmart.streaming.fraud import (
    CARD_RUNS,
    CARD_SESSIONS,
    LATE_FACTS,
    AlertStream,
    DailyFraudStream,
    SessionStream,
)
from cardmart.streaming.loads import DimensionStream, FactStream
from cardmart.streaming.quality import FILE_QUALITY, QualityStream
from tests import samples
from tests.comparison import collect_sorted_rows, running
from tests.samples import APRIL, FEBRUARY, JANUARY, card, transaction

STREAMS = {
    "gold_fact_transactions": FactStream,
    "gold_dim_card": DimensionStream,
    "stream_daily_fraud": DailyFraudStream,
    "stream_fraud_alerts": AlertStream,
    "stream_card_sessions": SessionStream,
    "stream_quality_monitor": QualityStream,
}
ORDER_INDEPENDENT_JOBS = (
    "stream_fraud_alerts",
    "stream_card_sessions",
    "stream_quality_monitor",
)
SLICED_TABLES = {
    SessionStream: [CARD_RUNS, CARD_SESSIONS],
    QualityStream: [FILE_QUALITY],
}


def prepare_warehouse(spark, kind, source_dir):
    warehouse = Warehouse.temporary(spark)
    if kind in (FactStream, AlertStream):
        prepare_dimensions(warehouse, source_dir)
    return warehouse


def stopped_after_storing(spark, kind, source_dir):
    """Write the first three extracts as one micro-batch, fail before the checkpoint commit, then restart."""

    class FailingStream(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError

    warehouse = prepare_warehouse(spark, kind, source_dir)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        FailingStream(warehouse).backfill(source_dir, extracts_per_run=3)
    return kind(warehouse.reopened()).backfill(source_dir)


def fed_in_mixed_pieces(spark, kind, source_dir, inbox):
    rows = samples.read_rows(source_dir, "raw_transactions")
    warehouse = prepare_warehouse(spark, kind, source_dir)
    for batch_index in range(3):
        samples.write_table(
            inbox / f"{batch_index}.parquet", "raw_transactions", rows[batch_index::3]
        )
        job = kind(warehouse.reopened(), str(inbox))
        job.catch_up()
    return job.result()


@pytest.fixture(scope="module")
def results(spark, rough_source, tmp_path_factory):
    steps = {}
    for name, kind in STREAMS.items():
        steps[f"stopped {name}"] = partial(
            stopped_after_storing, spark, kind, rough_source
        )
    for name in ORDER_INDEPENDENT_JOBS:
        inbox = tmp_path_factory.mktemp("inbox")
        steps[f"mixed {name}"] = partial(
            fed_in_mixed_pieces, spark, STREAMS[name], rough_source, inbox
        )
    with running(steps) as futures:
        yield futures


def test_facts_older_than_seven_day_watermark_go_to_late_facts_table(
    warehouse, source_of
):
    rows = [
        transaction("newest", transaction_date="2024-01-20"),
        transaction("newest", FEBRUARY, transaction_date="2024-01-01"),
        transaction("just in time", FEBRUARY, transaction_date="2024-01-13"),
        transaction("too late", FEBRUARY, transaction_date="2024-01-12"),
    ]
    totals_df = DailyFraudStream(warehouse).backfill(source_of(raw_transactions=rows))
    counts = collect_sorted_rows(
        totals_df, "transaction_date", "transactions", "late_transactions"
    )
    assert [(day.day, on_time, late) for day, on_time, late in counts] == [
        (12, 0, 1),
        (13, 1, 0),
        (20, 1, 0),
    ]
    assert collect_sorted_rows(
        warehouse.table(LATE_FACTS).read(), "transaction_id"
    ) == [("too late",)]


@pytest.mark.parametrize("day", [JANUARY, FEBRUARY])
def test_older_or_already_loaded_extract_date_raises_load_order_error(
    warehouse, tmp_path, day
):
    job = DimensionStream(warehouse, str(tmp_path))
    samples.write_table(tmp_path / "first.parquet", "raw_cards", [card("K1", FEBRUARY)])
    job.catch_up()
    samples.write_table(tmp_path / "second.parquet", "raw_cards", [card("K2", day)])
    with pytest.raises(StreamingQueryException, match="LoadOrderError"):
        job.catch_up()


@pytest.mark.parametrize(("kind", "tables"), SLICED_TABLES.items())
def test_single_row_batch_rewrites_only_affected_partition(
    warehouse, tmp_path, kind, tables
):
    def make_transaction(day, minute):
        return transaction(
            f"{day} {minute}",
            day,
            authorized_at=datetime(2024, day.month, 3, 12, minute),
        )

    def ingest_and_list_files(file_name, rows):
        samples.write_table(tmp_path / file_name, "raw_transactions", rows)
        kind(warehouse, str(tmp_path)).catch_up()
        return [set(warehouse.table(spec).read().inputFiles()) for spec in tables]

    files_before = ingest_and_list_files(
        "first.parquet",
        [
            make_transaction(day, minute)
            for day in (JANUARY, APRIL)
            for minute in range(3)
        ],
    )
    files_after = ingest_and_list_files("second.parquet", [make_transaction(APRIL, 9)])
    assert all(
        (len(old), len(new), len(old & new)) == (2, 2, 1)
        for old, new in zip(files_before, files_after)
    )
