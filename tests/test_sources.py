"""Test bronze ingestion, partner files and CSV exports. All edge-case and malformed input is synthetic."""

from datetime import UTC, datetime

import pytest

from cardmart.errors import SourceLayoutError
from cardmart.plans.bronze import (
    PARTNER_TRANSACTIONS,
    REJECTED_FILES,
    bronze_merchants,
    load_partner_files,
)
from cardmart.schemas import STRING, build_schema
from cardmart.sources.csv_export import CsvExportSource
from cardmart.sources.partner_files import EXPECTED_HEADER, read_file_lines
from tests.comparison import collect_sorted_rows
from tests.samples import JANUARY, card, file_lines, merchant, make_raw_df

SPECIAL_CHARACTERS = (
    '"',
    "\\",
    ",",
    "\r",
    "\n",
    " ",
    "\t",
    "#",
    "\0",
    "\N{BYTE ORDER MARK}",
    "🙂",
    "a",
    "",
)


def test_bronze_is_overwritten_and_records_load_timestamp(spark, warehouse, source_of):
    source_dir = source_of(
        raw_merchants=[merchant(load_date="yesterday"), merchant(None)]
    )
    bronze_merchants(spark, source_dir, warehouse)
    bronze_df = bronze_merchants(
        spark, source_dir, warehouse, datetime(2030, 1, 1, tzinfo=UTC)
    )
    assert collect_sorted_rows(bronze_df, "merchant_id", "load_date") == [
        ("M1", datetime(2030, 1, 1)),
        (None, datetime(2030, 1, 1)),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    files = {
        "large.csv": [f"line {number}\r" for number in range(600)],
        "small.csv": ["first", "", "third"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), newline="")
    expected = [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, start=1)
    ]
    assert collect_sorted_rows(read_file_lines(spark, str(tmp_path))) == expected


def test_header_mismatch_quarantines_entire_partner_file(spark, warehouse):
    reversed_header = ",".join(reversed(EXPECTED_HEADER.split(",")))
    lines = [
        *file_lines(
            "good",
            EXPECTED_HEADER,
            "T1" + "," * 10,
            "T2",
            "T3" + "," * 11,
            "  ",
            'T4,"never closed',
        ),
        *file_lines("swapped", reversed_header, "T5"),
        *file_lines("headless", "T6"),
    ]
    load_partner_files(warehouse, make_raw_df(spark, "landing_lines", lines))
    accepted = collect_sorted_rows(
        warehouse.table(PARTNER_TRANSACTIONS).read(), "transaction_id", "is_malformed"
    )
    assert accepted == [("T1", False), ("T2", True), ("T3", True), ("T4", True)]
    rejected = collect_sorted_rows(
        warehouse.table(REJECTED_FILES).read(), "file_name", "line_no", "header_status"
    )
    assert rejected == [
        ("headless", 1, "INVALID"),
        ("swapped", 1, "REORDERED"),
        ("swapped", 2, "REORDERED"),
    ]


def test_export_column_matching_ignores_order_case_and_underscores(spark, tmp_path):
    header = "CreditLimit,CardID,customer_id,CARDTYPE,CardStatus,ExpiryDate"
    (tmp_path / "cards.csv").write_text(f'{header}\n"1,000",K1,C1,""\n')
    (tmp_path / "merchants.csv").write_text("MerchantID,City\nM1,Northport\n")
    source = CsvExportSource(spark, str(tmp_path), JANUARY)
    assert source.has("raw_cards") and not source.has("raw_customers")
    assert collect_sorted_rows(source.read("raw_cards")) == [
        ("K1", "C1", None, None, "1,000", None, JANUARY)
    ]
    with pytest.raises(SourceLayoutError, match="merchant_name"):
        source.read("raw_merchants")
