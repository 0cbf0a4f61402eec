"""Source row builders for tests. All people, cards, merchants and malformed values are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmart.operators.small_tables import create_local_df
from cardmart.schemas import RAW_TABLES, SOURCE_TABLES
from cardmart.sources.partner_files import EXPECTED_HEADER

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)
APRIL = date(2024, 4, 30)


def customer(
    customer_id: str | None = "C1", extract_date: date = JANUARY, **changes: str | None
) -> dict:
    defaults = {
        "full_name": "Ada Quill",
        "gender": "F",
        "city": "Northport",
        "country": "Vardia",
        "email": "ada@example.test",
        "date_of_birth": "1990-05-17",
    }
    return {
        "customer_id": customer_id,
        "extract_date": extract_date,
        **defaults,
        **changes,
    }


def card(
    card_id: str | None = "K1", extract_date: date = JANUARY, **changes: str | None
) -> dict:
    defaults = {
        "customer_id": "C1",
        "card_type": "Classic",
        "card_status": "Active",
        "credit_limit": "10,000",
        "expiry_date": "2030-01-31",
    }
    return {"card_id": card_id, "extract_date": extract_date, **defaults, **changes}


def merchant(
    merchant_id: str | None = "M1", extract_date: date = JANUARY, **changes: str | None
) -> dict:
    defaults = {
        "merchant_name": "Corner Shop",
        "merchant_category": "Retail",
        "city": "Northport",
        "country": "Vardia",
        "risk_level": "Low",
    }
    return {
        "merchant_id": merchant_id,
        "extract_date": extract_date,
        **defaults,
        **changes,
    }


def transaction(
    transaction_id: str | None = "T1", extract_date: date = JANUARY, **changes: object
) -> dict:
    defaults = {
        "customer_id": "C1",
        "card_id": "K1",
        "merchant_id": "M1",
        "amount": "25.00",
        "currency": "VDR",
        "transaction_type": "Purchase",
        "channel": "POS",
        "fraud_score": "0.100",
        "transaction_date": "2024-01-15",
        "source_file_name": "gateway.csv",
        "authorized_at": datetime(2024, 1, 15, 12),
    }
    return {
        "transaction_id": transaction_id,
        "extract_date": extract_date,
        **defaults,
        **changes,
    }


def file_lines(file_name: str, *lines: str, first_line: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first_line)
    ]


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    )


def make_raw_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, rows, SOURCE_TABLES[table])


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_TABLES[table])), path
    )


def write_source(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to `folder`. Omitted tables are written empty."""
    for name in SOURCE_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


_EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " padded ",
    "tab\t",
    'say "so", then',
    "back\\slash\\",
    "two\r\nlines",
    "#7",
    "é東🙂",
)
_EDGE_CASE_NUMBERS = (
    "0",
    "-0.004",
    "0.005",
    "+1e3",
    " 1,2,3.455\t",
    ".5",
    "7.",
    "9" * 16,
    "9" * 17,
    "1e400",
    "NaN",
    "1.2.3",
)
_EDGE_CASE_DATES = (
    "2023-02-29",
    "2024-02-29",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05 ",
    "2019-12-31",
    "2999-01-01",
    "2024",
)
_EDGE_CASE_VALUES = {
    **dict.fromkeys(
        ("amount", "fraud_score", "credit_limit"), (None, "", *_EDGE_CASE_NUMBERS)
    ),
    **dict.fromkeys(
        ("transaction_date", "date_of_birth", "expiry_date"),
        (None, "", *_EDGE_CASE_DATES),
    ),
    "authorized_at": (
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30),
    ),
}


def _inject_dirty_data(rows: list[dict], rng: random.Random) -> list[dict]:
    """Duplicate rows within and across extracts, and replace some values with edge cases or other rows' values."""
    extract_dates = sorted({row["extract_date"] for row in rows})
    duplicates = rng.choices(rows, k=len(rows) // 4)
    dirty_rows = [dict(row) for row in rows] + [
        {**row, "extract_date": rng.choice(extract_dates)} for row in duplicates
    ]
    for row in dirty_rows:
        for column in row:
            if column != "extract_date" and rng.random() < 0.06:
                row[column] = rng.choice(
                    [
                        rng.choice(_EDGE_CASE_VALUES.get(column, _EDGE_CASE_TEXTS)),
                        rng.choice(rows)[column],
                    ]
                )
    return dirty_rows + dirty_rows[::17]


def _inject_card_skew(transactions: list[dict], rng: random.Random) -> list[dict]:
    """Reassign a third of the transactions to one card, with few distinct amounts and many tied timestamps."""
    hot_key = {column: transactions[0][column] for column in ("customer_id", "card_id")}
    for row in transactions[::3]:
        row.update(hot_key, amount=rng.choice(["12.50", "40", "-40", "10,500"]))
        row["authorized_at"] = datetime(2024, 1, 3) + timedelta(
            minutes=10 * rng.randrange(900)
        )
    return transactions


def write_dirty_copy(source_dir: str, folder: Path) -> str:
    """Write a copy of a source with injected dirty data, a skewed card key and an extract of only rejected rows."""
    rng = random.Random(11)
    tables = {name: read_rows(source_dir, name) for name in SOURCE_TABLES}
    tables["raw_transactions"] = _inject_card_skew(tables["raw_transactions"], rng)
    tables.update({name: _inject_dirty_data(tables[name], rng) for name in RAW_TABLES})

    rejected_extract_date = min(
        row["extract_date"] for row in tables["raw_cards"]
    ) + timedelta(days=45)
    tables["raw_cards"].append(
        card(extract_date=rejected_extract_date, credit_limit="0")
    )
    tables["raw_merchants"].append(merchant(None, rejected_extract_date))

    reviews = tables["fraud_reviews"]
    next_review_id = max(review["review_id"] for review in reviews) + 1
    for review_id, review in enumerate(reviews[::3], next_review_id):
        reviews.append(
            {
                **review,
                "review_id": review_id,
                "is_confirmed": rng.choice([True, False, None]),
            }
        )

    record = 'T9,C9,K9,M9,"1,200.50",VDR,"say \\"so\\"", POS ,"",2024-01-05,back\\slash'
    bom_header = f"\N{BYTE ORDER MARK}{EXPECTED_HEADER}\r"
    tables["landing_lines"] += [
        *file_lines(
            "ragged.csv",
            bom_header,
            record,
            f"{record}\r",
            f"{record},",
            "T8",
            " \r",
            ",",
        ),
        *file_lines("header_only.csv", EXPECTED_HEADER),
        *file_lines("lost_header.csv", EXPECTED_HEADER, record, first_line=2),
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return write_source(folder, **tables)
