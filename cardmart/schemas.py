"""Schemas for the source extracts and the bronze, silver and gold tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
SCORE = DecimalType(5, 2)
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `schemas` followed by `columns`."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def without(schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields removed."""
    return StructType([field for field in schema if field.name not in names])


def get_string_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in schema if field.dataType == STRING]


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a warehouse table.

    Attributes:
        key: Surrogate key column. Its maximum value is recorded on each write.
        sorted_by: Sort column within each file, which enables data skipping for filters on it.
        bucketed_by: ID column to bucket by, so that joins on it do not shuffle the table.
        lineage: Extra columns stored in the files for loads and reports, but not exposed in the SQL table.
    """

    layer: str
    name: str
    schema: StructType
    key: str | None = None
    sorted_by: str | None = None
    bucketed_by: str | None = None
    lineage: StructType | None = None

    @property
    def full_name(self) -> str:
        return f"{self.layer}_{self.name}"


RAW_CUSTOMERS = build_schema(
    customer_id=STRING,
    full_name=STRING,
    gender=STRING,
    city=STRING,
    country=STRING,
    email=STRING,
    date_of_birth=STRING,
    extract_date=DATE,
)
RAW_CARDS = build_schema(
    card_id=STRING,
    customer_id=STRING,
    card_type=STRING,
    card_status=STRING,
    credit_limit=STRING,
    expiry_date=STRING,
    extract_date=DATE,
)
RAW_MERCHANTS = build_schema(
    merchant_id=STRING,
    merchant_name=STRING,
    merchant_category=STRING,
    city=STRING,
    country=STRING,
    risk_level=STRING,
    load_date=STRING,
    extract_date=DATE,
)
GATEWAY_FIELDS = build_schema(
    transaction_id=STRING,
    customer_id=STRING,
    card_id=STRING,
    merchant_id=STRING,
    amount=STRING,
    currency=STRING,
    transaction_type=STRING,
    channel=STRING,
    fraud_score=STRING,
    transaction_date=STRING,
    source_file_name=STRING,
)
RAW_TRANSACTIONS = build_schema(
    GATEWAY_FIELDS, authorized_at=TIMESTAMP_NTZ, extract_date=DATE
)

RAW_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_cards": RAW_CARDS,
    "raw_merchants": RAW_MERCHANTS,
    "raw_transactions": RAW_TRANSACTIONS,
}

VALIDITY_FIELDS = build_schema(start_date=DATE, end_date=DATE, is_current=BOOLEAN)
FILE_LINES = build_schema(file_name=STRING, line_no=BIGINT, line_text=STRING)
LEGACY_CUSTOMERS = build_schema(
    build_schema(
        customer_key=BIGINT,
        customer_id=STRING,
        full_name=STRING,
        gender=STRING,
        city=STRING,
        email=STRING,
        age=INT,
    ),
    VALIDITY_FIELDS,
)

SOURCE_TABLES = {
    **RAW_TABLES,
    "daily_transactions": RAW_TRANSACTIONS,
    "exchange_rates": build_schema(
        rate_id=BIGINT, rate_date=DATE, currency=STRING, rate=DecimalType(18, 6)
    ),
    "landing_lines": FILE_LINES,
    "legacy_customer_history": LEGACY_CUSTOMERS,
    "fraud_reviews": build_schema(
        review_id=BIGINT, transaction_id=STRING, reviewed_on=DATE, is_confirmed=BOOLEAN
    ),
    "ingest_sources": build_schema(
        source_id=BIGINT, source_table=STRING, target_table=STRING, is_enabled=BOOLEAN
    ),
    "quality_rules": build_schema(
        rule_id=BIGINT,
        table_name=STRING,
        column_name=STRING,
        rule_kind=STRING,
        min_value=MONEY,
        max_value=MONEY,
        required_text=STRING,
    ),
}


def make_bronze_spec(name: str, raw_schema: StructType) -> TableSpec:
    """Build a bronze spec from the source columns plus a `load_date` timestamp, dropping any source `load_date`."""
    return TableSpec(
        "bronze",
        name,
        build_schema(without(raw_schema, "load_date"), load_date=TIMESTAMP),
    )


BRONZE_CUSTOMERS = make_bronze_spec("customers", RAW_CUSTOMERS)
BRONZE_CARDS = make_bronze_spec("cards", RAW_CARDS)
BRONZE_MERCHANTS = make_bronze_spec("merchants", RAW_MERCHANTS)
BRONZE_TRANSACTIONS = make_bronze_spec("transactions", RAW_TRANSACTIONS)

_EXTRACT_FIELDS = build_schema(extract_date=DATE)
_CUSTOMER_FIELDS = build_schema(
    select_fields(
        RAW_CUSTOMERS, "customer_id", "full_name", "gender", "city", "country", "email"
    ),
    date_of_birth=DATE,
    age=INT,
    age_group=STRING,
    is_valid_email=BOOLEAN,
)
_CARD_BASE_FIELDS = select_fields(
    RAW_CARDS, "card_id", "customer_id", "card_type", "card_status"
)
_CARD_DERIVED_FIELDS = build_schema(
    card_tier=STRING, is_expired=BOOLEAN, available_credit=MONEY
)
_MERCHANT_FIELDS = build_schema(
    select_fields(
        RAW_MERCHANTS,
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "city",
        "country",
        "risk_level",
    ),
    is_high_risk=BOOLEAN,
    merchant_segment=STRING,
)
_PAYMENT_FIELDS = build_schema(
    amount=MONEY,
    currency=STRING,
    transaction_type=STRING,
    channel=STRING,
    fraud_score=SCORE,
)
_PAYMENT_DERIVED_FIELDS = build_schema(
    is_fraud=BOOLEAN,
    spend_category=STRING,
    high_value_indicator=BOOLEAN,
    transaction_hour=INT,
    day_name=STRING,
)
_CALENDAR_FIELDS = build_schema(
    date_key=INT,
    full_date=DATE,
    day=INT,
    month=INT,
    year=INT,
    quarter=INT,
    week_day=STRING,
    is_weekend=BOOLEAN,
)

SILVER_CUSTOMERS = TableSpec(
    "silver", "customers", build_schema(_EXTRACT_FIELDS, _CUSTOMER_FIELDS)
)
SILVER_CARDS = TableSpec(
    "silver",
    "cards",
    build_schema(
        _EXTRACT_FIELDS,
        _CARD_BASE_FIELDS,
        build_schema(credit_limit=MONEY, expiry_date=DATE),
        _CARD_DERIVED_FIELDS,
    ),
)
SILVER_MERCHANTS = TableSpec(
    "silver", "merchants", build_schema(_EXTRACT_FIELDS, _MERCHANT_FIELDS)
)
SILVER_TRANSACTIONS = TableSpec(
    "silver",
    "transactions",
    build_schema(
        _EXTRACT_FIELDS,
        select_fields(
            RAW_TRANSACTIONS, "transaction_id", "customer_id", "card_id", "merchant_id"
        ),
        _PAYMENT_FIELDS,
        build_schema(
            transaction_date=DATE, source_file_name=STRING, authorized_at=TIMESTAMP_NTZ
        ),
        _PAYMENT_DERIVED_FIELDS,
    ),
)
SILVER_DATES = TableSpec(
    "silver", "dates", build_schema(_EXTRACT_FIELDS, _CALENDAR_FIELDS)
)

DIM_CUSTOMER = TableSpec(
    "gold",
    "dim_customer",
    build_schema(build_schema(customer_key=BIGINT), _CUSTOMER_FIELDS, VALIDITY_FIELDS),
    key="customer_key",
)
DIM_CARD = TableSpec(
    "gold",
    "dim_card",
    build_schema(
        build_schema(card_key=BIGINT),
        _CARD_BASE_FIELDS,
        build_schema(expiry_date=STRING, credit_limit=MONEY),
        _CARD_DERIVED_FIELDS,
        VALIDITY_FIELDS,
    ),
    key="card_key",
)
DIM_MERCHANT = TableSpec(
    "gold",
    "dim_merchant",
    build_schema(build_schema(merchant_key=BIGINT), _MERCHANT_FIELDS, VALIDITY_FIELDS),
    key="merchant_key",
)
DIM_DATE = TableSpec("gold", "dim_date", _CALENDAR_FIELDS, key="date_key")
FACT_TRANSACTIONS = TableSpec(
    "gold",
    "fact_transactions",
    build_schema(
        build_schema(
            transaction_key=BIGINT,
            customer_key=BIGINT,
            card_key=BIGINT,
            merchant_key=BIGINT,
        ),
        build_schema(date_key=INT, transaction_id=STRING),
        _PAYMENT_FIELDS,
        _PAYMENT_DERIVED_FIELDS,
        source_file_name=STRING,
    ),
    key="transaction_key",
    sorted_by="date_key",
    # Keep the natural keys: an unmatched dimension lookup leaves a null surrogate key, but reports still need the ID.
    lineage=select_fields(
        SILVER_TRANSACTIONS.schema,
        *(
            "extract_date",
            "customer_id",
            "card_id",
            "merchant_id",
            "transaction_date",
            "authorized_at",
        ),
    ),
)

BRONZE_TABLES = (BRONZE_CUSTOMERS, BRONZE_CARDS, BRONZE_MERCHANTS, BRONZE_TRANSACTIONS)
SILVER_TABLES = (
    SILVER_CUSTOMERS,
    SILVER_CARDS,
    SILVER_MERCHANTS,
    SILVER_TRANSACTIONS,
    SILVER_DATES,
)
GOLD_TABLES = (DIM_CUSTOMER, DIM_CARD, DIM_MERCHANT, DIM_DATE, FACT_TRANSACTIONS)
LAYER_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES
