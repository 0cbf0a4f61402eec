"""Check definitions for the warehouse audit, grouped by section."""

from cardmart.functions.rules import MAX_AGE, MIN_AGE
from cardmart.operators.checks import Check, repeated_key, surplus_rows
from cardmart.plans.cleansing import CARDS, CUSTOMERS, ENTITIES, MERCHANTS, TRANSACTIONS
from cardmart.plans.dimensions import CARD, CUSTOMER, DIMENSIONS, MERCHANT
from cardmart.schemas import (
    DIM_DATE,
    FACT_TRANSACTIONS,
    GOLD_TABLES,
    LAYER_TABLES,
    TableSpec,
)

ROW_COUNT_SECTION = "layer_row_counts"
LEGACY_HISTORY_TABLE = "legacy_customer_history"

# Message appended to the violation count of a failed check, by section.
FAILURE_MESSAGES = {
    "null_keys": "nulls found",
    "duplicate_keys": "duplicates found",
    "invalid_values": "invalid records",
    "unmatched_keys": "unmatched keys",
    "scd2_integrity": "violations",
    "dangling_keys": "dangling keys",
}


def _null_key_check(table: TableSpec, column: str) -> Check:
    return Check("null_keys", table.full_name, column, f"{column} IS NULL")


def _duplicate_key_check(table: TableSpec, column: str) -> Check:
    return Check(
        "duplicate_keys", table.full_name, column, key=column, penalty=surplus_rows
    )


def _invalid_value_check(table: TableSpec, name: str, condition: str) -> Check:
    return Check("invalid_values", table.full_name, name, condition)


def _dangling_key_check(dimension: TableSpec) -> Check:
    fact_table_name = FACT_TRANSACTIONS.full_name
    key = dimension.key
    return Check(
        "dangling_keys",
        fact_table_name,
        key,
        f"{key} IS NOT NULL",
        key=key,
        missing_from=dimension.full_name,
    )


def _single_current_version_check(table_name: str, natural_key: str) -> Check:
    return Check(
        "scd2_integrity",
        table_name,
        "one_active",
        "is_current",
        key=natural_key,
        penalty=repeated_key,
    )


def _end_date_checks(table_name: str) -> tuple[Check, Check]:
    return (
        Check(
            "scd2_integrity",
            table_name,
            "expired_has_end",
            "NOT is_current AND end_date IS NULL",
        ),
        Check(
            "scd2_integrity",
            table_name,
            "active_has_no_end",
            "is_current AND end_date IS NOT NULL",
        ),
    )


ROW_COUNT_CHECKS = tuple(
    Check(ROW_COUNT_SECTION, table.full_name, "row_count") for table in LAYER_TABLES
)
NULL_KEY_CHECKS = (
    *(_null_key_check(entity.bronze, entity.natural_id) for entity in ENTITIES),
    *(
        _null_key_check(entity.silver, entity.natural_id)
        for entity in (CUSTOMERS, CARDS, TRANSACTIONS)
    ),
)
DUPLICATE_KEY_CHECKS = (
    *(_duplicate_key_check(entity.silver, entity.natural_id) for entity in ENTITIES),
    _duplicate_key_check(FACT_TRANSACTIONS, TRANSACTIONS.natural_id),
)
INVALID_VALUE_CHECKS = (
    _invalid_value_check(
        CUSTOMERS.silver, "age_range", f"age NOT BETWEEN {MIN_AGE} AND {MAX_AGE}"
    ),
    _invalid_value_check(CUSTOMERS.silver, "valid_email", "is_valid_email IS NOT TRUE"),
    _invalid_value_check(
        CARDS.silver, "credit_limit_positive", "(credit_limit > 0) IS NOT TRUE"
    ),
    _invalid_value_check(
        TRANSACTIONS.silver, "amount_positive", "(amount > 0) IS NOT TRUE"
    ),
    _invalid_value_check(
        TRANSACTIONS.silver, "fraud_score_range", "fraud_score NOT BETWEEN 0 AND 1"
    ),
    _invalid_value_check(
        TRANSACTIONS.silver, "future_dates", "transaction_date > extract_date"
    ),
)
UNMATCHED_KEY_CHECKS = tuple(
    Check("unmatched_keys", FACT_TRANSACTIONS.full_name, key, f"{key} IS NULL")
    for key in (*(dimension.key for dimension in DIMENSIONS), DIM_DATE.key)
)
SCD2_INTEGRITY_CHECKS = (
    *(
        _single_current_version_check(dimension.table.full_name, dimension.natural_id)
        for dimension in DIMENSIONS
    ),
    *_end_date_checks(CUSTOMER.table.full_name),
)

# The 27 checks that run after every load.
STANDARD_CHECKS = (
    NULL_KEY_CHECKS
    + DUPLICATE_KEY_CHECKS
    + INVALID_VALUE_CHECKS
    + UNMATCHED_KEY_CHECKS
    + SCD2_INTEGRITY_CHECKS
)
FULL_AUDIT_CHECKS = ROW_COUNT_CHECKS + STANDARD_CHECKS

BRONZE_DUPLICATE_KEY_CHECKS = tuple(
    _duplicate_key_check(entity.bronze, entity.natural_id) for entity in ENTITIES
)
RECORDED_CHECKS = FULL_AUDIT_CHECKS + BRONZE_DUPLICATE_KEY_CHECKS
LEGACY_SCD2_INTEGRITY_CHECKS = (
    _single_current_version_check(LEGACY_HISTORY_TABLE, CUSTOMER.natural_id),
    *_end_date_checks(LEGACY_HISTORY_TABLE),
)

DANGLING_KEY_CHECKS = tuple(
    map(_dangling_key_check, (*(dimension.table for dimension in DIMENSIONS), DIM_DATE))
)

# Checks beyond the standard set, for a thorough audit of a stored warehouse.
EXTENDED_CHECKS = (
    *DANGLING_KEY_CHECKS,
    _null_key_check(MERCHANTS.silver, MERCHANTS.natural_id),
    *(_duplicate_key_check(table, table.key) for table in GOLD_TABLES),
    *_end_date_checks(CARD.table.full_name),
    *_end_date_checks(MERCHANT.table.full_name),
)
