"""Tests for silver-layer cleansing rules and rejection reasons."""

from datetime import date
from decimal import Decimal

from cardmart.plans.cleansing import (
    CARDS,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
    cleanse,
    keep_first_deliveries,
)
from cardmart.quality.reconciliation import with_rejection_reason
from tests.comparison import collect_sorted_rows
from tests.samples import (
    FEBRUARY,
    JANUARY,
    MARCH,
    card,
    customer,
    merchant,
    make_raw_df,
    transaction,
)


def cleanse_rows(spark, entity, rows):
    return cleanse(make_raw_df(spark, entity.raw_table, rows), entity)


def test_customers_require_name_and_age_18_to_100_in_extract_year(spark):
    rows = [
        customer(f"C{age}", date_of_birth=f"{JANUARY.year - age}-12-31")
        for age in (17, 18, 100, 101)
    ]
    rows += [
        customer("unnamed", full_name=""),
        customer("blank", full_name="  "),
        customer(None),
        customer(""),
    ]
    valid_rows = collect_sorted_rows(
        cleanse_rows(spark, CUSTOMERS, rows), "customer_id", "age"
    )
    assert valid_rows == [("C100", 100), ("C18", 18), ("blank", 34)]


def test_flags_are_null_when_source_value_is_missing(spark):
    customers = [
        customer("a", email=" A@B "),
        customer("b", email="nobody"),
        customer("c", email=""),
    ]
    assert collect_sorted_rows(
        cleanse_rows(spark, CUSTOMERS, customers), "email", "is_valid_email"
    ) == [
        ("a@b", True),
        ("nobody", False),
        (None, None),
    ]
    merchants = [merchant("a", risk_level=" high"), merchant("b", risk_level=None)]
    assert collect_sorted_rows(
        cleanse_rows(spark, MERCHANTS, merchants), "merchant_id", "is_high_risk"
    ) == [("a", True), ("b", None)]


def test_card_is_expired_only_after_expiry_date(spark):
    rows = [
        card("a", expiry_date="2024-01-30"),
        card("b", expiry_date="2024-01-31"),
        card("c", expiry_date="01/24"),
    ]
    assert collect_sorted_rows(
        cleanse_rows(spark, CARDS, rows), "card_id", "is_expired"
    ) == [("a", True), ("b", False), ("c", None)]


def test_deduplication_keeps_lowest_raw_string_with_missing_values_last(spark):
    rows = [transaction(amount=amount) for amount in ("", "9.00", None, "10.00")] + [
        transaction("T1 ", amount="-3")
    ]
    assert collect_sorted_rows(
        cleanse_rows(spark, TRANSACTIONS, rows), "transaction_id", "amount"
    ) == [
        ("T1", Decimal(10)),
        ("T1 ", Decimal(3)),
    ]


def test_deduplication_runs_after_id_checks_and_before_value_validation(spark):
    rows = [
        transaction("lost", amount="0"),
        transaction("lost", amount="5"),
        transaction("kept", customer_id="A", card_id=""),
        transaction("kept"),
    ]
    assert collect_sorted_rows(
        cleanse_rows(spark, TRANSACTIONS, rows), "transaction_id", "customer_id"
    ) == [("kept", "C1")]


def test_facts_keep_first_valid_delivery(spark):
    rows = [
        transaction("T1", extract_date, transaction_date="2024-02-01")
        for extract_date in (MARCH, JANUARY, FEBRUARY)
    ]
    facts_df = keep_first_deliveries(cleanse_rows(spark, TRANSACTIONS, rows))
    assert collect_sorted_rows(facts_df, "extract_date", "transaction_date") == [
        (FEBRUARY, date(2024, 2, 1))
    ]


def test_rejected_rows_get_first_matching_reason(spark):
    rows = [
        transaction("a", merchant_id=None, amount="x"),
        *[transaction("b", amount="0.004", transaction_date="soon")] * 2,
        transaction("c", transaction_date="soon"),
        transaction("d", transaction_date="2024-02-01"),
        transaction("e"),
    ]
    result_df = with_rejection_reason(
        make_raw_df(spark, "raw_transactions", rows), TRANSACTIONS
    )
    assert collect_sorted_rows(result_df, "record_id", "reason") == [
        ("a", "MISSING_ID"),
        ("b", "BAD_AMOUNT"),
        ("b", "DUPLICATE"),
        ("c", "BAD_DATE"),
        ("d", "FUTURE_DATE"),
        ("e", None),
    ]
    assert (
        '"transaction_date":"soon"'
        in result_df.filter("record_id = 'c'").first().raw_values
    )
