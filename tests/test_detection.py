"""Boundary tests for detection rules, using small sets of synthetic transactions."""

from datetime import date, datetime, timedelta

import pytest

from cardmart.detection.cards import (
    card_city_hops,
    card_hold_backtest,
    card_velocity_alerts,
)
from cardmart.detection.networks import customer_identity_groups, fraud_rings
from cardmart.detection.spending import (
    amount_outliers,
    common_purchase_points,
    refund_matching,
)
from tests.comparison import collect_sorted_rows
from tests.samples import customer, merchant, transaction

START = datetime(2021, 6, 1, 12)


def make_transaction_at(transaction_id, days=0, seconds=0.0, **overrides):
    authorized_at = START + timedelta(days, seconds)
    return transaction(
        transaction_id,
        transaction_date=str(authorized_at.date()),
        authorized_at=authorized_at,
        **overrides,
    )


@pytest.fixture
def run(spark, source_of):
    return lambda job, transactions, **tables: job(
        spark, source_of(raw_transactions=transactions, **tables)
    )


def test_ten_minute_velocity_window_includes_ties_and_both_bounds(run):
    rows = [
        make_transaction_at("a"),
        make_transaction_at("b", seconds=600),
        make_transaction_at("c", seconds=600),
        make_transaction_at("d", seconds=1200.000001),
    ]
    assert collect_sorted_rows(
        run(card_velocity_alerts, rows), "transaction_id", "span_count"
    ) == [("b", 3), ("c", 3)]


def test_city_hops_ignore_remote_payments_and_gaps_over_one_hour(run):
    rows = [
        make_transaction_at("home"),
        make_transaction_at("online", seconds=60, merchant_id="M2", channel="Online"),
        make_transaction_at("away", seconds=3600, merchant_id="M2"),
        make_transaction_at("back", seconds=7200.5),
    ]
    hops_df = run(
        card_city_hops, rows, raw_merchants=[merchant(), merchant("M2", city="southby")]
    )
    assert collect_sorted_rows(hops_df) == [
        ("away", "K1", "Southby", "home", "Northport", 3600)
    ]


def test_card_hold_starts_after_fraud_flag_and_lasts_one_day(run):
    rows = [
        make_transaction_at("flag", fraud_score="0.9"),
        make_transaction_at("tied"),
        make_transaction_at("held", 1, amount="7"),
        make_transaction_at("free", 1, seconds=1),
    ]
    assert collect_sorted_rows(run(card_hold_backtest, rows)) == [
        (date(2021, 6, 1), 1, 1, 0, 7, 0)
    ]


def test_outlier_exceeds_five_times_mean_of_previous_365_days(run):
    rows = [make_transaction_at(f"usual {i}", amount="10") for i in range(5)]
    rows += [
        make_transaction_at("equal", 365, amount="50"),
        make_transaction_at("above", 365, amount="50.01"),
        make_transaction_at("forgotten", 366, amount="9000"),
    ]
    assert collect_sorted_rows(
        run(amount_outliers, rows), "transaction_id", "history_count"
    ) == [("above", 5)]


def test_common_purchase_point_requires_three_cards_with_fraud_1_to_30_days_later(run):
    rows = [
        make_transaction_at(f"visit {days}", card_id=f"K{days}")
        for days in (0, 1, 15, 30, 31)
    ]
    rows += [
        make_transaction_at(f"fraud {days}", days, card_id=f"K{days}", fraud_score="1")
        for days in (0, 1, 15, 30, 31)
    ]
    assert collect_sorted_rows(run(common_purchase_points, rows)) == [
        ("M1", 5, 3, 3, 0.6)
    ]


def test_refund_matches_latest_purchase_within_60_days(run):
    rows = [
        make_transaction_at("P9", -1),
        make_transaction_at("P1"),
        make_transaction_at("P2"),
        make_transaction_at("other amount", 1, amount="26"),
    ]
    rows += [
        make_transaction_at(f"R{days}", days, amount="-25", transaction_type=" refund ")
        for days in (-2, 0, 60, 61)
    ]
    matches = collect_sorted_rows(
        run(refund_matching, rows), "transaction_id", "purchase_id"
    )
    assert matches == [("R-2", None), ("R0", "P2"), ("R60", "P2"), ("R61", None)]


def test_fraud_rings_require_repeated_fraud_and_distinguish_card_and_merchant_ids(run):
    edges = [("A", "B"), ("B", "C"), ("C", "C")] * 2 + [("A", "C")]
    rows = [
        make_transaction_at(
            f"T{i}", card_id=card_id, merchant_id=merchant_id, fraud_score="1"
        )
        for i, (card_id, merchant_id) in enumerate(edges)
    ]
    assert collect_sorted_rows(
        run(fraud_rings, rows),
        "member_type",
        "member_id",
        "ring_id",
        "ring_fraud_amount",
    ) == [
        ("card", "A", "A", 50),
        ("card", "B", "B", 100),
        ("card", "C", "B", 100),
        ("merchant", "B", "A", 50),
        ("merchant", "C", "B", 100),
    ]


def test_identity_groups_link_transitively_on_both_match_keys_and_ignore_placeholders(
    run,
):
    customers = [
        customer(f"ten {i}", full_name=f"Ten {i}", email="ten@example.test")
        for i in range(10)
    ]
    customers += [
        customer(f"many {i}", full_name=" ", email="none@example.test")
        for i in range(11)
    ]
    customers.append(customer("namesake", full_name=" TEN 3", email=None))
    groups = collect_sorted_rows(
        run(customer_identity_groups, [], raw_customers=customers),
        "group_id",
        "group_size",
    )
    assert set(groups) == {("namesake", 11), *((f"many {i}", 1) for i in range(11))}
