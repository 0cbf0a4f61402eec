"""Test report boundary conditions on small synthetic datasets against hand-calculated results."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardmart.detection.cards import card_hold_backtest, dormant_card_wakeups
from cardmart.detection.repeats import duplicate_charges
from cardmart.plans.silver import silver_partner_transactions
from cardmart.quality.monitoring import arrival_delays, fraud_score_drift
from cardmart.quality.reconciliation import correction_impact
from cardmart.reports.cards import card_holder_timeline
from cardmart.reports.currencies import revenue_in_home_currency
from cardmart.reports.customers import customer_cohort_retention
from cardmart.reports.fraud import (
    fraud_score_power,
    fraud_summary,
    high_risk_transactions,
    review_outcomes,
)
from cardmart.reports.hindsight import star_then_and_now
from cardmart.reports.merchants import (
    merchant_performance,
    misrated_merchants,
    weekend_trend,
)
from cardmart.sources.partner_files import EXPECTED_HEADER
from tests.comparison import collect_sorted_rows
from tests.samples import (
    FEBRUARY,
    JANUARY,
    MARCH,
    card,
    customer,
    file_lines,
    merchant,
    transaction,
)


def make_reviews(*verdicts):
    """Build review records from (transaction ID, day of January, verdict) tuples."""
    return [
        {
            "review_id": n,
            "transaction_id": txn_id,
            "reviewed_on": date(2024, 1, day),
            "is_confirmed": verdict,
        }
        for n, (txn_id, day, verdict) in enumerate(verdicts)
    ]


def test_flags_transactions_only_above_thresholds(spark, source_of):
    values = [("10,000.00", "0.804"), ("10,000.01", "0"), ("-5", "0.805"), ("1", None)]
    rows = [
        transaction(f"T{n}", amount=amount, fraud_score=score)
        for n, (amount, score) in enumerate(values)
    ]
    source_dir = source_of(
        raw_transactions=rows, raw_merchants=[merchant(risk_level=" high")]
    )
    assert [float(metric) for metric in fraud_summary(spark, source_dir).first()] == [
        4,
        2,
        50,
        10005.01,
        0.5367,
    ]
    assert collect_sorted_rows(
        high_risk_transactions(spark, source_dir), "transaction_id"
    ) == [("T1",), ("T2",)]


def test_merchants_with_equal_revenue_share_a_rank(spark, source_of):
    amounts = {"A": "40", "B": "40", "C": "20", "unlisted": "99"}
    rows = [
        transaction(merchant_id, merchant_id=merchant_id, amount=amount)
        for merchant_id, amount in amounts.items()
    ]
    result_df = merchant_performance(
        spark, source_of(raw_transactions=rows, raw_merchants=map(merchant, "ABCD"))
    )
    ranks = collect_sorted_rows(
        result_df, "merchant_id", "category_rank", "category_share"
    )
    assert ranks == [("A", 1, 0.4), ("B", 1, 0.4), ("C", 3, 0.2), ("D", 4, 0)]


def test_weekend_revenue_is_averaged_over_trading_days(spark, source_of):
    rows = [
        transaction(f"T{n}", transaction_date=f"2024-01-{day}")
        for n, day in enumerate([12, 13, 14, 14, 15])
    ]
    result_df = weekend_trend(spark, source_of(raw_transactions=rows))
    assert collect_sorted_rows(
        result_df, "is_weekend", "trading_days", "revenue_per_day"
    ) == [(False, 2, 25), (True, 2, 37.5)]


def test_misrated_merchants_must_meet_evidence_threshold(spark, source_of):
    # The risk level's flag rate is 9%, or 0.9 expected flags in ten transactions. Five flags score 4.47, four 2.87.
    flags = {
        "five": [True] * 5 + [False] * 5,
        "four": [True] * 4 + [False] * 6,
        "none": [False] * 80,
    }
    rows = [
        transaction(
            f"{merchant_id}{n}", merchant_id=merchant_id, fraud_score=str(int(flag))
        )
        for merchant_id in flags
        for n, flag in enumerate(flags[merchant_id])
    ]
    (result,) = misrated_merchants(
        spark, source_of(raw_transactions=rows, raw_merchants=map(merchant, flags))
    ).collect()
    assert (result.merchant_id, round(result.evidence, 2)) == ("five", 4.47)


def test_currency_conversion_uses_latest_valid_rate_and_rounds_per_transaction(
    spark, source_of
):
    quotes = [
        (10, "OSK", "9"),
        (10, " osk ", "0.5"),
        (11, "OSK", "0"),
        (20, "OSK", "2"),
        (1, "VDR", "7"),
    ]
    rates = [
        {
            "rate_id": n,
            "rate_date": date(2024, 1, day),
            "currency": currency,
            "rate": Decimal(rate),
        }
        for n, (day, currency, rate) in enumerate(quotes)
    ]
    payments = [
        (9, "OSK", "0"),
        (10, "OSK", "0"),
        (19, "OSK", "1"),
        (20, "OSK", "0"),
        (20, "VDR", "0"),
        (20, None, "1"),
    ]
    rows = [
        transaction(
            f"T{n}",
            amount="1.01",
            transaction_date=f"2024-01-{day:02}",
            currency=currency,
            fraud_score=score,
        )
        for n, (day, currency, score) in enumerate(payments)
    ]
    result_df = revenue_in_home_currency(
        spark, source_of(raw_transactions=rows, exchange_rates=rates)
    )
    assert [" ".join(map(str, row)) for row in collect_sorted_rows(result_df)] == [
        "2024-01-01 False OSK 4 1 4.04 3.04 0.51",
        "2024-01-01 False VDR 1 0 1.01 1.01 0.00",
        "2024-01-01 False None 1 1 1.01 0.00 0.00",
        "2024-01-01 True None 6 2 None 4.05 0.51",
    ]


def test_city_change_reattributes_earlier_transactions_only_in_current_view(
    spark, source_of
):
    rows = [
        transaction(),
        transaction("T2", FEBRUARY, amount="20000"),
        transaction("T3", customer_id="late"),
    ]
    customers = [
        customer(),
        customer("C1", FEBRUARY, city="Southby"),
        customer("late", FEBRUARY),
    ]
    result_df = star_then_and_now(
        spark, source_of(raw_transactions=rows, raw_customers=customers)
    )
    assert [row[2:] for row in collect_sorted_rows(result_df) if row[0] == "city"] == [
        ("Northport", 1, 25, 0, 0, 0, 0),
        ("Southby", 1, 20000, 1, 2, 20025, 1),
        (None, 1, 25, 0, 1, 25, 0),
    ]


def test_duplicate_charges_match_reference_implementation(spark, source_of):
    rng = random.Random(3)
    max_gap = timedelta(minutes=10)
    gaps = [
        timedelta(0),
        timedelta(minutes=4),
        max_gap,
        max_gap + timedelta(microseconds=1),
        timedelta(days=1),
    ]
    rows = []
    purchases_by_currency = defaultdict(list)
    for number in rng.sample(range(600), 600):
        currency = rng.choice(["VDR", "OSK", None])
        timestamp = max(
            purchases_by_currency[currency], default=[datetime(1969, 12, 30)]
        )[0] + rng.choice(gaps)
        purchases_by_currency[currency].append((timestamp, f"T{number}"))
        rows.append(
            transaction(
                f"T{number}",
                currency=currency,
                authorized_at=timestamp,
                transaction_type=" purchase",
            )
        )

    expected = []
    for purchases in purchases_by_currency.values():
        chain = []
        for timestamp, txn_id in sorted(purchases):
            chain = (
                [*chain, (timestamp, txn_id)]
                if chain and timestamp - chain[-1][0] <= max_gap
                else [(timestamp, txn_id)]
            )
            if len(chain) > 1:
                expected.append((txn_id, *chain[0], len(chain) - 1))

    redelivered = [{**row, "extract_date": FEBRUARY} for row in rows[:50]]
    refunds = [
        {**row, "transaction_id": f"R{n}", "transaction_type": "Refund"}
        for n, row in enumerate(rows[:50])
    ]
    source_dir = source_of(
        raw_transactions=rows[::2] + refunds,
        daily_transactions=rows[1::2] + redelivered,
    )
    result_df = duplicate_charges(spark, source_dir)
    assert collect_sorted_rows(
        result_df, "transaction_id", "original_at", "original_id", "repeat_no"
    ) == sorted(expected)


def test_arrival_delays_count_missed_loads_on_or_after_transaction_date(
    spark, source_of
):
    arrivals = [
        (JANUARY, "01-31"),
        (FEBRUARY, "01-31"),
        (FEBRUARY, "02-01"),
        (MARCH, "01-02"),
    ]
    rows = [
        transaction(f"T{n}", extract_date, transaction_date=f"2024-{day}")
        for n, (extract_date, day) in enumerate(arrivals)
    ]
    result_df = arrival_delays(
        spark, source_of(raw_transactions=[*rows, transaction("T0", MARCH)])
    )
    assert collect_sorted_rows(
        result_df, "extract_date", "loads_missed", "transactions", "share_of_load"
    ) == [
        (JANUARY, 0, 1, 1),
        (FEBRUARY, 0, 1, 0.5),
        (FEBRUARY, 1, 1, 0.5),
        (MARCH, 2, 1, 1),
    ]


def test_score_drift_baseline_is_previous_twelve_months(spark, source_of):
    scores = {"2020-12": "0.5", "2022-01": "0.09", "2023-01": "0", "2024-01": "0.1"}
    rows = [
        transaction(month, transaction_date=f"{month}-01", fraud_score=score)
        for month, score in scores.items()
    ]
    result_df = fraud_score_drift(spark, source_of(raw_transactions=rows))
    # Two of the eleven smoothed bins swap proportions: 1.5/6.5 and 0.5/6.5.
    expected_psi = pytest.approx(2 / 6.5 * math.log(3))
    shifts = [
        row[1:] for row in collect_sorted_rows(result_df, "month_start", "psi", "shift")
    ]
    assert shifts == [(None, None), (None, None), (0, "NONE"), (expected_psi, "LARGE")]


def test_confirmed_verdict_overrides_cleared_and_open_case_counts_as_reviewed(
    spark, source_of
):
    rows = [transaction(txn_id, amount="20000") for txn_id in "ABCD"]
    reviews = make_reviews(
        ("A", 16, False),
        ("A", 30, True),
        ("B", 17, False),
        ("C", 21, None),
        ("unknown", 16, True),
    )
    result_df = review_outcomes(
        spark, source_of(raw_transactions=rows, fraud_reviews=reviews)
    )
    assert collect_sorted_rows(result_df) == [
        (date(2024, 1, 1), "AMOUNT", 4, 3, 1, 1, 20000, 3, 0.75, 0.5)
    ]


def test_auc_counts_tied_scores_as_half(spark, source_of):
    cases = {
        "A": ("0.9", True),
        "B": ("0.5", True),
        "C": ("0.5", False),
        "D": ("0.1", False),
        "E": ("1.01", False),
    }
    rows = [
        transaction(txn_id, fraud_score=score) for txn_id, (score, _) in cases.items()
    ]
    reviews = make_reviews(
        *((txn_id, 20, verdict) for txn_id, (_, verdict) in cases.items())
    )
    result_df = fraud_score_power(
        spark, source_of(raw_transactions=rows, fraud_reviews=reviews)
    )
    assert collect_sorted_rows(result_df, "confirmed", "cleared", "auc") == [
        (2, 2, 3.5 / 4)
    ]


def test_customer_cohort_is_first_active_quarter(spark, source_of):
    activity = [
        ("A", "03-31"),
        ("B", "01-01"),
        ("A", "04-01"),
        ("A", "06-30"),
        ("C", "04-01"),
        ("B", "10-01"),
    ]
    rows = [
        transaction(
            customer_id + day, customer_id=customer_id, transaction_date=f"2023-{day}"
        )
        for customer_id, day in activity
    ]
    result_df = customer_cohort_retention(spark, source_of(raw_transactions=rows))
    assert collect_sorted_rows(
        result_df, "cohort_start", "quarters_later", "revenue", "retention"
    ) == [
        (date(2023, 1, 1), 0, 50, 1),
        (date(2023, 1, 1), 1, 50, 0.5),
        (date(2023, 1, 1), 3, 25, 0.5),
        (date(2023, 4, 1), 0, 25, 1),
    ]


def test_dormant_card_reactivation_requires_180_idle_days(spark, source_of):
    rows = [
        transaction(
            f"{idle_days}-{days_ago}",
            card_id=f"K{idle_days}",
            transaction_date=str(JANUARY - timedelta(days=days_ago)),
        )
        for idle_days in (179, 180)
        for days_ago in (0, idle_days)
    ]
    assert collect_sorted_rows(
        dormant_card_wakeups(spark, source_of(raw_transactions=rows))
    ) == [("K180", JANUARY, 180, 1, 25, 0)]


def test_card_hold_window_is_start_exclusive_and_end_inclusive(spark, source_of):
    flagged = transaction("flag", amount="20000")
    offsets = {
        "1": timedelta(0),
        "2": timedelta(microseconds=1),
        "4": timedelta(days=1),
        "8": timedelta(1, 0, 1),
    }
    rows = [
        transaction(
            amount, amount=amount, authorized_at=flagged["authorized_at"] + offset
        )
        for amount, offset in offsets.items()
    ]
    other_card = {**rows[1], "transaction_id": "other", "card_id": "K2"}
    result_df = card_hold_backtest(
        spark, source_of(raw_transactions=[flagged, other_card, *rows])
    )
    assert collect_sorted_rows(result_df) == [(date(2024, 1, 1), 1, 2, 0, 6, 0)]


def test_only_latest_correction_applies_and_can_change_transaction_month(
    spark, source_of
):
    corrections = [
        transaction("T1", FEBRUARY, amount="1"),
        transaction("T1", MARCH, amount="20000", transaction_date="2024-02-01"),
    ]
    result_df = correction_impact(
        spark,
        source_of(raw_transactions=[transaction(), transaction("T2"), *corrections]),
    )
    assert collect_sorted_rows(result_df) == [
        (date(2024, 1, 1), 2, 1, 50, 25, 0, 0, 1),
        (date(2024, 2, 1), 0, 1, 0, 20000, 0, 1, -1),
    ]


def test_timeline_interval_ends_when_card_or_holder_changes(spark, source_of):
    customers = [customer(), customer("C1", FEBRUARY, city="Southby")]
    cards = [card(), card("K1", MARCH, credit_limit="50,000")]
    result_df = card_holder_timeline(
        spark, source_of(raw_customers=customers, raw_cards=cards)
    )
    assert collect_sorted_rows(
        result_df, "start_date", "end_date", "city", "card_tier"
    ) == [
        (JANUARY, FEBRUARY, "Northport", "Silver"),
        (FEBRUARY, MARCH, "Southby", "Silver"),
        (MARCH, None, "Southby", "Gold"),
    ]


def test_silver_keeps_only_well_formed_valid_rows_from_accepted_partner_files(
    spark, source_of
):
    def make_line(txn_id, amount):
        return f"{txn_id},C1,K1,M1,{amount},VDR,Purchase,POS,0.1,2024-01-15,gateway.csv"

    accepted = file_lines(
        "a.csv",
        EXPECTED_HEADER,
        make_line("good", '"-1,200.50"'),
        make_line("zero", 0),
        make_line("ragged", "1,2"),
    )
    rejected = file_lines("b.csv", make_line("first", 5), make_line("second", 5))
    result_df = silver_partner_transactions(
        spark, source_of(landing_lines=accepted + rejected)
    )
    assert collect_sorted_rows(result_df, "transaction_id", "amount") == [
        ("good", 1200.5)
    ]
