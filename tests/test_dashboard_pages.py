"""Boundary tests for dashboard metrics, using small synthetic datasets and hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardmart.jobs import JOBS
from tests.comparison import collect_sorted_rows
from tests.samples import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    card,
    customer,
    merchant,
    transaction,
)

FLAGGED = {"fraud_score": "0.9"}
REVERTED_CUSTOMER_ROWS = [
    customer(),
    customer("C1", FEBRUARY, city="southby ", email=None),
    customer("C1", MARCH),
]


@pytest.fixture
def report(spark, source_of):
    """Return a job runner that takes payments, as overrides of the default transaction, and any other tables."""

    def run_job(job_name, payments=(), **tables):
        rows = [
            transaction(f"T{i}", **{"extract_date": APRIL, **overrides})
            for i, overrides in enumerate(payments)
        ]
        return JOBS[job_name](spark, source_of(raw_transactions=rows, **tables))

    return run_job


def fields_for_day(day, **overrides):
    return {"transaction_date": str(day), **overrides}


def test_quarters_sum_to_years_except_for_distinct_counts(report):
    payments = [
        fields_for_day("2023-09-30", amount="5000"),
        fields_for_day("2023-10-01", amount="4999"),
        fields_for_day("2024-01-01", customer_id="C2"),
    ]
    kpis = collect_sorted_rows(
        report("executive_kpis", payments),
        "period",
        "revenue",
        "high_value_count",
        "active_customers",
    )
    assert kpis == [
        ("2023", 9999, 1, 1),
        ("2023-Q3", 5000, 1, 1),
        ("2023-Q4", 4999, 0, 1),
        ("2024", 25, 0, 1),
        ("2024-Q1", 25, 0, 1),
        ("ALL", 10024, 1, 2),
    ]


def test_empty_month_is_zero_filled_and_next_month_growth_is_null(report):
    result_df = report(
        "revenue_trend",
        [
            fields_for_day("2023-11-30", amount="40"),
            fields_for_day("2024-01-01", amount="10"),
        ],
    )
    trend = collect_sorted_rows(
        result_df,
        "month_start",
        "revenue",
        "month_change",
        "month_growth",
        "revenue_ytd",
    )
    assert [row[1:] for row in trend] == [
        (40, None, None, 40),
        (0, -40, -1, 40),
        (10, 10, None, 10),
    ]


def test_trailing_rates_span_calendar_days(report):
    payments = [
        fields_for_day("2024-01-01", **FLAGGED),
        *(fields_for_day(date(2024, 1, day)) for day in (7, 8, 30, 31)),
    ]
    rates = collect_sorted_rows(
        report("fraud_rate_trend", payments), "transaction_date", "rate_7d", "rate_30d"
    )
    assert [row[1:] for row in rates] == [
        (1, 1),
        (1 / 2, 1 / 2),
        (0, 1 / 3),
        (0, 1 / 4),
        (0, 0),
    ]


def test_relocated_customer_counts_in_both_segments(report):
    payments = [
        {"extract_date": JANUARY},
        {"extract_date": FEBRUARY},
        {"extract_date": MARCH},
        {"customer_id": "C9"},
    ]
    result_df = report(
        "customer_segments", payments, raw_customers=REVERTED_CUSTOMER_ROWS
    )
    segments = collect_sorted_rows(
        result_df, "age_group", "city", "customers", "revenue_share"
    )
    assert segments == [
        ("Adult", "Northport", 1, 0.5),
        ("Adult", "Southby", 1, 0.25),
        ("Unknown", None, 1, 0.25),
    ]


def test_top_customers_breaks_ties_by_lowest_id(report):
    customer_ids = [f"C{i:02}" for i in range(22)]
    payments = [
        *({"customer_id": customer_id} for customer_id in [*customer_ids, "C21"]),
        {"customer_id": "unknown", "amount": "999"},
    ]
    result_df = report(
        "top_customers", payments, raw_customers=map(customer, customer_ids)
    )
    assert collect_sorted_rows(result_df, "place", "customer_id") == list(
        enumerate(["C21", *customer_ids[:19]], start=1)
    )


def test_tied_customers_get_equal_rfm_scores(report):
    days_and_amounts = {"A": (1, "10"), "B": (2, "10"), "C": (2, "20"), "D": (9, "30")}
    payments = [
        fields_for_day(date(2024, 1, day), customer_id=customer_id, amount=amount)
        for customer_id, (day, amount) in days_and_amounts.items()
    ]
    result_df = report("customer_value_scores", payments)
    scores = collect_sorted_rows(
        result_df,
        "customer_id",
        "recency_days",
        "recency_score",
        "frequency_score",
        "spend_score",
    )
    assert scores == [
        ("A", 8, 1, 1, 1),
        ("B", 7, 2, 1, 1),
        ("C", 7, 2, 1, 3),
        ("D", 0, 4, 1, 4),
    ]


def test_audit_trail_includes_untracked_changes_to_and_from_null(report):
    result_df = report("customer_audit_trail", raw_customers=REVERTED_CUSTOMER_ROWS)
    assert collect_sorted_rows(
        result_df,
        "changed_on",
        "attribute",
        "new_value",
        "is_tracked",
        "days_in_old_version",
    ) == [
        (FEBRUARY, "city", "Southby", True, 29),
        (FEBRUARY, "email", None, False, 29),
        (MARCH, "city", "Northport", True, 31),
        (MARCH, "email", "ada@example.test", False, 31),
    ]


def test_history_sample_excludes_single_version_customers(report):
    result_df = report(
        "customer_history_sample",
        raw_customers=[customer("C0"), *REVERTED_CUSTOMER_ROWS],
    )
    versions = collect_sorted_rows(result_df, "row_no", "customer_id", "record_status")
    assert versions == [(1, "C1", "Expired"), (2, "C1", "Expired"), (3, "C1", "Active")]


def test_net_relocations_subtract_reverse_flow(report):
    customers = [
        *REVERTED_CUSTOMER_ROWS,
        customer("C2"),
        customer("C2", APRIL, city="Southby"),
    ]
    flows = collect_sorted_rows(report("customer_relocations", raw_customers=customers))
    assert flows == [
        ("Northport", "Southby", 2, 2, 1, APRIL),
        ("Southby", "Northport", 1, 1, -1, MARCH),
    ]


def test_card_tier_lower_bound_is_inclusive(report):
    limits = {JANUARY: "49,999", FEBRUARY: "50,000", MARCH: "99,999", APRIL: "1,000"}
    result_df = report(
        "card_tier_moves",
        raw_cards=[
            card("K1", day, credit_limit=limit) for day, limit in limits.items()
        ],
    )
    transitions = collect_sorted_rows(
        result_df, "changed_on", "to_tier", "direction", "net_limit_change"
    )
    assert transitions == [
        (FEBRUARY, "Gold", "UP", 1),
        (MARCH, "Gold", "SAME", 49_999),
        (APRIL, "Silver", "DOWN", -98_999),
    ]


def test_snapshots_track_card_expiry_in_months_without_extracts(report):
    cards = [card(expiry_date="2024-02-29"), card("K1", APRIL, credit_limit="20,000")]
    result_df = report("card_portfolio_snapshots", raw_cards=cards)
    snapshots = collect_sorted_rows(
        result_df, "snapshot_date", "total_limit", "expired_cards"
    )
    assert snapshots == [
        (JANUARY, 10_000, 0),
        (FEBRUARY, 10_000, 0),
        (MARCH, 10_000, 1),
        (APRIL, 20_000, 0),
    ]


def test_spend_equal_to_available_credit_is_not_over_limit(report):
    payments = [
        fields_for_day("2023-12-01", amount="8000"),
        fields_for_day("2024-01-02", amount="8000"),
        fields_for_day("2024-01-03", amount="2000"),
    ]
    result_df = report("card_limit_usage", payments, raw_cards=[card()])
    assert collect_sorted_rows(result_df, "spend", "first_over_date", "over_limit") == [
        (10_000, date(2024, 1, 3), False)
    ]


def test_null_channel_is_distinct_from_all_channels_total(report):
    result_df = report(
        "fraud_patterns", [{"channel": None, **FLAGGED}, {}, {}, {}]
    ).filter("totalled IN (3, 7)")
    cells = collect_sorted_rows(
        result_df, "totalled", "channel", "transactions", "lift"
    )
    assert cells == [(3, "POS", 3, 0), (3, None, 1, 4), (7, None, 4, 1)]


def test_score_percentiles_are_not_interpolated(report):
    result_df = report(
        "risk_gauge",
        [{"fraud_score": score} for score in ("0", "0.25", "0.75", "3", None)],
    )
    gauge_rows = collect_sorted_rows(
        result_df,
        "is_total",
        "fraud_rate",
        "scored",
        "avg_score",
        "median_score",
        "p95_score",
    )
    assert gauge_rows == [(is_total, 0.2, 4, 1, 0.25, 3) for is_total in (False, True)]


def test_hour_and_weekday_use_authorization_timestamp(report):
    timestamps = [datetime(2024, 1, 14, 23, 59, 59), datetime(2024, 1, 15), None]
    result_df = report(
        "fraud_by_hour", [{"authorized_at": timestamp} for timestamp in timestamps]
    )
    hourly_rows = collect_sorted_rows(
        result_df, "day_name", "hour_of_day", "transactions"
    )
    assert len(hourly_rows) == 168 and [row for row in hourly_rows if row[2]] == [
        ("Monday", 0, 1),
        ("Sunday", 23, 1),
    ]


def test_threshold_sweep_does_not_flag_values_equal_to_threshold(report):
    reviews = [
        {
            "review_id": i,
            "transaction_id": f"T{i}",
            "reviewed_on": APRIL,
            "is_confirmed": not i,
        }
        for i in (0, 1)
    ]
    payments = [
        {"amount": "10000", "fraud_score": None},
        {"fraud_score": "0.80"},
        FLAGGED,
    ]
    result_df = report("fraud_threshold_sweep", payments, fraud_reviews=reviews)
    grid = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            result_df, "amount_limit", "score_limit", "true_pos", "false_pos"
        )
    }
    assert (len(grid), grid[10_000, Decimal("0.80")], grid[5_000, Decimal("0.75")]) == (
        63,
        (0, 0),
        (1, 1),
    )


def test_medium_spend_band_bounds_are_inclusive(report):
    result_df = report(
        "spend_category_mix",
        [{"amount": amount} for amount in ("99.99", "100", "500", "500.01", "5000")],
    )
    assert collect_sorted_rows(
        result_df, "low_count", "medium_count", "high_count", "high_value_share"
    ) == [(1, 2, 2, 0.2)]


def test_reclassification_effect_covers_90_days_before_and_after(report):
    amounts_by_offset = {-91: "1", -90: "2", -1: "4", 0: "8", 89: "16", 90: "32"}
    payments = [
        fields_for_day(JANUARY + timedelta(days), amount=amount)
        for days, amount in amounts_by_offset.items()
    ]
    merchants = [merchant("M1", date(2023, 6, 30)), merchant(risk_level="High")]
    result_df = report(
        "merchant_reclassification_effect", payments, raw_merchants=merchants
    )
    assert collect_sorted_rows(
        result_df, "changed_on", "revenue_before", "revenue_after"
    ) == [(JANUARY, 6, 24)]


def test_merchant_with_exactly_one_percent_share_is_heavy_hitter(report):
    payments = [
        {"merchant_id": merchant_id}
        for merchant_id in ["large"] * 296 + ["heavy"] * 3 + ["light"]
    ]
    assert collect_sorted_rows(report("approx_heavy_merchants", payments)) == [
        (2024, "heavy", 3, 300),
        (2024, "large", 296, 300),
    ]


def test_card_is_usable_on_expiry_date_and_not_checked_before_first_version(report):
    payments = [
        fields_for_day("2024-01-30", customer_id="C2"),
        fields_for_day(JANUARY, customer_id="C2"),
        fields_for_day("2024-02-10"),
        fields_for_day("2024-02-11"),
    ]
    result_df = report(
        "unusable_card_transactions",
        payments,
        raw_cards=[card(expiry_date="2024-02-10")],
    )
    assert collect_sorted_rows(
        result_df, "transaction_id", "was_expired", "wrong_holder"
    ) == [("T1", False, True), ("T3", True, False)]
