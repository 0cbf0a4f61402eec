"""Edge case tests for column expressions. All malformed input is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cardmart.functions import csv_lines, dates, measures, rules, text
from tests.samples import make_df


@pytest.fixture
def assert_maps(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its expected value."""

    def check(expression, cases, schema="value string"):
        df = make_df(
            spark,
            schema,
            (inputs if isinstance(inputs, tuple) else (inputs,) for inputs in cases),
        )
        assert (
            dict(zip(cases, (row[0] for row in df.select(expression).collect())))
            == cases
        )

    return check


def test_parse_money_accepts_commas_signs_exponents_and_surrounding_whitespace(
    assert_maps,
):
    valid_cases = {
        "1,234.50": "1234.50",
        "1,2,3": "123",
        " -7\t": "-7",
        "+.5": "0.50",
        "1.25E3": "1250",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.0049": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    assert_maps(
        text.parse_money("value"),
        {raw: Decimal(expected) for raw, expected in valid_cases.items()},
    )


def test_parse_money_returns_null_for_malformed_or_overflowing_values(assert_maps):
    malformed = [
        None,
        "",
        " ",
        ",",
        "N/A",
        "VDR 5",
        "1 000",
        "5d",
        "NaN",
        "0x1F",
        "1e",
        "١٢",
    ]
    assert_maps(
        text.parse_money("value"),
        dict.fromkeys([*malformed, "9999999999999999.995", "1e400", "1e999999999"]),
    )


def test_score_accepts_any_exponent_unless_value_overflows(assert_maps):
    zero_cases = dict.fromkeys(
        ["1e-9999", "1e-10000", "-1e-999999999", "0e50", "0.0E+99999999999", "4.9e-3"],
        0,
    )
    boundary_cases = {
        "5e-3": Decimal("0.01"),
        "9.99994e2": Decimal("999.99"),
        "1e3": None,
    }
    assert_maps(text.score("value"), zero_cases | boundary_cases)


def test_score_rounds_to_two_decimals_and_rejects_commas(assert_maps):
    cases = {
        "0.805": Decimal("0.81"),
        "0.804": Decimal("0.80"),
        "-0.039": Decimal("-0.04"),
        "0,5": None,
        "9999": None,
    }
    assert_maps(text.score("value"), cases)


def test_parse_iso_date_accepts_only_strictly_valid_dates(assert_maps):
    malformed = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00:00:00",
        "2024",
        "0000-00-00",
    ]
    assert_maps(
        text.parse_iso_date("value"),
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(malformed)},
    )


def test_normalize_name_capitalises_only_space_separated_words(assert_maps):
    cases = {
        " o'NEIL jr ": "O'neil Jr",
        "KFC": "Kfc",
        "anne-MARIE": "Anne-marie",
        "élan\tX\t": "Élan\tx\t",
        "  ": "",
    }
    assert_maps(text.normalize_name("value"), {**cases, None: None})


def test_normalize_code_trims_spaces_but_not_tabs(assert_maps):
    assert_maps(
        text.normalize_code("value"),
        {" pos ": "POS", "travel\t": "TRAVEL\t", None: None},
    )


def test_age_groups(assert_maps):
    assert_maps(
        rules.age_group(F.col("age")),
        {24: "Youth", 25: "Adult", 45: "Adult", 46: "Senior"},
        "age int",
    )


def test_card_tiers(assert_maps):
    cases = {
        "0.01": "Silver",
        "49999.99": "Silver",
        "50000": "Gold",
        "99999.99": "Gold",
        "100000": "Platinum",
    }
    assert_maps(rules.card_tier(text.parse_money("value")), cases)


def test_available_credit_is_80_percent_rounded_to_cents(assert_maps):
    cases = {
        "10000": Decimal(8000),
        "0.01": Decimal("0.01"),
        "1234.56": Decimal("987.65"),
    }
    assert_maps(rules.available_credit(text.parse_money("value")), cases)


def test_merchant_segments(assert_maps):
    cases = {
        "TRAVEL": "Premium",
        "GAMBLING": "Risky",
        "TRAVEL\t": "Standard",
        None: "Standard",
    }
    assert_maps(rules.merchant_segment(F.col("value")), cases)


def test_spend_category_and_high_value_thresholds(assert_maps):
    cases = {
        "99.99": "Low Spend",
        "100": "Medium Spend",
        "500": "Medium Spend",
        "500.01": "High Spend",
    }
    assert_maps(rules.spend_category(text.parse_money("value")), cases)
    assert_maps(
        rules.is_high_value(text.parse_money("value")), {"4999.99": False, "5000": True}
    )


def test_fraud_flag_and_reason_handle_thresholds_and_null_scores(assert_maps):
    amount = text.parse_money("amount")
    score = text.score("score")
    cases = {
        ("10000", "0.804"): (False, None),
        ("10000", "0.805"): (True, "SCORE"),
        ("10000", None): (None, None),
        ("10000.01", None): (True, "AMOUNT"),
        ("10000.01", "0.9"): (True, "BOTH"),
    }
    flag_and_reason = F.struct(
        rules.is_fraud(amount, score), rules.fraud_reason(amount, score)
    )
    assert_maps(flag_and_reason, cases, "amount string, score string")


def test_calendar_attributes(assert_maps):
    friday = date(2023, 9, 29)
    sunday = date(2023, 10, 1)
    cases = {
        friday: (20230929, friday, 29, 9, 2023, 3, "Friday", False),
        sunday: (20231001, sunday, 1, 10, 2023, 4, "Sunday", True),
    }
    assert_maps(F.struct(*dates.calendar_attributes("day").values()), cases, "day date")


def test_clock_micros_ignores_daylight_saving(assert_maps, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(2024, 3, 10, 2, 30): 1_710_037_800_000_000,
    }
    assert_maps(dates.clock_micros("at"), cases, "at timestamp_ntz")


def test_decimal_ratio_rounds_half_away_from_zero_without_double_rounding(assert_maps):
    cases = {
        (1, 8): Decimal("0.13"),
        (-1, 8): Decimal("-0.13"),
        (4_999_999_999, 10**12): Decimal(0),
        (1, 0): None,
    }
    assert_maps(
        measures.decimal_ratio(F.col("sum"), F.col("n"), DecimalType(5, 2)),
        cases,
        "sum bigint, n bigint",
    )


def test_csv_fields_are_split_outside_quotes_and_unescaped(assert_maps):
    cases = {
        'a, b ,,""': ["a", " b ", None, None],
        '"1,200","say \\"so\\", then","back\\\\",plain\\,': [
            "1,200",
            'say "so", then',
            "back\\",
            "plain\\",
            None,
        ],
        f'"{"x" * 100_000}"': ["x" * 100_000],
    }
    assert_maps(
        F.transform(csv_lines.split_fields(F.col("value")), csv_lines.field_value),
        cases,
    )
