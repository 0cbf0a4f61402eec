"""The issuer's business rules. A flag is null when the value it depends on is unknown."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.schemas import MONEY

# Cardholder age limits and age group boundaries, in years.
MIN_AGE = 18
FIRST_ADULT_AGE = 25
LAST_ADULT_AGE = 45
MAX_AGE = 100

# Card tiers from lowest to highest, with the minimum credit limit for each.
CARD_TIERS = {"Silver": 0, "Gold": 50_000, "Platinum": 100_000}
AVAILABLE_SHARE_OF_LIMIT = 0.8

# Merchant categories that map to a non-default segment.
MERCHANT_SEGMENTS = {"TRAVEL": "Premium", "GAMBLING": "Risky"}
DEFAULT_MERCHANT_SEGMENT = "Standard"
HIGH_RISK_LEVEL = "HIGH"

# Spend band boundaries and fraud rule thresholds.
SPEND_BANDS = {"low": "Low Spend", "medium": "Medium Spend", "high": "High Spend"}
MEDIUM_SPEND_MIN = 100
MEDIUM_SPEND_MAX = 500
HIGH_VALUE_THRESHOLD = 5_000
FRAUD_AMOUNT_THRESHOLD = 10_000
FRAUD_SCORE_THRESHOLD = Decimal("0.80")

IN_PERSON_CHANNELS = ("POS", "ATM")
REMOTE_CHANNELS = ("ONLINE", "MOBILE")


def age(date_of_birth: Column, today: Column) -> Column:
    """Return the age as a difference of calendar years, so it increments on January 1 for everyone."""
    return F.year(today) - F.year(date_of_birth)


def age_group(age_years: Column) -> Column:
    return (
        F.when(age_years > LAST_ADULT_AGE, "Senior")
        .when(age_years >= FIRST_ADULT_AGE, "Adult")
        .otherwise("Youth")
    )


def is_valid_email(email: Column) -> Column:
    return email.contains("@")


def card_tier(credit_limit: Column) -> Column:
    """Return the highest tier the credit limit qualifies for."""
    return F.coalesce(
        *(
            F.when(credit_limit >= min_limit, tier)
            for tier, min_limit in reversed(CARD_TIERS.items())
        )
    )


def tier_level(tier: Column) -> Column:
    """Return the tier's rank, starting at 1 for the lowest tier."""
    return F.array_position(F.array(*map(F.lit, CARD_TIERS)), tier)


def available_credit(credit_limit: Column) -> Column:
    """Return the available share of the credit limit, computed in double precision and rounded to cents."""
    return (credit_limit.cast("double") * AVAILABLE_SHARE_OF_LIMIT).cast(MONEY)


def merchant_segment(category: Column) -> Column:
    segment_cases = (
        F.when(category == name, segment) for name, segment in MERCHANT_SEGMENTS.items()
    )
    return F.coalesce(*segment_cases, F.lit(DEFAULT_MERCHANT_SEGMENT))


def is_fraud(amount: Column, fraud_score: Column) -> Column:
    """Flag an amount or score above its threshold. A null score gives null unless the amount triggers the flag."""
    return (amount > FRAUD_AMOUNT_THRESHOLD) | (fraud_score > FRAUD_SCORE_THRESHOLD)


def fraud_reason(amount: Column, fraud_score: Column) -> Column:
    """Return which fraud thresholds were exceeded: AMOUNT, SCORE, BOTH, or null for neither."""
    is_high_amount = amount > FRAUD_AMOUNT_THRESHOLD
    is_high_score = fraud_score > FRAUD_SCORE_THRESHOLD
    return (
        F.when(is_high_amount & is_high_score, "BOTH")
        .when(is_high_amount, "AMOUNT")
        .when(is_high_score, "SCORE")
    )


def is_score_in_range(fraud_score: Column) -> Column:
    return fraud_score.between(0, 1)


def spend_category(amount: Column) -> Column:
    return (
        F.when(amount > MEDIUM_SPEND_MAX, SPEND_BANDS["high"])
        .when(amount >= MEDIUM_SPEND_MIN, SPEND_BANDS["medium"])
        .otherwise(SPEND_BANDS["low"])
    )


def is_high_value(amount: Column) -> Column:
    return amount >= HIGH_VALUE_THRESHOLD
