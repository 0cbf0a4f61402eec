"""Measures shared by all reports. Amounts are summed without currency conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cardmart.schemas import MONEY_TOTAL


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _value_where(value: Column | str, where: Column | None) -> Column:
    return _to_column(value) if where is None else F.when(where, _to_column(value))


def total(counts: Column | str, where: Column | None = None) -> Column:
    """Sum counts, returning 0 if there are none."""
    return F.coalesce(F.sum(_value_where(counts, where)), F.lit(0))


def money_total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts as an exact decimal, returning 0 if there are none."""
    return total(amount, where).cast(MONEY_TOTAL)


def transaction_count() -> Column:
    return F.count("*").alias("transactions")


def revenue() -> Column:
    return money_total("amount").alias("revenue")


def fraud_count() -> Column:
    """Count transactions flagged as fraud, ignoring null flags."""
    return F.count_if("is_fraud").alias("fraud_count")


def fraud_amount() -> Column:
    return money_total("amount", F.col("is_fraud")).alias("fraud_amount")


def transaction_measures() -> list[Column]:
    """Return the `transactions`, `revenue` and `fraud_count` aggregates for fact rows."""
    return [transaction_count(), revenue(), fraud_count()]


def rollup_transaction_measures() -> list[Column]:
    """Roll up `transactions`, `revenue` and `fraud_count` from rows pre-aggregated at a finer grain."""
    return [
        total("transactions").alias("transactions"),
        money_total("revenue").alias("revenue"),
        total("fraud_count").alias("fraud_count"),
    ]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null on division by zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def fraud_rate() -> Column:
    """Compute the fraction of flagged transactions from the `fraud_count` and `transactions` columns."""
    return ratio("fraud_count", "transactions").alias("fraud_rate")


def decimal_ratio(numerator: Column, count: Column, result_type: DecimalType) -> Column:
    """Return `numerator / count` as `result_type`, rounding half away from zero, or null if `count` is 0.

    Decimal division rounds to a limited scale, and double rounding can be off by one in the last
    digit. Integer division avoids this. The scale of `numerator` must not exceed that of `result_type`.
    """
    scale_factor = 10**result_type.scale
    unscaled = F.abs(numerator).cast(DecimalType(28, result_type.scale)) * scale_factor
    rounded = F.call_function("div", unscaled * 2 + count, F.when(count > 0, count * 2))
    return (
        F.when(numerator < 0, -rounded).otherwise(rounded).cast("decimal(20,0)")
        / scale_factor
    ).cast(result_type)
