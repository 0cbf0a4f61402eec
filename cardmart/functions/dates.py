"""Date and timestamp expressions that are independent of the locale and session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.functions.reuse import built_once

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


@built_once
def date_key(day: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday index (Monday = 0)."""
    return F.array(*map(F.lit, DAY_NAMES))[weekday]


def day_name(day: Column | str) -> Column:
    return weekday_name(F.weekday(day))


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= DAY_NAMES.index("Saturday")


@built_once
def calendar_attributes(name: str) -> dict[str, Column]:
    """Derive the date dimension columns from the date column `name`."""
    return {
        "date_key": date_key(name),
        "full_date": F.col(name),
        "day": F.dayofmonth(name),
        "month": F.month(name),
        "year": F.year(name),
        "quarter": F.quarter(name),
        "week_day": day_name(name),
        "is_weekend": is_weekend(name),
    }


def month_number(day: Column | str) -> Column:
    """Return a month index that is continuous across years, for month differences and sequences."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


@built_once
def clock_micros(name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch microseconds, unaffected by daylight saving time."""
    elapsed = F.col(name) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")


def period_start(micros: Column, period_micros: int) -> Column:
    """Round a `clock_micros` value down to a multiple of `period_micros`."""
    return micros - F.pmod(micros, F.lit(period_micros))
