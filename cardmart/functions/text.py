"""Normalize and parse source strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cardmart.functions.reuse import built_once
from cardmart.schemas import DATE, MONEY, SCORE

_SCIENTIFIC_NOTATION_PATTERN = (
    r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)[eE][+-]?\d++\s*+\z"
)
_ISO_DATE_PATTERN = r"\A\d\d\d\d-\d\d-\d\d\z"


@built_once
def empty_as_null(name: str) -> Column:
    return F.expr(f"if(`{name}` = '', NULL, `{name}`)")


def normalize_name(name: str) -> Column:
    """Trim spaces and capitalize each space-separated word: ` o'NEIL jr` becomes `O'neil Jr`."""
    return F.initcap(F.trim(name))


def normalize_code(name: str) -> Column:
    """Trim spaces and convert to uppercase."""
    return F.upper(F.trim(name))


def normalize_email(name: str) -> Column:
    """Trim spaces and convert to lowercase."""
    return F.lower(F.trim(name))


def parse_iso_date(name: str) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for invalid input."""
    return F.when(F.col(name).rlike(_ISO_DATE_PATTERN), F.col(name).try_cast(DATE))


def parse_money(name: str) -> Column:
    """Parse a signed amount to two decimal places. Commas in any position are treated as thousands separators."""
    return _safe_cast_number(F.replace(name, F.lit(",")), F.col(name), MONEY)


def score(name: str) -> Column:
    """Parse a score to two decimal places. Values containing a comma become null."""
    return _safe_cast_number(F.col(name), F.col(name), SCORE)


def _safe_cast_number(cleaned: Column, raw: Column, dtype: DecimalType) -> Column:
    """Cast `cleaned`, derived from `raw`, to `dtype`. The slow regex runs only when a direct cast is unsafe."""
    is_ascii = F.octet_length(raw) == F.length(raw)
    is_plain = is_ascii & ~raw.contains("e") & ~raw.contains("E")
    # Even try_cast hangs or throws on an exponent like -999999999, so check the magnitude as a double first.
    magnitude = F.abs(cleaned.try_cast("double"))
    bounded = F.when(magnitude < 10.0 ** -(dtype.scale + 1), F.lit("0")).when(
        magnitude < 10.0**dtype.precision, cleaned
    )
    return (
        F.when(is_plain, cleaned)
        .when(cleaned.rlike(_SCIENTIFIC_NOTATION_PATTERN), bounded)
        .try_cast(dtype)
    )
