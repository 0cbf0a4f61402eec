"""Cleansing rules for each raw table.

The order of steps affects the result. Rows with missing ids are dropped first. The rest are
deduplicated by extract and exact id, ordered by their raw text. Only the retained row is parsed and
validated, so if it is invalid the id is dropped from that extract even if a discarded duplicate was valid.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart import schemas
from cardmart.functions import dates, rules, text
from cardmart.functions.logic import is_true
from cardmart.functions.reuse import built_once
from cardmart.operators.dedup import keep_first_per_key, deduplicate_small_groups
from cardmart.operators.sieve import split_possible_duplicates
from cardmart.schemas import TableSpec

ColumnMap = dict[str, Column]


@dataclass(frozen=True)
class Entity:
    """A source table and the rules that transform it to silver.

    Attributes:
        required_ids: columns a row must have; the first identifies it within an extract.
        parsed: typed columns needed for validation.
        faults: reject conditions on the parsed row, keyed by reason, in order of precedence.
        derived: the remaining standardised and derived columns of a valid row.
        trailing: the last raw columns, if no rule reads them. Dropping them does not affect other columns.
    """

    bronze: TableSpec
    silver: TableSpec
    required_ids: tuple[str, ...]
    derived: Callable[[], ColumnMap]
    parsed: Callable[[], ColumnMap] = dict
    faults: Callable[[], ColumnMap] = dict
    trailing: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.bronze.name}"

    @property
    def natural_id(self) -> str:
        return self.required_ids[0]

    @property
    def row_key(self) -> list[str]:
        return ["extract_date", self.natural_id]

    def has_ids(self) -> Column:
        return F.expr(
            " AND ".join(
                f"{name} IS NOT NULL AND {name} <> ''" for name in self.required_ids
            )
        )

    def tie_breakers(self, raw_df: DataFrame) -> list[str]:
        """Return the deduplication sort columns: all non-key columns that reach silver, in table order."""
        return [
            name
            for name in raw_df.columns
            if name in self.silver.schema.names and name not in self.row_key
        ]

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the parsed columns.

        They are produced by a single-row generator, which blocks predicate pushdown. Spark would
        otherwise inline the parsing into every filter on them and evaluate it several times per row.
        """
        if not self.parsed():
            return df
        passthrough_columns = (
            f"`{name}`" for name in df.columns if name not in self.parsed()
        )
        return df.withColumn("_parsed", self._parsed_once()).selectExpr(
            *passthrough_columns, "_parsed.*"
        )

    @built_once
    def _parsed_once(self) -> Column:
        return F.explode(
            F.array(
                F.struct(*(value.alias(name) for name, value in self.parsed().items()))
            )
        )

    @built_once
    def fault(self) -> Column:
        """Return the reject reason for a parsed row, or null if it is valid."""
        reasons = (
            F.when(condition, reason) for reason, condition in self.faults().items()
        )
        return F.coalesce(*reasons, F.lit(None).cast("string"))


@built_once
def _parse_customer_columns() -> ColumnMap:
    birth_date = text.parse_iso_date("date_of_birth")
    return {
        "date_of_birth": birth_date,
        "age": rules.age(birth_date, F.col("extract_date")),
    }


@built_once
def _customer_reject_rules() -> ColumnMap:
    return {
        "BAD_BIRTH_DATE": F.col("date_of_birth").isNull(),
        "AGE_OUT_OF_RANGE": ~F.col("age").between(rules.MIN_AGE, rules.MAX_AGE),
        "MISSING_NAME": F.col("full_name").isNull(),
    }


@built_once
def _derive_customer_columns() -> ColumnMap:
    return {
        **{
            name: text.normalize_name(name) for name in ("full_name", "city", "country")
        },
        "gender": text.normalize_code("gender"),
        "email": text.normalize_email("email"),
        "age_group": rules.age_group(F.col("age")),
        "is_valid_email": rules.is_valid_email(F.col("email")),
    }


@built_once
def _parse_card_columns() -> ColumnMap:
    return {"credit_limit": text.parse_money("credit_limit")}


@built_once
def _card_reject_rules() -> ColumnMap:
    return {"BAD_LIMIT": ~is_true(F.col("credit_limit") > 0)}


@built_once
def _derive_card_columns() -> ColumnMap:
    expiry_date = text.parse_iso_date("expiry_date")
    credit_limit = F.col("credit_limit")
    return {
        **{name: text.normalize_code(name) for name in ("card_type", "card_status")},
        "expiry_date": expiry_date,
        "card_tier": rules.card_tier(credit_limit),
        "is_expired": expiry_date < F.col("extract_date"),
        "available_credit": rules.available_credit(credit_limit),
    }


@built_once
def _derive_merchant_columns() -> ColumnMap:
    category = text.normalize_code("merchant_category")
    risk_level = text.normalize_code("risk_level")
    return {
        **{
            name: text.normalize_name(name)
            for name in ("merchant_name", "city", "country")
        },
        "merchant_category": category,
        "risk_level": risk_level,
        "is_high_risk": risk_level == rules.HIGH_RISK_LEVEL,
        "merchant_segment": rules.merchant_segment(category),
    }


@built_once
def _parse_transaction_columns() -> ColumnMap:
    return {
        "amount": F.abs(text.parse_money("amount")),
        "transaction_date": text.parse_iso_date("transaction_date"),
    }


@built_once
def _transaction_reject_rules() -> ColumnMap:
    return {
        "BAD_AMOUNT": ~is_true(F.col("amount") > 0),
        "BAD_DATE": F.col("transaction_date").isNull(),
        "FUTURE_DATE": F.col("transaction_date") > F.col("extract_date"),
    }


@built_once
def _derive_transaction_columns() -> ColumnMap:
    amount = F.col("amount")
    fraud_score = text.score("fraud_score")
    return {
        **{name: text.normalize_code(name) for name in ("currency", "channel")},
        "fraud_score": fraud_score,
        "is_fraud": rules.is_fraud(amount, fraud_score),
        "spend_category": rules.spend_category(amount),
        "high_value_indicator": rules.is_high_value(amount),
        # transaction_date has no time component. The actual hour is in authorized_at.
        "transaction_hour": F.lit(0),
        "day_name": dates.day_name("transaction_date"),
    }


CUSTOMERS = Entity(
    schemas.BRONZE_CUSTOMERS,
    schemas.SILVER_CUSTOMERS,
    required_ids=("customer_id",),
    parsed=_parse_customer_columns,
    faults=_customer_reject_rules,
    derived=_derive_customer_columns,
)
CARDS = Entity(
    schemas.BRONZE_CARDS,
    schemas.SILVER_CARDS,
    required_ids=("card_id", "customer_id"),
    parsed=_parse_card_columns,
    faults=_card_reject_rules,
    derived=_derive_card_columns,
)
MERCHANTS = Entity(
    schemas.BRONZE_MERCHANTS,
    schemas.SILVER_MERCHANTS,
    required_ids=("merchant_id",),
    derived=_derive_merchant_columns,
)
TRANSACTIONS = Entity(
    schemas.BRONZE_TRANSACTIONS,
    schemas.SILVER_TRANSACTIONS,
    required_ids=("transaction_id", "customer_id", "card_id", "merchant_id"),
    parsed=_parse_transaction_columns,
    faults=_transaction_reject_rules,
    derived=_derive_transaction_columns,
    trailing=("source_file_name", "authorized_at"),
)
ENTITIES = (CUSTOMERS, CARDS, MERCHANTS, TRANSACTIONS)


def nullify_empty_strings(raw_df: DataFrame) -> DataFrame:
    """Convert empty strings to null, as a CSV round trip does."""
    return raw_df.withColumns(
        {
            name: text.empty_as_null(name)
            for name in schemas.get_string_columns(raw_df.schema)
        }
    )


def deduplicate_and_parse(
    raw_df: DataFrame, entity: Entity, from_files: bool = False
) -> DataFrame:
    """Return one row per extract and id, parsed but not yet validated."""
    with_ids_df = nullify_empty_strings(raw_df.filter(entity.has_ids()))
    order_by = entity.tie_breakers(raw_df)
    if not from_files:
        return entity.parse(keep_first_per_key(with_ids_df, entity.row_key, order_by))
    possible_duplicates_df, unique_df = split_possible_duplicates(
        with_ids_df, entity.row_key
    )
    return entity.parse(
        unique_df.unionByName(
            keep_first_per_key(possible_duplicates_df, entity.row_key, order_by)
        )
    )


def cleanse(
    raw_df: DataFrame,
    entity: Entity,
    columns: Collection[str] | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Transform raw or bronze rows from any number of extracts to silver, each as of its extract date.

    Deduplication compares every column, which prevents column pruning. Pass the `columns` needed
    besides the id and the extract date to keep unused ones out of the shuffle.
    With `from_files`, the input is identical on every read, so only possible duplicates are sorted and shuffled.
    """
    if columns is None:
        return _validate_and_derive(
            deduplicate_and_parse(raw_df, entity, from_files), entity
        )
    unused_columns = takewhile(
        lambda name: name not in columns, reversed(entity.trailing)
    )
    silver_df = cleanse(raw_df.drop(*unused_columns), entity, from_files=from_files)
    return silver_df.selectExpr(
        *(
            name
            for name in silver_df.columns
            if name in columns or name in entity.row_key
        )
    )


def cleanse_without_dedup(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Apply the `cleanse` rules but keep every valid row per id. Needs no shuffle and supports streaming."""
    return _validate_and_derive(
        entity.parse(nullify_empty_strings(raw_df.filter(entity.has_ids()))), entity
    )


def _validate_and_derive(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    valid_df = parsed_df.filter(entity.fault().isNull()).withColumns(entity.derived())
    return valid_df.selectExpr(
        *(name for name in entity.silver.schema.names if name in valid_df.columns)
    )


def build_calendar(transactions_df: DataFrame) -> DataFrame:
    """Return calendar attributes for each distinct silver transaction date in each extract."""
    dates_df = transactions_df.select("extract_date", "transaction_date").distinct()
    return dates_df.withColumns(dates.calendar_attributes("transaction_date")).drop(
        "transaction_date"
    )


def keep_first_deliveries(transactions_df: DataFrame) -> DataFrame:
    """Return the earliest silver record of each transaction as its fact, dropping resends and corrections."""
    return deduplicate_small_groups(transactions_df, "transaction_id", "extract_date")
