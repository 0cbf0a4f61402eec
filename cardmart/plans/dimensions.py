"""The gold dimensions: SCD Type 2 customers, cards and merchants, and the date dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.errors import LoadOrderError, TableConflictError
from cardmart.operators.increments import (
    get_applied_extract_dates,
    filter_new_rows,
    iter_pending_dates,
)
from cardmart.operators.keys import with_replayed_keys
from cardmart.operators.scd2 import Scd2Policy, derive_history, merge_extract
from cardmart.plans.cleansing import CARDS, CUSTOMERS, MERCHANTS, Entity, cleanse
from cardmart.plans.silver import read_cleansed_calendar
from cardmart.schemas import (
    DATE,
    DIM_CARD,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_MERCHANT,
    TableSpec,
    build_schema,
    select_fields,
)
from cardmart.session import map_concurrently
from cardmart.sources.extracts import (
    StagedExtracts,
    collect_extract_dates,
    is_in_extracts,
    read_table,
)
from cardmart.storage.scratch import scratch_scope
from cardmart.storage.table import LoadReport, StagedWrite, Table
from cardmart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension: its source entity, target table and history policy."""

    name: str
    entity: Entity
    table: TableSpec
    policy: Scd2Policy

    @property
    def key(self) -> str:
        return self.policy.key

    @property
    def natural_id(self) -> str:
        return self.policy.natural_id

    def attributes(self, silver_df: DataFrame) -> DataFrame:
        """Select `extract_date` and the silver columns that the dimension stores, cast to the dimension's types."""
        fields = select_fields(
            self.table.schema,
            *(name for name in self.table.schema.names if name in silver_df.columns),
        )
        return silver_df.to(build_schema(fields, extract_date=DATE))


# Age is tracked and based on the calendar year, so every customer gets a new version each year.
CUSTOMER = Dimension(
    "customer",
    CUSTOMERS,
    DIM_CUSTOMER,
    Scd2Policy(
        "customer_key", "customer_id", tracked=("city", "full_name", "gender", "age")
    ),
)
CARD = Dimension(
    "card",
    CARDS,
    DIM_CARD,
    Scd2Policy(
        "card_key", "card_id", tracked=("card_type", "credit_limit", "card_status")
    ),
)
MERCHANT = Dimension(
    "merchant",
    MERCHANTS,
    DIM_MERCHANT,
    Scd2Policy(
        "merchant_key",
        "merchant_id",
        tracked=("merchant_category", "risk_level", "city"),
    ),
)
DIMENSIONS = (CUSTOMER, CARD, MERCHANT)


def get_latest_extract_date(table: Table) -> date | None:
    """Return the date of the last extract merged into a table."""
    label = table.version().label
    return date.fromisoformat(label) if label else None


def validate_load_order(table: Table, day: date) -> None:
    """Raise `LoadOrderError` for an extract older than the table's latest, to keep history in order."""
    latest_date = get_latest_extract_date(table)
    if latest_date and day < latest_date:
        raise LoadOrderError(
            f"{table.spec.full_name} already holds the extract of {latest_date}, after {day}"
        )


def stage_dimension(
    warehouse: Warehouse, dimension: Dimension, extract: DataFrame, day: date
) -> StagedWrite:
    """Write the files of a dimension load without committing them."""
    table = warehouse.table(dimension.table)
    validate_load_order(table, day)
    merged_df = merge_extract(
        table.read_open(),
        dimension.attributes(extract),
        dimension.policy,
        day,
        table.version().max_key,
    )
    return table.stage_revision(
        merged_df, settled=~F.col("is_current"), label=day.isoformat()
    )


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, extract: DataFrame, day: date
) -> LoadReport:
    """Merge one extract's silver rows into the stored dimension.

    Changed versions are expired and new ones inserted in a single commit. Previously expired versions
    are neither read nor rewritten. Rerunning the latest load is idempotent.
    """
    return warehouse.table(dimension.table).commit(
        stage_dimension(warehouse, dimension, extract, day)
    )


def load_dates(warehouse: Warehouse, calendar: DataFrame) -> LoadReport:
    """Append the dates in one extract's silver calendar that are missing from the date dimension."""
    table = warehouse.table(DIM_DATE)
    return table.append(filter_new_rows(table, calendar, ["date_key"]))


def catch_up_dimension(
    warehouse: Warehouse, dimension: Dimension, source_dir: str
) -> DataFrame:
    """Merge pending source extracts in date order, and return the dimension.

    A pending extract that is older than the dimension's latest raises `LoadOrderError`.
    """
    table = warehouse.table(dimension.table)
    applied_dates = get_applied_extract_dates(table)
    raw_df = read_table(warehouse.spark, source_dir, dimension.entity.raw_table).filter(
        ~is_in_extracts(applied_dates)
    )
    with StagedExtracts(cleanse(raw_df, dimension.entity)) as extracts:
        # An extract that is empty after cleansing matters only if the policy expires absent members.
        extract_dates = (
            collect_extract_dates(raw_df)
            if dimension.policy.close_absent
            else extracts.days
        )
        for day in iter_pending_dates(
            extract_dates, applied_dates, table.spec.full_name
        ):
            load_dimension(warehouse, dimension, extracts.read(day), day)
    return table.read()


def build_dimension(
    warehouse: Warehouse, dimension: Dimension, source_dir: str
) -> None:
    """Backfill an empty dimension with the history of all extracts in a single batch.

    Produces exactly the same versions and keys as merging the extracts one by one.
    """
    table = warehouse.table(dimension.table)
    if table.version().rows:
        raise TableConflictError(f"{table.spec.full_name} already holds versions")
    raw_df = read_table(warehouse.spark, source_dir, dimension.entity.raw_table)
    if extract_dates := collect_extract_dates(raw_df):
        silver_df = cleanse(raw_df, dimension.entity, from_files=True)
        versions_df = derive_history(dimension.attributes(silver_df), dimension.policy)
        with scratch_scope(warehouse.spark):
            keyed_df = with_replayed_keys(
                versions_df, dimension.key, [dimension.natural_id], "start_date"
            )
            table.revise(
                keyed_df,
                settled=~F.col("is_current"),
                label=[day.isoformat() for day in extract_dates],
            )


def prepare_dimensions(warehouse: Warehouse, source_dir: str) -> None:
    """Update the three SCD Type 2 dimensions concurrently so that fact loads can look up their keys."""

    def prepare_dimension(dimension: Dimension) -> None:
        is_empty = warehouse.table(dimension.table).version().rows == 0
        (build_dimension if is_empty else catch_up_dimension)(
            warehouse, dimension, source_dir
        )

    map_concurrently(warehouse.spark, prepare_dimension, DIMENSIONS)


def gold_dim_customer(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the customer history: a new version when city, name, gender or age changes."""
    return catch_up_dimension(
        warehouse or Warehouse.temporary(spark), CUSTOMER, source_dir
    )


def gold_dim_card(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the card history: a new version when type, limit or status changes."""
    return catch_up_dimension(warehouse or Warehouse.temporary(spark), CARD, source_dir)


def gold_dim_merchant(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and return the merchant history: a new version when category, risk level or city changes."""
    return catch_up_dimension(
        warehouse or Warehouse.temporary(spark), MERCHANT, source_dir
    )


def gold_dim_date(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the date dimension extract by extract, and return it. Dates without transactions get no row."""
    warehouse = warehouse or Warehouse.temporary(spark)
    with StagedExtracts(read_cleansed_calendar(spark, source_dir)) as calendars:
        for _, calendar in calendars:
            load_dates(warehouse, calendar)
    return warehouse.table(DIM_DATE).read()
