"""Silver layer: typed, standardised and enriched rows, deduplicated by extract and id."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.plans.bronze import (
    DEFAULT_LOAD_TIME,
    PARTNER_TRANSACTIONS,
    load_partner_files,
)
from cardmart.plans.cleansing import (
    CARDS,
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
    build_calendar,
    cleanse,
)
from cardmart.schemas import SILVER_DATES, SILVER_TRANSACTIONS, TableSpec, without
from cardmart.sources.extracts import read_table
from cardmart.storage.table import LoadReport
from cardmart.storage.warehouse import Warehouse

SILVER_PARTNER_TRANSACTIONS = TableSpec(
    "silver",
    PARTNER_TRANSACTIONS.name,
    without(SILVER_TRANSACTIONS.schema, "authorized_at"),
)


def load_silver(warehouse: Warehouse, entity: Entity) -> LoadReport:
    """Overwrite an entity's silver table with its cleansed bronze rows."""
    bronze_df = warehouse.table(entity.bronze).read()
    return warehouse.table(entity.silver).replace(
        cleanse(bronze_df, entity, from_files=True)
    )


def load_silver_dates(warehouse: Warehouse) -> LoadReport:
    """Overwrite the silver calendar with the dates in the silver transactions table."""
    return warehouse.table(SILVER_DATES).replace(
        build_calendar(warehouse.table(TRANSACTIONS.silver).read())
    )


def load_partner_silver(warehouse: Warehouse, today: date) -> LoadReport:
    """Cleanse bronze partner records as one extract. Malformed rows are excluded as their fields may be misaligned."""
    well_formed_df = (
        warehouse.table(PARTNER_TRANSACTIONS).read().filter("NOT is_malformed")
    )
    extract_df = well_formed_df.withColumn("extract_date", F.lit(today))
    return warehouse.table(SILVER_PARTNER_TRANSACTIONS).replace(
        cleanse(extract_df, TRANSACTIONS)
    )


def read_cleansed(
    spark: SparkSession,
    source_dir: str,
    entity: Entity,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Read and cleanse all of an entity's source extracts without writing to silver."""
    return cleanse(read_table(spark, source_dir, entity.raw_table), entity, columns)


def read_cleansed_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the calendar from all source extracts without writing to silver."""
    return build_calendar(
        read_cleansed(spark, source_dir, TRANSACTIONS, ["transaction_date"])
    )


def _write_and_read_back(
    df: DataFrame, spec: TableSpec, warehouse: Warehouse | None
) -> DataFrame:
    table = (warehouse or Warehouse.temporary(df.sparkSession)).table(spec)
    table.replace(df)
    return table.read()


def silver_customers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each extract's customers who have a name and are aged 18 to 100, with age group and email validity."""
    return _write_and_read_back(
        read_cleansed(spark, source_dir, CUSTOMERS), CUSTOMERS.silver, warehouse
    )


def silver_cards(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each extract's cards with a positive limit, adding tier, expiry and available credit."""
    return _write_and_read_back(
        read_cleansed(spark, source_dir, CARDS), CARDS.silver, warehouse
    )


def silver_merchants(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each extract's merchants, with their high-risk flag and segment."""
    return _write_and_read_back(
        read_cleansed(spark, source_dir, MERCHANTS), MERCHANTS.silver, warehouse
    )


def silver_transactions(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each extract's transactions with a valid amount and date, adding flags and bands."""
    return _write_and_read_back(
        read_cleansed(spark, source_dir, TRANSACTIONS), TRANSACTIONS.silver, warehouse
    )


def silver_dates(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the calendar attributes of each extract's transaction dates."""
    return _write_and_read_back(
        read_cleansed_calendar(spark, source_dir), SILVER_DATES, warehouse
    )


def silver_partner_transactions(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    today: date = DEFAULT_LOAD_TIME.date(),
) -> DataFrame:
    """Write and return transactions from accepted partner files, cleansed by the same rules as issuer transactions."""
    warehouse = warehouse or Warehouse.temporary(spark)
    load_partner_files(warehouse, read_table(spark, source_dir, "landing_lines"))
    load_partner_silver(warehouse, today)
    return warehouse.table(SILVER_PARTNER_TRANSACTIONS).read()
