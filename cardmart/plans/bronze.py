"""Bronze layer: unmodified source data with a load timestamp."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.plans.cleansing import CARDS, CUSTOMERS, MERCHANTS, TRANSACTIONS, Entity
from cardmart.schemas import (
    FILE_LINES,
    BOOLEAN,
    GATEWAY_FIELDS,
    RAW_TABLES,
    STRING,
    TableSpec,
    build_schema,
)
from cardmart.session import run_steps_concurrently
from cardmart.sources.extracts import read_table
from cardmart.sources.landing import land, read_landed
from cardmart.sources.partner_files import parse_records, with_header_status
from cardmart.storage.table import LoadReport
from cardmart.storage.warehouse import Warehouse

# Load timestamp for runs that don't specify one. It is fixed so that their outputs can be compared.
DEFAULT_LOAD_TIME = datetime(2026, 1, 1, 6, tzinfo=UTC)

PARTNER_TRANSACTIONS = TableSpec(
    "bronze",
    "partner_transactions",
    build_schema(build_schema(file_name=STRING), GATEWAY_FIELDS, is_malformed=BOOLEAN),
)
REJECTED_FILES = TableSpec(
    "quarantine", "refused_files", build_schema(FILE_LINES, header_status=STRING)
)


def load_bronze(
    warehouse: Warehouse, entity: Entity, raw_df: DataFrame, load_time: datetime
) -> LoadReport:
    """Write `raw_df` to the landing zone as gzipped CSV and overwrite the bronze table with the landed records.

    Duplicates and null IDs are preserved, and strings are not cast. `load_time` overwrites any source `load_date`.
    """
    path = f"{warehouse.root}/landing/{entity.bronze.name}"
    land(raw_df, path, compressed=True)
    landed_df = read_landed(warehouse.spark, path, RAW_TABLES[entity.raw_table])
    return warehouse.table(entity.bronze).replace(
        landed_df.withColumn("load_date", F.lit(load_time))
    )


def load_partner_files(warehouse: Warehouse, lines_df: DataFrame) -> list[LoadReport]:
    """Overwrite the bronze table with records from files with a valid header, and quarantine other files in full."""
    validated_df = with_header_status(lines_df)
    has_valid_header = F.col("header_status") == "OK"
    return run_steps_concurrently(
        warehouse.spark,
        lambda: warehouse.table(REJECTED_FILES).replace(
            validated_df.filter(~has_valid_header)
        ),
        lambda: warehouse.table(PARTNER_TRANSACTIONS).replace(
            parse_records(validated_df.filter(has_valid_header))
        ),
    )


def _reload_bronze(
    spark: SparkSession,
    source_dir: str,
    entity: Entity,
    warehouse: Warehouse | None,
    load_time: datetime,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    load_bronze(
        warehouse, entity, read_table(spark, source_dir, entity.raw_table), load_time
    )
    return warehouse.table(entity.bronze).read()


def bronze_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load all customer extracts through CSV into bronze, and return the stored table."""
    return _reload_bronze(spark, source_dir, CUSTOMERS, warehouse, load_time)


def bronze_cards(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load all card extracts through CSV into bronze, and return the stored table."""
    return _reload_bronze(spark, source_dir, CARDS, warehouse, load_time)


def bronze_merchants(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load all merchant extracts through CSV into bronze, and return the stored table."""
    return _reload_bronze(spark, source_dir, MERCHANTS, warehouse, load_time)


def bronze_transactions(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load all transaction extracts through CSV into bronze, and return the stored table."""
    return _reload_bronze(spark, source_dir, TRANSACTIONS, warehouse, load_time)


def bronze_csv_files(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the partner files held in `landing_lines` into bronze, and return the stored table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    load_partner_files(warehouse, read_table(spark, source_dir, "landing_lines"))
    return warehouse.table(PARTNER_TRANSACTIONS).read()
