"""Streaming gold-layer loads that produce the same tables as the batch loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart.plans.cleansing import build_calendar
from cardmart.plans.dimensions import (
    CARD,
    Dimension,
    load_dates,
    load_dimension,
    prepare_dimensions,
)
from cardmart.plans.facts import load_facts, read_facts_with_version_starts
from cardmart.schemas import FACT_TRANSACTIONS
from cardmart.storage.warehouse import Warehouse
from cardmart.streaming.job import ExtractStreamJob


class FactStream(ExtractStreamJob):
    """Appends new transactions and their dates. SCD Type 2 dimensions must be loaded through each extract date."""

    def __init__(self, warehouse: Warehouse, inbox: str | None = None):
        super().__init__(warehouse, FACT_TRANSACTIONS.name, inbox)

    def load(self, extract_df: DataFrame, extract_date: date) -> None:
        load_dates(self.warehouse, build_calendar(extract_df))
        load_facts(self.warehouse, extract_df, extract_date)

    def result(self) -> DataFrame:
        return read_facts_with_version_starts(self.warehouse)


class DimensionStream(ExtractStreamJob):
    """Merges each incoming extract into an SCD Type 2 dimension."""

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: str | None = None,
        dimension: Dimension = CARD,
    ):
        super().__init__(warehouse, dimension.table.name, inbox, dimension.entity)
        self._dimension = dimension
        self._table = warehouse.table(dimension.table)

    def load(self, extract_df: DataFrame, extract_date: date) -> None:
        if not self._table.has_applied(extract_date.isoformat()):
            load_dimension(self.warehouse, self._dimension, extract_df, extract_date)

    def result(self) -> DataFrame:
        return self._table.read()


def stream_fact_load(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the dimensions, then stream the transaction extracts into the fact table, loading each ID exactly once."""
    warehouse = warehouse or Warehouse.temporary(spark)
    prepare_dimensions(warehouse, source_dir)
    return FactStream(warehouse).backfill(source_dir)


def stream_dim_card(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the card extracts into the card dimension and return its full history."""
    return DimensionStream(
        warehouse or Warehouse.temporary(spark), dimension=CARD
    ).backfill(source_dir)
