"""Star schema read interface for reports: facts with their natural ids, and the three SCD2 dimensions."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.operators.joins import lookup
from cardmart.operators.scd2 import join_as_of, derive_history
from cardmart.operators.sieve import split_possible_duplicates
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.cleansing import (
    TRANSACTIONS,
    build_calendar,
    cleanse,
    cleanse_without_dedup,
    keep_first_deliveries,
)
from cardmart.plans.dimensions import Dimension, get_latest_extract_date
from cardmart.plans.silver import read_cleansed
from cardmart.schemas import DIM_DATE, FACT_TRANSACTIONS, SILVER_TRANSACTIONS
from cardmart.sources.extracts import collect_extract_dates, read_table
from cardmart.storage.files import Files
from cardmart.storage.scratch import materialize
from cardmart.storage.warehouse import Warehouse


class StarSchema(ABC):
    """Common input for reports, detection rules and models. `skew` mitigates join skew from hot keys in the facts."""

    skew: SkewStrategy

    @abstractmethod
    def facts(self, with_clock: bool = False) -> DataFrame:
        """Return the first delivered silver row per transaction. Set `with_clock` to include `authorized_at`."""

    @abstractmethod
    def facts_with_calendar(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Return the facts, with at least their dates and `columns`, and the date dimension.

        The dimension also includes dates that appear only in later corrections of a transaction.
        """

    @abstractmethod
    def versions(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's full version history as of the latest load."""

    @abstractmethod
    def latest_load(self, dimension: Dimension) -> date | None:
        """Return the date of the dimension's latest extract."""

    @abstractmethod
    def known_ids(self, dimension: Dimension) -> DataFrame:
        """Return each member's id and `known_since`, the start date of its first version."""

    def facts_in_place(self, with_clock: bool = False) -> DataFrame:
        """Return the same rows as `facts` with minimal shuffling but more scans, for jobs that need most columns."""
        return self.facts(with_clock)

    def for_reuse(self, df: DataFrame) -> DataFrame:
        """Materialize a selection of facts or versions if needed to make repeated reads cheap."""
        return df

    def current(self, dimension: Dimension) -> DataFrame:
        """Return each member's current version."""
        return self.versions(dimension).filter("is_current")

    def members(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return each member's id, `columns` from its current version, and `known_since`."""
        known_since = F.min("start_date").over(Window.partitionBy(dimension.natural_id))
        current_df = (
            self.versions(dimension)
            .withColumn("known_since", known_since)
            .filter("is_current")
        )
        return current_df.select(dimension.natural_id, *columns, "known_since")

    def link(
        self, facts_df: DataFrame, dimension: Dimension, *columns: str, **aliases: str
    ) -> DataFrame:
        """Join dimension columns as of each fact's extract date. They are null if no version was valid then."""
        column_mapping = {**{name: name for name in columns}, **aliases}
        versions_df = self.versions(dimension)
        as_of_date = F.col("extract_date")
        return join_as_of(
            facts_df,
            versions_df,
            dimension.natural_id,
            as_of_date,
            column_mapping,
            skew=self._skew_of(facts_df),
        )

    def linked_only(
        self, facts_df: DataFrame, members_df: DataFrame, dimension: Dimension
    ) -> DataFrame:
        """Inner join facts to the output of `members` or `known_ids`, keeping those loaded on or after `known_since`."""
        was_known = F.col("extract_date") >= F.col("known_since")
        return lookup(
            facts_df,
            members_df,
            [dimension.natural_id],
            "inner",
            was_known,
            skew=self._skew_of(facts_df),
        )

    def _skew_of(self, facts_df: DataFrame) -> SkewStrategy | None:
        """Return the skew strategy, or None for facts already aggregated by id, which have no hot keys."""
        return self.skew if self.skew.spread_by in facts_df.columns else None


def _fact_columns(with_clock: bool) -> list[str]:
    return [
        name
        for name in SILVER_TRANSACTIONS.schema.names
        if with_clock or name not in TRANSACTIONS.trailing
    ]


class DerivedStarSchema(StarSchema):
    """Star schema computed directly from the extracts in `source_dir`, equivalent to loading them all into a warehouse."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._source_dir = source_dir

    @cached_property
    def skew(self) -> SkewStrategy:
        return SkewStrategy(
            read_table(self._spark, self._source_dir, TRANSACTIONS.raw_table),
            TRANSACTIONS.natural_id,
        )

    def facts(self, with_clock: bool = False) -> DataFrame:
        return keep_first_deliveries(
            read_cleansed(
                self._spark, self._source_dir, TRANSACTIONS, _fact_columns(with_clock)
            )
        )

    def facts_in_place(self, with_clock: bool = False) -> DataFrame:
        raw_df = read_table(self._spark, self._source_dir, TRANSACTIONS.raw_table)
        columns = _fact_columns(with_clock)
        possible_duplicates_df, unique_df = split_possible_duplicates(
            raw_df.filter(TRANSACTIONS.has_ids()), [TRANSACTIONS.natural_id]
        )
        deduplicated_df = keep_first_deliveries(
            cleanse(possible_duplicates_df, TRANSACTIONS, columns)
        )
        return (
            cleanse_without_dedup(unique_df, TRANSACTIONS)
            .select(*columns)
            .unionByName(deduplicated_df)
        )

    def for_reuse(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def facts_with_calendar(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        silver_df = materialize(
            read_cleansed(
                self._spark,
                self._source_dir,
                TRANSACTIONS,
                ["transaction_date", *columns],
            )
        )
        return (
            keep_first_deliveries(silver_df),
            build_calendar(silver_df).drop("extract_date").distinct(),
        )

    def versions(self, dimension: Dimension) -> DataFrame:
        silver_df = read_cleansed(self._spark, self._source_dir, dimension.entity)
        return derive_history(dimension.attributes(silver_df), dimension.policy)

    def latest_load(self, dimension: Dimension) -> date | None:
        raw_df = read_table(self._spark, self._source_dir, dimension.entity.raw_table)
        return max(collect_extract_dates(raw_df), default=None)

    def known_ids(self, dimension: Dimension) -> DataFrame:
        silver_df = read_cleansed(self._spark, self._source_dir, dimension.entity)
        return silver_df.groupBy(dimension.natural_id).agg(
            F.min("extract_date").alias("known_since")
        )


class StoredStarSchema(StarSchema):
    """Star schema backed by the gold tables of a loaded warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @cached_property
    def skew(self) -> SkewStrategy:
        return SkewStrategy(self.facts(), TRANSACTIONS.natural_id)

    def facts(self, with_clock: bool = False) -> DataFrame:
        return (
            self._warehouse.table(FACT_TRANSACTIONS)
            .read(with_lineage=True)
            .select(*_fact_columns(with_clock))
        )

    def facts_with_calendar(self, *columns: str) -> tuple[DataFrame, DataFrame]:
        return self.facts(), self._warehouse.table(DIM_DATE).read()

    def versions(self, dimension: Dimension) -> DataFrame:
        return self._warehouse.table(dimension.table).read()

    def latest_load(self, dimension: Dimension) -> date | None:
        return get_latest_extract_date(self._warehouse.table(dimension.table))

    def known_ids(self, dimension: Dimension) -> DataFrame:
        return (
            self.versions(dimension)
            .groupBy(dimension.natural_id)
            .agg(F.min("start_date").alias("known_since"))
        )


def is_warehouse(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a warehouse with a fact table, rather than a directory of extracts."""
    return Files(spark, location).exists(
        f"{location}/{FACT_TRANSACTIONS.layer}/{FACT_TRANSACTIONS.name}"
    )


def open_star_schema(spark: SparkSession, location: str) -> StarSchema:
    """Open the star schema at `location`, which may be a loaded warehouse or a directory of extracts."""
    if is_warehouse(spark, location):
        return StoredStarSchema(Warehouse(spark, location, schema_prefix=None))
    return DerivedStarSchema(spark, location)
