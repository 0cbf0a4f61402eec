"""Gold layer orchestration: table creation, loading, and restart recovery checks."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.logic import any_of
from cardmart.operators.joins import lookup, union_all, without_keys
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.cleansing import (
    ENTITIES,
    TRANSACTIONS,
    Entity,
    build_calendar,
    cleanse,
)
from cardmart.plans.dimensions import (
    CARD,
    CUSTOMER,
    DIMENSIONS,
    gold_dim_date,
    load_dates,
    load_dimension,
    stage_dimension,
)
from cardmart.plans.facts import load_facts
from cardmart.schemas import (
    DIM_DATE,
    FACT_TRANSACTIONS,
    GOLD_TABLES,
    RAW_TABLES,
    TableSpec,
)
from cardmart.session import map_concurrently, run_steps_concurrently
from cardmart.sources.extracts import (
    ParquetSource,
    Source,
    StagedExtracts,
    collect_extract_dates,
    is_in_extracts,
)
from cardmart.storage.scratch import materialize
from cardmart.storage.table import LoadReport, Table
from cardmart.storage.warehouse import Warehouse


def create_gold_tables(warehouse: Warehouse) -> list[Table]:
    """Create the gold schema and its five typed tables if they do not exist, preserving existing rows."""
    return [warehouse.table(spec) for spec in GOLD_TABLES]


def load_gold(
    warehouse: Warehouse,
    silver_dfs: Mapping[Entity, DataFrame],
    calendar_df: DataFrame,
    extract_date: date,
) -> list[LoadReport]:
    """Load one extract into the four dimensions concurrently, then into the fact table.

    Each table commits independently and every step is idempotent, so a load interrupted at any
    point can be completed by rerunning it.
    """
    steps = [
        partial(load_dimension, warehouse, dim, silver_dfs[dim.entity], extract_date)
        for dim in DIMENSIONS
    ]
    steps.append(partial(load_dates, warehouse, calendar_df))
    return [
        *run_steps_concurrently(warehouse.spark, *steps),
        load_facts(warehouse, silver_dfs[TRANSACTIONS], extract_date),
    ]


def iter_silver_extracts(
    spark: SparkSession, source: Source, extract_dates: Sequence[date]
) -> Iterator[tuple[date, dict[Entity, DataFrame]]]:
    """Yield each extract date in order with its silver DataFrames. Data is staged once and released at the end."""

    def stage_entity(entity: Entity) -> StagedExtracts:
        raw_df = source.read(entity.raw_table).filter(is_in_extracts(extract_dates))
        return StagedExtracts(
            cleanse(raw_df, entity, from_files=isinstance(source, ParquetSource))
        )

    with ExitStack() as stack:
        staged = [
            stack.enter_context(extracts)
            for extracts in map_concurrently(spark, stage_entity, ENTITIES)
        ]
        for extract_date in sorted(extract_dates):
            yield extract_date, {
                entity: extracts.read(extract_date)
                for entity, extracts in zip(ENTITIES, staged)
            }


def load_gold_extracts(
    source: Source, warehouse: Warehouse, extract_dates: Sequence[date]
) -> None:
    """Load the given extracts into gold in date order, without writing bronze or silver tables."""
    for extract_date, silver_dfs in iter_silver_extracts(
        warehouse.spark, source, extract_dates
    ):
        load_gold(
            warehouse,
            silver_dfs,
            build_calendar(silver_dfs[TRANSACTIONS]),
            extract_date,
        )


def describe_columns(table: Table) -> DataFrame:
    """Return the name, position and data type of each stored column, along with the table's row count."""
    table_df = table.read()
    column_structs = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate(table_df.schema, start=1)
    )
    count_df = table_df.agg(F.count("*").alias("row_count"))
    return count_df.select(
        F.lit(table.spec.full_name).alias("table_name"),
        F.inline(F.array(*column_structs)),
        "row_count",
    )


def gold_create_tables(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the gold tables, load the date dimension, rerun table creation, and describe the stored columns.

    The rerun demonstrates that redeploying the schema is safe for populated tables.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    create_gold_tables(warehouse)
    gold_dim_date(spark, source_dir, warehouse)
    return union_all(map(describe_columns, create_gold_tables(warehouse.reopened())))


def _find_dangling_keys(
    facts_df: DataFrame, dimension: DataFrame, key_col: str
) -> DataFrame:
    """Return foreign keys missing from the dimension. There are usually none; `limit(0)` tells the optimizer so."""
    dangling_df = materialize(
        without_keys(facts_df.select(key_col).dropna().distinct(), dimension, [key_col])
    )
    return dangling_df.limit(0) if dangling_df.isEmpty() else dangling_df


def summarise_gold_integrity(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys and ids, current versions, and facts with null or dangling keys per gold table."""

    def summarise_table(
        spec: TableSpec, df: DataFrame, natural_id: str, *extra_metrics: Column
    ) -> DataFrame:
        return df.agg(
            F.lit(spec.full_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(spec.key).alias("distinct_keys"),
            F.count_distinct(natural_id).alias("distinct_ids"),
            *extra_metrics,
        )

    table_dfs = {spec: warehouse.table(spec).read() for spec in GOLD_TABLES}
    facts_df = table_dfs.pop(FACT_TRANSACTIONS)
    skew = SkewStrategy(facts_df, "transaction_key")
    dangling_dfs = map_concurrently(
        warehouse.spark,
        lambda spec: _find_dangling_keys(facts_df, table_dfs[spec], spec.key),
        table_dfs,
    )
    for spec, dangling_df in zip(table_dfs, dangling_dfs):
        facts_df = lookup(
            facts_df,
            dangling_df.withColumn(f"lacks_{spec.key}", F.lit(True)),
            [spec.key],
            skew=skew,
        )
    has_null_key = any_of(F.col(spec.key).isNull() for spec in table_dfs)
    has_dangling_key = any_of(
        F.col(f"lacks_{spec.key}").isNotNull() for spec in table_dfs
    )
    fk_metrics = F.count_if(has_null_key).alias("unlinked_rows"), F.count_if(
        has_dangling_key
    ).alias("dangling_rows")
    current_count = F.count_if("is_current").alias("current_rows")
    return union_all(
        [
            *(
                summarise_table(
                    dim.table, table_dfs[dim.table], dim.natural_id, current_count
                )
                for dim in DIMENSIONS
            ),
            summarise_table(DIM_DATE, table_dfs[DIM_DATE], "full_date"),
            summarise_table(FACT_TRANSACTIONS, facts_df, "transaction_id", *fk_metrics),
        ]
    )


def warehouse_restart(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Simulate a failure during the last gold load, resume and rerun it, and return an integrity summary.

    The failure occurs after dates and customers commit, with the card files written but not
    committed. The resumed load relies only on persisted state. `warehouse` should be empty.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    source = ParquetSource(spark, source_dir)
    extract_dates = collect_extract_dates(*map(source.read, RAW_TABLES))
    for extract_date, silver_dfs in iter_silver_extracts(spark, source, extract_dates):
        calendar_df = build_calendar(silver_dfs[TRANSACTIONS])
        if extract_date == extract_dates[-1]:
            load_dates(warehouse, calendar_df)
            load_dimension(
                warehouse, CUSTOMER, silver_dfs[CUSTOMER.entity], extract_date
            )
            stage_dimension(warehouse, CARD, silver_dfs[CARD.entity], extract_date)
            warehouse = warehouse.reopened()
            load_gold(warehouse, silver_dfs, calendar_df, extract_date)
        load_gold(warehouse, silver_dfs, calendar_df, extract_date)
    return summarise_gold_integrity(warehouse)
