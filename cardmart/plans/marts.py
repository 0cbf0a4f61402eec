"""Data marts and exports for dashboards and reporting tools."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.errors import reconcile_row_counts
from cardmart.functions.dates import calendar_attributes
from cardmart.functions.measures import (
    rollup_transaction_measures,
    transaction_measures,
)
from cardmart.operators.increments import add_to_totals, get_applied_extract_dates
from cardmart.operators.joins import union_all
from cardmart.plans.cleansing import TRANSACTIONS
from cardmart.plans.dimensions import CARD, CUSTOMER, MERCHANT
from cardmart.plans.star import StarSchema, StoredStarSchema, open_star_schema
from cardmart.schemas import (
    BIGINT,
    DATE,
    FACT_TRANSACTIONS,
    MONEY_TOTAL,
    STRING,
    TableSpec,
    build_schema,
)
from cardmart.sources.extracts import StagedExtracts
from cardmart.storage.editions import Editions
from cardmart.storage.scratch import create_scratch_folder
from cardmart.storage.warehouse import Warehouse

DAILY_SUMMARY = TableSpec(
    "mart",
    "daily_summary",
    build_schema(
        transaction_date=DATE,
        channel=STRING,
        transactions=BIGINT,
        revenue=MONEY_TOTAL,
        fraud_count=BIGINT,
        first_load=DATE,
        last_load=DATE,
        loads=BIGINT,
    ),
)
_SUMMARY_GRAIN = ("transaction_date", "channel")
_EXPORTED_VALUES = (
    "transaction_date",
    "amount",
    "currency",
    "channel",
    "spend_category",
    "is_fraud",
)
_EXPORTED_ATTRIBUTES = {
    CUSTOMER: ("full_name", "age_group", "city"),
    CARD: ("card_type", "card_tier"),
    MERCHANT: ("merchant_name", "merchant_category", "risk_level"),
}


def compute_daily_increments(facts_df: DataFrame) -> DataFrame:
    """Aggregate facts into one daily summary increment per extract."""
    return facts_df.groupBy("extract_date", *_SUMMARY_GRAIN).agg(
        *transaction_measures()
    )


def merge_into_daily_summary(
    warehouse: Warehouse, increment_df: DataFrame, extract_date: date
) -> None:
    """Idempotently merge one increment into the summary. Late-arriving facts count towards their transaction date."""
    lineage_cols = {
        "first_load": F.lit(extract_date),
        "last_load": F.lit(extract_date),
        "loads": F.lit(1),
    }
    add_to_totals(
        warehouse.table(DAILY_SUMMARY),
        increment_df.drop("extract_date").withColumns(lineage_cols),
        _SUMMARY_GRAIN,
        extract_date.isoformat(),
        combine={"first_load": F.min, "last_load": F.max},
    )


def rebuild_daily_summary(
    warehouse: Warehouse, increments_df: DataFrame, extract_dates: Sequence[date]
) -> None:
    """Overwrite the summary with the sum of all increments. `extract_dates` must list every loaded extract."""
    lineage_cols = F.min("extract_date").alias("first_load"), F.max(
        "extract_date"
    ).alias("last_load")
    summary_df = increments_df.groupBy(*_SUMMARY_GRAIN).agg(
        *rollup_transaction_measures(), *lineage_cols, F.count("*").alias("loads")
    )
    warehouse.table(DAILY_SUMMARY).replace(
        summary_df, [day.isoformat() for day in extract_dates]
    )


def _has_late_extract(
    extract_dates: Sequence[date], applied_dates: Sequence[date]
) -> bool:
    """Return whether a new extract predates the latest applied one, so it may supersede facts from later extracts."""
    return bool(applied_dates) and any(
        day < applied_dates[-1] for day in set(extract_dates) - set(applied_dates)
    )


def refresh_marts(warehouse: Warehouse, extract_date: date) -> None:
    """Sync the daily summary with the fact table after loading `extract_date`, however the facts were loaded.

    A second load for the same date or a late extract invalidates earlier increments and triggers a full rebuild.
    """
    increments_df = compute_daily_increments(StoredStarSchema(warehouse).facts())
    loaded_dates, applied_dates = (
        get_applied_extract_dates(warehouse.table(spec))
        for spec in (FACT_TRANSACTIONS, DAILY_SUMMARY)
    )
    if extract_date in applied_dates or _has_late_extract(loaded_dates, applied_dates):
        rebuild_daily_summary(warehouse, increments_df, loaded_dates)
    else:
        for pending_date in sorted(set(loaded_dates) - set(applied_dates)):
            merge_into_daily_summary(
                warehouse,
                increments_df.filter(F.col("extract_date") == pending_date),
                pending_date,
            )


def daily_summary_refresh(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh and return the summary by date and channel, using each extract's new facts.

    `location` must contain all extracts to date so that resent transactions can be deduplicated. The latest
    increment is submitted twice to simulate a retry, but applied once. A late extract triggers a full rebuild.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    with StagedExtracts(
        compute_daily_increments(open_star_schema(spark, location).facts())
    ) as increments:
        if _has_late_extract(
            increments.days, get_applied_extract_dates(warehouse.table(DAILY_SUMMARY))
        ):
            rebuild_daily_summary(warehouse, increments.read_all(), increments.days)
        for extract_date in increments.days + increments.days[-1:]:
            merge_into_daily_summary(
                warehouse, increments.read(extract_date), extract_date
            )
    return warehouse.table(DAILY_SUMMARY).read()


def flatten_star(star: StarSchema, facts_df: DataFrame) -> DataFrame:
    """Denormalise each fact into one row with calendar and dimension attributes, range-partitioned by date.

    Dimension lookups use only key columns; their results are merged with the facts in the range-partition shuffle.
    Facts that match multiple versions of a corrupt dimension are dropped, which a row count check will detect.
    """
    key_cols = ("transaction_date", "transaction_id")
    part_dfs = [facts_df.select("transaction_id", *_EXPORTED_VALUES)]
    for dimension, columns in _EXPORTED_ATTRIBUTES.items():
        keys_df = facts_df.select(*key_cols, "extract_date", dimension.natural_id)
        part_dfs.append(
            star.link(keys_df, dimension, *columns).select(*key_cols, *columns)
        )
    parts_by_alias = {f"_part_{index}": df for index, df in enumerate(part_dfs)}
    unioned_df = union_all(
        df.select(*key_cols, F.struct(*df.drop(*key_cols).columns).alias(name))
        for name, df in parts_by_alias.items()
    )
    wide_df = (
        unioned_df.repartitionByRange(*key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("_parts"),
            *(F.first(name, ignorenulls=True).alias(name) for name in parts_by_alias),
        )
        .filter(F.col("_parts") == len(part_dfs))
        .select(*key_cols, *(f"{name}.*" for name in parts_by_alias))
        .withColumnRenamed("city", "customer_city")
    )
    return wide_df.withColumns(calendar_attributes("transaction_date")).select(
        *("transaction_id", *_EXPORTED_VALUES),
        *("year", "month", "quarter", "is_weekend"),
        *("full_name", "age_group", "customer_city", "card_type", "card_tier"),
        *("merchant_name", "merchant_category", "risk_level"),
    )


def star_flat_export(
    spark: SparkSession, location: str, export_dir: str | None = None
) -> DataFrame:
    """Publish the star schema as a wide Parquet table partitioned by year and month, then read it back.

    The previous export is replaced only after the new row count is reconciled with the facts.
    Each task writes a date range, so high-volume months span several files and low-volume months only a few.
    """
    star = open_star_schema(spark, location)
    facts_df = star.for_reuse(
        star.facts_in_place().select(
            "extract_date", *TRANSACTIONS.required_ids, *_EXPORTED_VALUES
        )
    )
    wide_df = flatten_star(star, facts_df)
    editions = Editions(
        spark, export_dir or f"{create_scratch_folder(spark, 'export').path}/star"
    )
    with editions.publishing() as staging_path:
        wide_df.write.partitionBy("year", "month").parquet(staging_path)
        reconcile_row_counts(
            f"export {staging_path}",
            facts_df.count(),
            spark.read.schema(wide_df.schema).parquet(staging_path).count(),
        )
    return (
        spark.read.schema(wide_df.schema)
        .parquet(editions.current())
        .select(*wide_df.columns)
    )
