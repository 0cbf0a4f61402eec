"""Drift detection between successive extracts, and between extracts and the dimensions built from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions import text
from cardmart.functions.measures import total
from cardmart.operators.changes import explode_attribute_changes, diff_snapshots
from cardmart.operators.dedup import deduplicate_small_groups
from cardmart.operators.joins import lookup, union_all, without_keys
from cardmart.plans.cleansing import CARDS, cleanse
from cardmart.plans.dimensions import CARD, CUSTOMER, DIMENSIONS, MERCHANT, Dimension
from cardmart.plans.silver import read_cleansed
from cardmart.plans.star import DerivedStarSchema, StarSchema
from cardmart.sources.extracts import (
    select_extract_dates,
    collect_extract_dates,
    read_table,
)

# Attributes that can differ between a current version and the source. Non-nullable tracked columns
# cannot go stale, and derived columns only change with these attributes.
STALENESS_COLUMNS = {
    CUSTOMER: ("gender", "city", "country", "email", "date_of_birth"),
    CARD: ("customer_id", "card_type", "card_status", "expiry_date", "is_expired"),
    MERCHANT: ("merchant_name", "merchant_category", "city", "country", "risk_level"),
}
CARD_SOURCE_COLUMNS = (
    "customer_id",
    "card_type",
    "card_status",
    "credit_limit",
    "expiry_date",
)


def card_extract_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff the full card extracts into a change log of inserts, updates and deletes, with old and new credit limits.

    Rows are compared after cleansing, so a rejected card appears as a delete.
    """
    raw_df = read_table(spark, source_dir, CARDS.raw_table)
    return diff_snapshots(
        cleanse(raw_df, CARDS),
        collect_extract_dates(raw_df),
        "card_id",
        CARD_SOURCE_COLUMNS,
    ).select(
        "extract_date",
        "card_id",
        "change_type",
        "changed_columns",
        F.col("old.credit_limit").alias("old_limit"),
        F.col("new.credit_limit").alias("new_limit"),
    )


def find_stale_values(
    dimension: Dimension, current_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Return one row per attribute that differs between a member's current version and its latest silver row."""
    natural_key = dimension.natural_id
    attributes = STALENESS_COLUMNS[dimension]
    latest_df = deduplicate_small_groups(silver_df, natural_key, F.desc("extract_date"))
    joined_df = current_df.select(
        natural_key, F.struct(*attributes).alias("stored")
    ).join(
        latest_df.select(
            natural_key, "extract_date", F.struct(*attributes).alias("source")
        ),
        natural_key,
    )
    return explode_attribute_changes(
        joined_df, F.col("stored"), F.col("source"), attributes
    ).select(
        F.lit(dimension.name).alias("dimension"),
        F.col(natural_key).alias("natural_id"),
        "attribute",
        F.col("old_value").alias("stored_value"),
        F.col("new_value").alias("source_value"),
        F.col("extract_date").alias("last_seen"),
    )


def stale_dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List current dimension values that changed in the source without triggering a new SCD2 version."""
    star = DerivedStarSchema(spark, source_dir)
    return union_all(
        find_stale_values(
            dim, star.current(dim), read_cleansed(spark, source_dir, dim.entity)
        )
        for dim in DIMENSIONS
    )


def _count_versions_per_load(
    dimension: Dimension, versions: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Count the versions opened and closed by each extract, and the members it contains."""
    version_events = versions.selectExpr(
        "stack(2, start_date, 1, 0, end_date, 0, 1) AS (extract_date, opened, closed)"
    ).filter("extract_date IS NOT NULL")
    source_members = cleanse(raw_df, dimension.entity).select(
        "extract_date", F.lit(1).alias("listed")
    )
    load_counts = (
        union_all([select_extract_dates(raw_df), version_events, source_members])
        .groupBy("extract_date")
        .agg(*(total(name).alias(name) for name in ("opened", "closed", "listed")))
    )
    return load_counts.withColumn("dimension", F.lit(dimension.name))


def dimension_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, changed, unchanged and absent members per dimension and load, along with current and total rows."""
    star = DerivedStarSchema(spark, source_dir)
    load_counts = union_all(
        _count_versions_per_load(
            dim, star.versions(dim), read_table(spark, source_dir, dim.entity.raw_table)
        )
        for dim in DIMENSIONS
    )
    cumulative_window = Window.partitionBy("dimension").orderBy("extract_date")
    opened = F.col("opened")
    closed = F.col("closed")
    listed = F.col("listed")
    member_count = F.sum(opened - closed).over(cumulative_window)
    return load_counts.select(
        "dimension",
        "extract_date",
        (opened - closed).alias("new_ids"),
        closed.alias("changed_ids"),
        (listed - opened).alias("unchanged_ids"),
        (member_count - listed).alias("absent_ids"),
        member_count.alias("current_rows"),
        F.sum(opened).over(cumulative_window).alias("total_rows"),
    )


def _select_natural_ids(df: DataFrame, dimension: Dimension) -> DataFrame:
    return df.select(
        F.col(dimension.natural_id).alias("id"),
        F.lit(dimension.name).alias("dimension"),
    )


def find_orphans(
    star: StarSchema, raw_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return IDs referenced by facts or current cards that never existed in their dimension, with the likely cause.

    The cause is REJECTED if the ID is in the source but was always dropped by cleansing, MISSPELT if
    it matches a known ID after normalising case and trimming spaces, and UNKNOWN otherwise.
    """
    join_keys = ["id", "dimension"]
    fact_ids = star.facts().select(
        *(F.col(dim.natural_id).alias(dim.name) for dim in DIMENSIONS)
    )
    references = union_all(
        [
            fact_ids.unpivot([], fact_ids.columns, "dimension", "id").withColumn(
                "origin", F.lit("fact")
            ),
            _select_natural_ids(star.current(CARD), CUSTOMER).withColumn(
                "origin", F.lit("card")
            ),
        ]
    )
    known_ids = union_all(
        _select_natural_ids(star.known_ids(dim), dim) for dim in DIMENSIONS
    )
    source_ids = union_all(
        _select_natural_ids(raw_df, dim) for dim, raw_df in raw_tables.items()
    ).distinct()

    orphans = without_keys(
        references.groupBy(*join_keys, "origin").count(), known_ids, join_keys
    )
    orphans = lookup(
        orphans, source_ids.withColumn("if_listed", F.lit("REJECTED")), join_keys
    )
    orphans = orphans.withColumns(
        {"missing_id": F.col("id"), "id": text.normalize_code("id")}
    )
    return lookup(
        orphans, known_ids.withColumn("if_member", F.lit("MISSPELT")), join_keys
    ).select(
        F.concat_ws("_", "origin", "dimension").alias("relation"),
        "missing_id",
        F.col("count").alias("referring_rows"),
        F.coalesce("if_listed", "if_member", F.lit("UNKNOWN")).alias("cause"),
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """List referenced customer, card and merchant IDs that are missing from their dimension, with the likely cause."""
    raw_tables = {
        dim: read_table(spark, source_dir, dim.entity.raw_table) for dim in DIMENSIONS
    }
    return find_orphans(DerivedStarSchema(spark, source_dir), raw_tables)
