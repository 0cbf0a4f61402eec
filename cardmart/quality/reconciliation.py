"""Reconciliation of raw data: rejected rows, row counts per source file and the impact of corrections."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.errors import reconcile_row_counts
from cardmart.functions.measures import money_total, ratio, total
from cardmart.operators.dedup import mark_first_per_key
from cardmart.operators.joins import union_all
from cardmart.plans.cleansing import (
    ENTITIES,
    TRANSACTIONS,
    Entity,
    deduplicate_and_parse,
    nullify_empty_strings,
)
from cardmart.plans.silver import read_cleansed
from cardmart.schemas import DATE, STRING, TableSpec, build_schema
from cardmart.sources.extracts import read_table
from cardmart.storage.table import LoadReport
from cardmart.storage.warehouse import Warehouse

REJECTED_ROWS = TableSpec(
    "quarantine",
    "rejected_rows",
    build_schema(
        table_name=STRING,
        extract_date=DATE,
        record_id=STRING,
        reason=STRING,
        raw_values=STRING,
    ),
)


def with_rejection_reason(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Label each raw row with its first rejection `reason`, or null if it passes cleansing.

    Rejected rows include all their original values as JSON in `raw_values`.
    """
    flagged_df = mark_first_per_key(
        nullify_empty_strings(raw_df).withColumn("lacks_id", ~entity.has_ids()),
        [*entity.row_key, "lacks_id"],
        entity.tie_breakers(raw_df),
        "is_chosen",
    )
    reason = (
        F.when(F.col("lacks_id"), "MISSING_ID")
        .when(~F.col("is_chosen"), "DUPLICATE")
        .otherwise(entity.fault())
    )
    raw_json = F.to_json(
        "raw",
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        },
    )
    return (
        entity.parse(flagged_df.withColumn("raw", F.struct(*raw_df.columns)))
        .withColumn("reason", reason)
        .select(
            F.lit(entity.raw_table).alias("table_name"),
            "extract_date",
            F.col(entity.natural_id).alias("record_id"),
            "reason",
            F.when(F.col("reason").isNotNull(), raw_json).alias("raw_values"),
        )
    )


def quarantine_rejects(
    warehouse: Warehouse, raw_tables: Mapping[Entity, DataFrame]
) -> LoadReport:
    """Overwrite the quarantine table with the rejected rows and reconcile row counts against the input."""
    labelled_df = union_all(
        with_rejection_reason(raw_df, entity) for entity, raw_df in raw_tables.items()
    )
    is_accepted = F.col("reason").isNull()
    observation = Observation()
    rejected_df = labelled_df.observe(
        observation, F.count_if(is_accepted).alias("kept")
    ).filter(~is_accepted)
    report = warehouse.table(REJECTED_ROWS).replace(rejected_df)
    received_count = union_all(
        raw_df.select("extract_date") for raw_df in raw_tables.values()
    ).count()
    reconcile_row_counts(
        "kept and rejected rows",
        received_count,
        observation.get["kept"] + report.rows_written,
    )
    return report


def rejected_rows(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the rejected rows of all four raw tables and return each with its ID and rejection reason."""
    warehouse = warehouse or Warehouse.temporary(spark)
    quarantine_rejects(
        warehouse,
        {
            entity: read_table(spark, source_dir, entity.raw_table)
            for entity in ENTITIES
        },
    )
    return warehouse.table(REJECTED_ROWS).read().drop("raw_values")


def reconcile_source_files(raw_df: DataFrame) -> DataFrame:
    """Count rows per extract and gateway file by outcome: missing ID, duplicate, invalid, already loaded or loaded.

    The duplicate count is the number of rows with IDs minus the number left after deduplication, so the
    duplicates themselves never need to be shuffled.
    """
    group_keys = ("extract_date", "source_file_name")
    rows_by_file = nullify_empty_strings(raw_df).groupBy(*group_keys)
    received_counts = rows_by_file.agg(
        F.count("*").alias("received"),
        F.count_if(~TRANSACTIONS.has_ids()).alias("missing_id"),
    )

    is_valid = F.col("is_valid")
    extract_date = F.col("extract_date")
    first_valid_date = F.min(F.when(is_valid, extract_date)).over(
        Window.partitionBy("transaction_id")
    )
    outcome_totals = (
        deduplicate_and_parse(raw_df.drop("authorized_at"), TRANSACTIONS)
        .withColumn("is_valid", TRANSACTIONS.fault().isNull())
        .withColumn("is_loaded", extract_date == first_valid_date)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("chosen"),
            F.count_if(is_valid).alias("valid"),
            F.count_if("is_loaded").alias("loaded"),
            money_total("amount", F.col("is_loaded")).alias("amount"),
        )
    )
    return (
        union_all([received_counts, outcome_totals])
        .groupBy(*group_keys)
        .agg(
            total("received").alias("rows_received"),
            total("missing_id").alias("rows_missing_id"),
            (total("received") - total("missing_id") - total("chosen")).alias(
                "rows_duplicate"
            ),
            (total("chosen") - total("valid")).alias("rows_invalid"),
            (total("valid") - total("loaded")).alias("rows_already_loaded"),
            total("loaded").alias("rows_loaded"),
            money_total("amount").alias("amount_loaded"),
        )
    )


def source_file_audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile every gateway file from arrival to the fact table."""
    return reconcile_source_files(read_table(spark, source_dir, TRANSACTIONS.raw_table))


def compare_published_to_corrected(silver_df: DataFrame) -> DataFrame:
    """Compare monthly totals based on each transaction's first (`published`) and latest (`corrected`) record.

    A correction that changes the date can move its transaction to another month.
    """
    transaction_window = Window.partitionBy("transaction_id").orderBy("extract_date")
    version_flags = {
        "published": F.lag("extract_date").over(transaction_window).isNull(),
        "corrected": F.lead("extract_date").over(transaction_window).isNull(),
    }
    return (
        silver_df.withColumns(version_flags)
        .filter("published OR corrected")
        .groupBy(F.trunc("transaction_date", "month").alias("month_start"))
        .agg(
            *(F.count_if(flag).alias(f"{flag}_transactions") for flag in version_flags),
            *(
                money_total("amount", F.col(flag)).alias(f"{flag}_revenue")
                for flag in version_flags
            ),
            *(
                F.count_if(F.col(flag) & F.col("is_fraud")).alias(f"{flag}_fraud_count")
                for flag in version_flags
            ),
        )
        .withColumn(
            "revenue_error",
            ratio(F.expr("published_revenue - corrected_revenue"), "corrected_revenue"),
        )
    )


def correction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the error in monthly totals caused by the fact table ignoring later corrections."""
    return compare_published_to_corrected(
        read_cleansed(
            spark, source_dir, TRANSACTIONS, ["transaction_date", "amount", "is_fraud"]
        )
    )
