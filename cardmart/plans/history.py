"""SCD Type 2 variants and migration of dimension history from a legacy warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmart.errors import reconcile_row_counts
from cardmart.operators.scd2 import repair_history
from cardmart.plans.dimensions import (
    CARD,
    CUSTOMER,
    MERCHANT,
    Dimension,
    catch_up_dimension,
    get_latest_extract_date,
    load_dimension,
)
from cardmart.plans.silver import read_cleansed
from cardmart.schemas import (
    BIGINT,
    DATE,
    LEGACY_CUSTOMERS,
    STRING,
    TableSpec,
    build_schema,
)
from cardmart.sources.extracts import read_table
from cardmart.storage.scratch import materialize
from cardmart.storage.warehouse import Warehouse


def _make_dimension_variant(
    base: Dimension, table_name: str, schema: StructType, **policy_overrides
) -> Dimension:
    spec = replace(base.table, name=table_name, schema=schema)
    return replace(base, table=spec, policy=replace(base.policy, **policy_overrides))


NULL_SAFE_CUSTOMER = _make_dimension_variant(
    CUSTOMER, "dim_customer_null_safe", CUSTOMER.table.schema, null_safe=True
)
LEGACY_CUSTOMER_DIMENSION = _make_dimension_variant(
    CUSTOMER, "dim_customer_inherited", LEGACY_CUSTOMERS, repeated_ids=True
)
REFRESHED_CARD = _make_dimension_variant(
    CARD,
    "dim_card_refreshed",
    build_schema(CARD.table.schema, last_seen=DATE),
    overwritten=("customer_id", "expiry_date", "is_expired"),
)
LISTED_MERCHANT = _make_dimension_variant(
    MERCHANT,
    "dim_merchant_listed",
    build_schema(MERCHANT.table.schema, end_reason=STRING),
    close_absent=True,
)

REPAIRED_CUSTOMERS = replace(
    LEGACY_CUSTOMER_DIMENSION.table, name="dim_customer_repaired"
)
REPLACED_CUSTOMER_KEYS = TableSpec(
    "gold", "replaced_customer_keys", build_schema(customer_key=BIGINT, kept_key=BIGINT)
)


def import_history(
    warehouse: Warehouse, spec: TableSpec, history_df: DataFrame
) -> None:
    """Import existing versions unchanged, including their surrogate keys, if the target table is empty."""
    table = warehouse.table(spec)
    if table.version().rows == 0:
        table.revise(history_df, settled=~F.col("is_current"))


def scd2_merge_existing(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Import the legacy customer history without repairing it, then merge the extracts into it.

    Ids with no current row are reopened, and new surrogate keys start above the highest legacy key.
    `legacy_key` holds the surrogate key for legacy rows and is null for new rows.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    legacy_df = read_table(spark, source_dir, "legacy_customer_history")
    import_history(warehouse, LEGACY_CUSTOMER_DIMENSION.table, legacy_df)
    merged_df = catch_up_dimension(warehouse, LEGACY_CUSTOMER_DIMENSION, source_dir)
    key_col, *other_cols = merged_df.columns
    is_legacy = F.col(key_col) <= legacy_df.agg(F.max(key_col)).scalar()
    return merged_df.select(
        key_col, F.when(is_legacy, F.col(key_col)).alias("legacy_key"), *other_cols
    )


def scd2_null_safe(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build customer history in which a tracked value changing to or from null also opens a version.

    The latest extract is then merged again to verify idempotency. The check would fail if two
    nulls were treated as different values.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    catch_up_dimension(warehouse, NULL_SAFE_CUSTOMER, source_dir)
    table = warehouse.table(NULL_SAFE_CUSTOMER.table)
    if latest_date := get_latest_extract_date(table):
        replay_df = read_cleansed(spark, source_dir, CUSTOMER.entity).filter(
            F.col("extract_date") == latest_date
        )
        report = load_dimension(warehouse, NULL_SAFE_CUSTOMER, replay_df, latest_date)
        reconcile_row_counts(
            f"repeating the load of {latest_date}", 0, report.rows_written
        )
    return table.read()


def scd2_overwrite_untracked(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build card history, overwriting cardholder and expiry on the current version (SCD Type 1).

    `last_seen` is the date of the latest extract that confirmed a version.
    """
    return catch_up_dimension(
        warehouse or Warehouse.temporary(spark), REFRESHED_CARD, source_dir
    )


def scd2_close_deleted(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build merchant history, soft-deleting merchants missing from an extract and reopening any that reappear.

    `end_reason` records whether a closed version was DELETED or CHANGED.
    """
    return catch_up_dimension(
        warehouse or Warehouse.temporary(spark), LISTED_MERCHANT, source_dir
    )


def scd2_repair_history(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Repair the legacy customer history and return the action taken on each version.

    Writes the repaired dimension and a mapping from dropped to retained surrogate keys, which
    can be used to remap existing facts.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    legacy_df = read_table(spark, source_dir, "legacy_customer_history")
    repaired_df = materialize(
        repair_history(legacy_df, CUSTOMER.key, CUSTOMER.natural_id)
    )
    is_dropped = F.col("action") == "DROPPED"
    warehouse.table(REPAIRED_CUSTOMERS).replace(repaired_df.filter(~is_dropped))
    warehouse.table(REPLACED_CUSTOMER_KEYS).replace(repaired_df.filter(is_dropped))
    return repaired_df.select(
        "customer_key",
        "customer_id",
        "start_date",
        "end_date",
        "is_current",
        "kept_key",
        "action",
    )
