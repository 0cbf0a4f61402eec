"""Fact table variants: dense keys, point-in-time joins, upserted corrections and late-arriving dimensions."""

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.logic import all_of, differs
from cardmart.operators.increments import get_applied_extract_dates, iter_pending_dates
from cardmart.operators.joins import lookup, union_all
from cardmart.operators.keys import with_dense_keys
from cardmart.operators.scd2 import join_as_of
from cardmart.operators.sieve import (
    split_by_bloom_filter,
    with_few_keys,
    without_few_keys,
)
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.cleansing import TRANSACTIONS, cleanse
from cardmart.plans.dimensions import (
    CARD,
    CUSTOMER,
    DIMENSIONS,
    MERCHANT,
    validate_load_order,
)
from cardmart.plans.facts import get_keys_as_of, build_new_facts, prepare_fact_loads
from cardmart.plans.star import open_star_schema
from cardmart.schemas import (
    BIGINT,
    DATE,
    FACT_TRANSACTIONS,
    MONEY,
    RAW_TABLES,
    SILVER_TRANSACTIONS,
    STRING,
    TableSpec,
    build_schema,
    select_fields,
)
from cardmart.sources.extracts import (
    StagedExtracts,
    collect_extract_dates,
    is_in_extracts,
    read_table,
)
from cardmart.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from cardmart.storage.table import LoadReport
from cardmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

CORRECTABLE_COLUMNS = (
    "customer_id",
    "card_id",
    "merchant_id",
    "amount",
    "fraud_score",
    "transaction_date",
    "is_fraud",
)

CORRECTED_FACTS = TableSpec(
    "gold",
    "fact_transactions_corrected",
    build_schema(
        select_fields(
            SILVER_TRANSACTIONS.schema, "transaction_id", *CORRECTABLE_COLUMNS
        ),
        first_extract=DATE,
        last_extract=DATE,
        first_amount=MONEY,
        corrections=BIGINT,
    ),
)
RELINKED_FACTS = replace(
    FACT_TRANSACTIONS,
    name="fact_transactions_relinked",
    lineage=None,
    schema=build_schema(
        FACT_TRANSACTIONS.schema,
        loaded_on=DATE,
        **{dimension.natural_id: STRING for dimension in DIMENSIONS},
        **{f"{dimension.name}_linked_on": DATE for dimension in DIMENSIONS},
    ),
)


def dense_surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Assign consecutive surrogate keys to the facts from 1, ordered by extract date and transaction id.

    These match the keys that `load_facts` assigns with `dense_keys`, computed for all loads in one sort.
    """
    facts_df = (
        open_star_schema(spark, location)
        .facts()
        .select("transaction_id", "extract_date")
    )
    return with_dense_keys(
        facts_df, "transaction_key", ["extract_date", "transaction_id"]
    )


def fact_point_in_time(spark: SparkSession, location: str) -> DataFrame:
    """Join each fact to the dimension versions valid on its transaction date rather than its load date.

    History starts with the first extract, so a member's first version is backdated to cover all earlier dates.
    """
    star = open_star_schema(spark, location)
    columns_by_dimension = {
        CUSTOMER: {"customer_start": "start_date", "customer_city": "city"},
        CARD: {"card_start": "start_date", "card_tier": "card_tier"},
        MERCHANT: {"merchant_start": "start_date", "risk_level": "risk_level"},
    }
    facts_df = star.facts().select(
        *TRANSACTIONS.required_ids, "transaction_date", "amount"
    )
    for dimension, columns in columns_by_dimension.items():
        versions_df = star.versions(dimension)
        as_of = F.col("transaction_date")
        facts_df = join_as_of(
            facts_df,
            versions_df,
            dimension.natural_id,
            as_of,
            columns,
            backdate_first=True,
            skew=star.skew,
        )
    return facts_df.drop(*(dimension.natural_id for dimension in columns_by_dimension))


@dataclass(frozen=True)
class UpsertReport:
    """Row counts for an upsert. `corrected` counts the updated rows whose values changed."""

    inserted: int = 0
    updated: int = 0
    corrected: int = 0


def upsert_facts(
    warehouse: Warehouse, extract_df: DataFrame, day: date
) -> UpsertReport:
    """Insert an extract's new transactions and update the existing ones. Rerunning a load is a no-op.

    The table holds one row per id, partitioned into slices by `first_extract`. New transactions form
    a new slice, and only slices containing resent transactions are rewritten. The other rows in
    those slices, and the new transactions, are written without a shuffle.
    """
    table = warehouse.table(CORRECTED_FACTS)
    join_keys = ["transaction_id"]
    if table.has_applied(day.isoformat()):
        return UpsertReport()
    validate_load_order(table, day)
    values = F.struct(*CORRECTABLE_COLUMNS)
    is_matched = F.col("stored").isNotNull()
    is_corrected = F.col("is_corrected")
    lineage_columns = {
        "first_extract": F.coalesce("first_extract", F.lit(day)),
        "last_extract": F.lit(day),
        "first_amount": F.coalesce("first_amount", "amount"),
        "corrections": F.coalesce("corrections", F.lit(0))
        + is_corrected.cast("bigint"),
    }
    with scratch_scope(warehouse.spark):
        resent_ids_df = materialize(
            with_few_keys(table.read().select(*join_keys), extract_df, join_keys)
        )
        existing_df = with_few_keys(table.read(), resent_ids_df, join_keys).select(
            *join_keys,
            values.alias("stored"),
            "first_extract",
            "first_amount",
            "corrections",
        )
        maybe_resent_df, new_df = split_by_bloom_filter(
            extract_df, resent_ids_df, join_keys
        )
        incoming_df = union_all(
            [lookup(maybe_resent_df, existing_df, join_keys), new_df]
        )
        compared_df = incoming_df.withColumn(
            "is_corrected", is_matched & differs(F.col("stored"), values)
        )
        upserts_df, metrics = materialize_with_metrics(
            compared_df.withColumns(lineage_columns),
            updated=F.count_if(is_matched),
            corrected=F.count_if(is_corrected),
            slices=F.collect_set(F.col("first_extract").cast("string")),
        )
        merged_df = union_all(
            [
                without_few_keys(
                    table.read_slices(metrics["slices"]), resent_ids_df, join_keys
                ),
                upserts_df,
            ]
        )
        table.replace_slices(
            metrics["slices"],
            merged_df,
            F.col("first_extract"),
            day.isoformat(),
            rebalance=False,
        )
    report = UpsertReport(
        metrics["rows"] - metrics["updated"], metrics["updated"], metrics["corrected"]
    )
    log.info("%s on %s: %s", CORRECTED_FACTS.full_name, day, report)
    return report


def fact_upsert_corrections(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the extracts in date order, keeping the latest valid record for each transaction.

    Each row also records its first and last extract dates, its original amount, and its number of
    corrections. A pending extract that is older than the table's latest raises `LoadOrderError`.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    table = warehouse.table(CORRECTED_FACTS)
    applied_dates = get_applied_extract_dates(table)
    raw_df = read_table(spark, source_dir, TRANSACTIONS.raw_table).filter(
        ~is_in_extracts(applied_dates)
    )
    with StagedExtracts(
        cleanse(raw_df, TRANSACTIONS, CORRECTABLE_COLUMNS, from_files=True)
    ) as pending_extracts:
        for day in iter_pending_dates(
            pending_extracts.days, applied_dates, CORRECTED_FACTS.full_name
        ):
            upsert_facts(warehouse, pending_extracts.read(day), day)
    return table.read()


def load_and_relink_facts(
    warehouse: Warehouse, extract_df: DataFrame, day: date
) -> LoadReport:
    """Append an extract's new facts, and backfill null dimension keys that can be resolved as of `day`.

    Only facts with unresolved keys are rewritten. Fully resolved facts are marked settled and never rewritten.
    """
    table = warehouse.table(RELINKED_FACTS)
    link_dates = {
        f"{dim.name}_linked_on": F.when(F.col(dim.key).isNotNull(), day)
        for dim in DIMENSIONS
    }
    new_df = build_new_facts(warehouse, table, extract_df, day).withColumns(
        {"loaded_on": F.lit(day), **link_dates}
    )
    unresolved_df = table.read_open()
    skew = SkewStrategy(unresolved_df, "transaction_id")
    for dimension in DIMENSIONS:
        keys_df = get_keys_as_of(warehouse, dimension, day).withColumnRenamed(
            dimension.key, "offered_key"
        )
        linked_on_column = f"{dimension.name}_linked_on"
        updates = {
            dimension.key: F.coalesce(dimension.key, "offered_key"),
            linked_on_column: F.coalesce(
                linked_on_column, F.when(F.col("offered_key").isNotNull(), day)
            ),
        }
        unresolved_df = (
            lookup(unresolved_df, keys_df, [dimension.natural_id], skew=skew)
            .withColumns(updates)
            .drop("offered_key")
        )
    facts_df = union_all([unresolved_df, new_df])
    has_all_keys = all_of(F.col(dimension.key).isNotNull() for dimension in DIMENSIONS)
    return replace(
        table.revise(facts_df, settled=has_all_keys, label=day.isoformat()),
        rows_expired=0,
    )


def find_late_resolved_keys(facts_df: DataFrame) -> DataFrame:
    """Return one row per fact and dimension whose key was null at load time, with the days taken to resolve it."""
    link_structs = (
        F.struct(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.natural_id).alias("natural_id"),
            "loaded_on",
            F.col(f"{dimension.name}_linked_on").alias("repaired_on"),
        )
        for dimension in DIMENSIONS
    )
    return (
        facts_df.select("transaction_id", F.inline(F.array(*link_structs)))
        .filter(differs(F.col("loaded_on"), F.col("repaired_on")))
        .withColumn("days_waited", F.datediff("repaired_on", "loaded_on"))
    )


def fact_late_key_repair(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load facts, backfill keys for late-arriving customers, cards and merchants, and return the repairs.

    `repaired_on` and `days_waited` are null where the dimension member is still missing.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    table = warehouse.table(RELINKED_FACTS)
    applied_dates = get_applied_extract_dates(table)
    extract_dates = collect_extract_dates(
        *(read_table(spark, source_dir, name) for name in RAW_TABLES)
    )
    with prepare_fact_loads(warehouse, source_dir, applied_dates) as extracts:
        for day in iter_pending_dates(
            extract_dates, applied_dates, RELINKED_FACTS.full_name
        ):
            load_and_relink_facts(warehouse, extracts.read(day), day)
    return find_late_resolved_keys(table.read())
