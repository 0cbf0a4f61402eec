"""Data quality audit. Failed checks are reported rather than raised; the caller decides how to handle them."""

from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardmart.operators.checks import (
    CHECK_ID_COLUMNS,
    Check,
    compute_check_metrics,
    check_status,
)
from cardmart.operators.small_tables import create_local_df
from cardmart.plans.bronze import DEFAULT_LOAD_TIME
from cardmart.plans.cleansing import (
    CARDS,
    CUSTOMERS,
    ENTITIES,
    MERCHANTS,
    TRANSACTIONS,
    Entity,
    nullify_empty_strings,
)
from cardmart.plans.dimensions import get_latest_extract_date
from cardmart.plans.facts import load_facts
from cardmart.plans.layers import load_layers
from cardmart.plans.star import is_warehouse
from cardmart.quality import checklist
from cardmart.schemas import (
    BIGINT,
    DATE,
    FACT_TRANSACTIONS,
    GOLD_TABLES,
    LAYER_TABLES,
    STRING,
    TableSpec,
    build_schema,
)
from cardmart.sources.extracts import collect_extract_dates, read_table
from cardmart.storage.scratch import scratch_scope
from cardmart.storage.table import LoadReport
from cardmart.storage.warehouse import Warehouse

QUALITY_RESULTS = TableSpec(
    "audit",
    "quality_results",
    build_schema(
        extract_date=DATE,
        section=STRING,
        table_name=STRING,
        check_name=STRING,
        measured=BIGINT,
        status=STRING,
        detail=STRING,
    ),
)


def _with_check_status(results: DataFrame) -> DataFrame:
    """Add `status` (null for row counts) and, for failed checks, a `detail` message such as `3 nulls found`."""
    section = F.col("section")
    measured = F.col("measured")
    failure_message = F.coalesce(
        *(
            F.when(section == name, message)
            for name, message in checklist.FAILURE_MESSAGES.items()
        )
    )
    status = F.when(section != checklist.ROW_COUNT_SECTION, check_status(measured))
    detail = F.when(
        status == "FAIL", F.concat_ws(" ", measured.cast("string"), failure_message)
    )
    return results.withColumns({"status": status, "detail": detail})


def audit_warehouse(
    warehouse: Warehouse,
    as_of_date: date,
    checks: Sequence[Check] = checklist.FULL_AUDIT_CHECKS,
    versions: Mapping[TableSpec, int] | None = None,
) -> DataFrame:
    """Run `checks` on the given table `versions` (latest by default), using `as_of_date` as the current date."""
    specs, versions = {spec.full_name: spec for spec in LAYER_TABLES}, versions or {}

    def read_snapshot(table_name: str) -> DataFrame:
        spec = specs[table_name]
        return (
            warehouse.table(spec)
            .read(versions.get(spec))
            .withColumn("extract_date", F.lit(as_of_date))
        )

    metrics = compute_check_metrics(warehouse.spark, checks, read_snapshot)
    return _with_check_status(
        metrics.select(F.lit(as_of_date).alias("extract_date"), "*")
    )


def audit_current_state(
    spark: SparkSession, location: str, as_of_date: date, section: str | None = None
) -> DataFrame:
    """Audit the current warehouse at `location`, including dangling keys, optionally limited to one `section`."""
    checks = [
        check
        for check in checklist.FULL_AUDIT_CHECKS + checklist.DANGLING_KEY_CHECKS
        if section in (None, check.section)
    ]
    if not checks:
        raise ValueError(f"the audit has no section {section}")
    return audit_warehouse(
        Warehouse.existing(spark, location, schema_prefix=None), as_of_date, checks
    )


def audit_history(
    spark: SparkSession,
    location: str,
    checks: Sequence[Check],
    entities: Collection[Entity] = ENTITIES,
) -> DataFrame:
    """Return the results of `checks` after each load that contained rows for any of `entities`.

    For a warehouse, earlier loads use the recorded results and the latest load is audited again.
    For a directory of extracts, the layers the checks need are loaded into a temporary warehouse and audited after each load.
    """
    if is_warehouse(spark, location):
        return _get_recorded_and_current_results(
            Warehouse(spark, location, schema_prefix=None), checks, entities
        )
    with scratch_scope(spark):
        return _audit_trial_loads(spark, location, checks, entities)


def _get_recorded_and_current_results(
    warehouse: Warehouse, checks: Sequence[Check], entities: Collection[Entity]
) -> DataFrame:
    recorded = warehouse.table(QUALITY_RESULTS).read()
    check_ids = [
        ".".join(getattr(check, column) for column in CHECK_ID_COLUMNS)
        for check in checks
    ]
    results = recorded.filter(F.concat_ws(".", *CHECK_ID_COLUMNS).isin(check_ids))
    if latest_date := max(
        filter(
            None,
            (get_latest_extract_date(warehouse.table(spec)) for spec in GOLD_TABLES),
        ),
        default=None,
    ):
        results = results.filter(F.col("extract_date") < latest_date).unionByName(
            audit_warehouse(warehouse, latest_date, checks)
        )

    bronze_results = recorded.filter(
        F.col("table_name").isin([entity.bronze.full_name for entity in entities])
    )
    empty_loads = (
        bronze_results.groupBy("extract_date")
        .agg(F.max("measured").alias("rows"))
        .filter("rows = 0")
    )
    return results.join(empty_loads, "extract_date", "left_anti")


def _audit_trial_loads(
    spark: SparkSession,
    source_dir: str,
    checks: Sequence[Check],
    entities: Collection[Entity],
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    raw_tables = {
        entity: read_table(spark, source_dir, entity.raw_table) for entity in entities
    }
    audited_specs = {
        spec
        for spec in LAYER_TABLES
        for check in checks
        if check.table_name == spec.full_name
    }
    with_gold = not audited_specs.isdisjoint(GOLD_TABLES)

    def load_bronze(extract_date: date, entity: Entity) -> LoadReport:
        extract = nullify_empty_strings(
            raw_tables[entity].filter(F.col("extract_date") == extract_date)
        )
        return warehouse.table(entity.bronze).replace(
            extract.withColumn("load_date", F.lit(DEFAULT_LOAD_TIME))
        )

    def get_latest_versions(*specs: TableSpec) -> dict[TableSpec, int]:
        return {spec: warehouse.table(spec).version().number for spec in specs}

    def load_facts_if_audited(
        extract_date: date, versions: dict[TableSpec, int]
    ) -> dict[TableSpec, int]:
        if FACT_TRANSACTIONS in audited_specs:
            load_facts(
                warehouse,
                warehouse.table(TRANSACTIONS.silver).read(
                    versions[TRANSACTIONS.silver]
                ),
                extract_date,
            )
        return versions | get_latest_versions(FACT_TRANSACTIONS)

    def audit_load(extract_date: date, load_future: Future) -> list[Row]:
        return audit_warehouse(
            warehouse, extract_date, checks, load_future.result()
        ).collect()

    # Table versions are immutable, so one day's fact load and audit can run while the next day's other tables are written.
    inheritable = inheritable_thread_target(spark)
    audit_futures = []
    with ThreadPoolExecutor(1) as fact_pool, ThreadPoolExecutor(1) as audit_pool:
        for extract_date in collect_extract_dates(*raw_tables.values()):
            load_layers(
                warehouse,
                extract_date,
                partial(load_bronze, extract_date),
                entities,
                with_gold,
                with_facts=False,
            )
            load_future = fact_pool.submit(
                inheritable(load_facts_if_audited),
                extract_date,
                get_latest_versions(TRANSACTIONS.silver, *audited_specs),
            )
            audit_futures.append(
                audit_pool.submit(inheritable(audit_load), extract_date, load_future)
            )
    return create_local_df(
        spark,
        (row.asDict() for future in audit_futures for row in future.result()),
        QUALITY_RESULTS.schema,
    )


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Audit all three layers after each load: 14 row counts and 27 checks, with details for failures."""
    return audit_history(spark, location, checklist.FULL_AUDIT_CHECKS)


def _select_violations(results: DataFrame) -> DataFrame:
    return results.select(
        "extract_date",
        "table_name",
        "check_name",
        F.col("measured").alias("violations"),
        "status",
    )


def audit_layer_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows of the 14 bronze, silver and gold tables after each load."""
    return audit_history(spark, location, checklist.ROW_COUNT_CHECKS).select(
        "extract_date",
        F.substring_index("table_name", "_", 1).alias("layer"),
        "table_name",
        F.col("measured").alias("row_count"),
    )


def audit_null_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count the bronze and silver rows with a null natural key after each load."""
    return _select_violations(audit_history(spark, location, checklist.NULL_KEY_CHECKS))


def audit_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicates (rows beyond the first per natural key) in bronze, silver and the fact table after each load.

    Every row with a null key also counts as a violation.
    """
    return _select_violations(
        audit_history(
            spark,
            location,
            checklist.BRONZE_DUPLICATE_KEY_CHECKS + checklist.DUPLICATE_KEY_CHECKS,
        )
    )


def audit_invalid_values(spark: SparkSession, location: str) -> DataFrame:
    """Count the silver rows with an invalid age, email, credit limit, amount, fraud score or date after each load."""
    return _select_violations(
        audit_history(
            spark,
            location,
            checklist.INVALID_VALUE_CHECKS,
            (CUSTOMERS, CARDS, TRANSACTIONS),
        )
    )


def audit_unmatched_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the cumulative count of facts with a null customer, card, merchant or date key after each load."""
    return _select_violations(
        audit_history(spark, location, checklist.UNMATCHED_KEY_CHECKS)
    )


def audit_scd2_integrity(
    spark: SparkSession, location: str, inherited_dir: str | None = None
) -> DataFrame:
    """Check the SCD2 dimensions and the legacy history for multiple current rows and inconsistent end dates.

    The legacy history is stored with the extracts. For a warehouse it is checked only if `inherited_dir` is given.
    """
    results = audit_history(
        spark, location, checklist.SCD2_INTEGRITY_CHECKS, (CUSTOMERS, CARDS, MERCHANTS)
    )
    if inherited_dir or not is_warehouse(spark, location):
        read_legacy_table = partial(read_table, spark, inherited_dir or location)
        legacy_results = _with_check_status(
            compute_check_metrics(
                spark, checklist.LEGACY_SCD2_INTEGRITY_CHECKS, read_legacy_table
            )
        )
        exploded_dates = F.explode(
            F.lit(collect_extract_dates(results)).cast("array<date>")
        )
        results = results.unionByName(
            legacy_results.withColumn("extract_date", exploded_dates)
        )
    return _select_violations(results)
