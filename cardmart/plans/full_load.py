"""Entry point for the end-to-end warehouse load: source, landing, bronze, silver, gold and audit."""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.errors import SourceLayoutError
from cardmart.operators.increments import get_applied_extract_dates, iter_pending_dates
from cardmart.operators.small_tables import create_local_df
from cardmart.plans.bronze import load_bronze
from cardmart.plans.cleansing import ENTITIES, Entity
from cardmart.plans.dimensions import DIMENSIONS, validate_load_order
from cardmart.plans.gold import create_gold_tables
from cardmart.plans.ingest import load_configured
from cardmart.plans.layers import load_layers
from cardmart.plans.marts import refresh_marts
from cardmart.quality.audit import QUALITY_RESULTS, audit_warehouse
from cardmart.quality.checklist import RECORDED_CHECKS
from cardmart.schemas import (
    BIGINT,
    DATE,
    FACT_TRANSACTIONS,
    GOLD_TABLES,
    LAYER_TABLES,
    RAW_TABLES,
    STRING,
    TableSpec,
    build_schema,
)
from cardmart.session import run_steps_concurrently
from cardmart.sources.extracts import (
    SingleExtractSource,
    ParquetSource,
    Source,
    collect_extract_dates,
)
from cardmart.storage.table import LoadReport, Table
from cardmart.storage.warehouse import Warehouse

LOAD_LOG = TableSpec(
    "audit",
    "load_log",
    build_schema(
        extract_date=DATE,
        table_name=STRING,
        rows_written=BIGINT,
        rows_expired=BIGINT,
        rows_after=BIGINT,
    ),
)


def run_load(
    source: Source,
    warehouse: Warehouse,
    run_date: date,
    load_time: datetime | None = None,
    with_marts: bool = True,
    configuration: DataFrame | None = None,
) -> DataFrame:
    """Load the extract for `run_date`, as of that date, and return the row counts for each table.

    Bronze and silver are overwritten and gold is loaded incrementally. Audit results are stored in
    `audit.quality_results`; failed checks never stop the load. `with_marts` also refreshes the
    daily summary. An interrupted run is safe to retry. The entry in `audit.load_log` is
    written last and marks the load as complete.

    With a `configuration`, its entries determine what is landed and which bronze tables are overwritten. If they
    do not load all four tables that silver reads, `SourceLayoutError` is raised before the silver load.
    """
    spark = warehouse.spark
    load_time = load_time or datetime.now(UTC)
    for table in create_gold_tables(warehouse):
        validate_load_order(table, run_date)

    extract = SingleExtractSource(source, run_date)
    bronze_reports = (
        {}
        if configuration is None
        else _get_bronze_reports(
            load_configured(warehouse, configuration, extract, load_time)
        )
    )

    def ensure_bronze_loaded(entity: Entity) -> LoadReport:
        return bronze_reports.get(entity) or load_bronze(
            warehouse, entity, extract.read(entity.raw_table), load_time
        )

    def run_audit() -> None:
        _record(
            warehouse.table(QUALITY_RESULTS),
            audit_warehouse(warehouse, run_date, RECORDED_CHECKS),
            run_date,
        )

    attempt_reports = load_layers(warehouse, run_date, ensure_bronze_loaded)
    if with_marts:
        refresh_marts(warehouse, run_date)
    _, reports = run_steps_concurrently(
        spark,
        run_audit,
        lambda: list(_recount_across_attempts(attempt_reports, warehouse, run_date)),
    )
    report_df = create_local_df(
        spark,
        ({"extract_date": run_date, **asdict(report)} for report in reports),
        LOAD_LOG.schema,
    )
    _record(warehouse.table(LOAD_LOG), report_df, run_date)
    return report_df


def _get_bronze_reports(entries_df: DataFrame) -> dict[Entity, LoadReport]:
    """Return each entity's bronze report from a configured load. Raise if one is missing, to avoid using stale rows."""
    reports = {}
    for entity in ENTITIES:
        matches_entity = (F.col("source_table") == entity.raw_table) & (
            F.lower("target_table") == entity.bronze.name
        )
        if not (
            entry := entries_df.filter(
                matches_entity & (F.col("status") == "LOADED")
            ).first()
        ):
            raise SourceLayoutError(
                f"no entry of the configuration loaded {entity.raw_table} as {entity.bronze.name}"
            )
        reports[entity] = LoadReport(
            entity.bronze.full_name, entry.rows_loaded, 0, entry.rows_loaded
        )
    return reports


def _recount_across_attempts(
    reports: Iterable[LoadReport], warehouse: Warehouse, day: date
) -> Iterator[LoadReport]:
    """Recompute gold row counts since the last load before `day`, to include rows from interrupted attempts."""
    previous_loads_df = (
        warehouse.table(LOAD_LOG).read().filter(F.col("extract_date") < day)
    )
    totals_df = previous_loads_df.groupBy("table_name").sum(
        "rows_written", "rows_expired"
    )
    logged_counts = {name: counts for name, *counts in totals_df.collect()}
    expired_counts = {
        dim.table.full_name: warehouse.table(dim.table).version().settled_rows
        for dim in DIMENSIONS
    }
    gold_table_names = {spec.full_name for spec in GOLD_TABLES}
    for report in reports:
        if report.table_name in gold_table_names:
            prev_written, prev_expired = logged_counts.get(report.table_name, (0, 0))
            newly_expired = expired_counts.get(report.table_name, 0) - prev_expired
            report = replace(
                report,
                rows_written=report.rows_after - prev_written,
                rows_expired=newly_expired,
            )
        yield report


def _record(log_table: Table, entries_df: DataFrame, day: date) -> None:
    """Write a load's few dozen entries to a log table, replacing any from an earlier attempt for the same date."""
    other_dates_df = log_table.read().filter(F.col("extract_date") != day)
    log_table.replace(
        other_dates_df.unionByName(entries_df).coalesce(1), day.isoformat()
    )


def run_pending_loads(
    source: Source,
    warehouse: Warehouse,
    with_marts: bool = True,
    configuration: DataFrame | None = None,
) -> None:
    """Load, in date order, every extract in `source` that has not been fully loaded into the warehouse.

    An out-of-order extract raises `LoadOrderError` after the others are loaded,
    until it has been backfilled with `restate_gold`.
    """
    # Opening a table registers it in the catalog, so that it can be queried even if nothing is pending.
    for spec in LAYER_TABLES:
        warehouse.table(spec)
    logged_dates = get_applied_extract_dates(warehouse.table(LOAD_LOG))
    restated_dates = [
        day
        for day in get_applied_extract_dates(warehouse.table(FACT_TRANSACTIONS))
        if logged_dates and day < logged_dates[-1]
    ]
    for day in iter_pending_dates(
        collect_extract_dates(*map(source.read, RAW_TABLES)),
        logged_dates + restated_dates,
        "the warehouse",
    ):
        run_load(
            source, warehouse, day, with_marts=with_marts, configuration=configuration
        )


def warehouse_full_run(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run every pending load, and return the written, expired and total row counts per load and table.

    Marts are skipped for a temporary warehouse, since no report could open it.
    """
    target = warehouse or Warehouse.temporary(spark)
    run_pending_loads(
        ParquetSource(spark, source_dir), target, with_marts=warehouse is not None
    )
    return target.table(LOAD_LOG).read()
