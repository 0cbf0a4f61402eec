"""Load, audit and query a card transaction warehouse."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardmart.errors import WarehouseError
from cardmart.jobs import JOB_GROUPS, JOBS
from cardmart.plans.bronze import load_partner_files
from cardmart.plans.dimensions import DIMENSIONS, get_latest_extract_date
from cardmart.plans.full_load import LOAD_LOG, run_load, run_pending_loads
from cardmart.plans.ingest import ingest
from cardmart.plans.marts import refresh_marts
from cardmart.plans.restatement import restate_gold
from cardmart.plans.silver import load_partner_silver
from cardmart.plans.views import publish_pascal_case_views
from cardmart.quality.audit import audit_warehouse
from cardmart.quality.checklist import FULL_AUDIT_CHECKS, EXTENDED_CHECKS
from cardmart.schemas import SOURCE_TABLES
from cardmart.session import build_session
from cardmart.sources.csv_export import CsvExportSource
from cardmart.sources.database import DatabaseSource
from cardmart.sources.extracts import ParquetSource, Source
from cardmart.sources.partner_files import read_file_lines
from cardmart.storage.editions import Editions
from cardmart.storage.files import Files
from cardmart.storage.scratch import materialize
from cardmart.storage.warehouse import Warehouse
from cardmart.streaming.fraud import AlertStream, DailyFraudStream, SessionStream
from cardmart.streaming.loads import DimensionStream, FactStream
from cardmart.streaming.quality import QualityStream

STREAMS = {
    **{
        f"{each.name}s": partial(DimensionStream, dimension=each) for each in DIMENSIONS
    },
    "facts": FactStream,
    "alerts": AlertStream,
    "daily-fraud": DailyFraudStream,
    "sessions": SessionStream,
    "quality": QualityStream,
}
EXIT_CHECKS_FAILED = 3
_SOURCES_FILE_HELP = (
    "a CSV file with source_id, source_table, target_table and is_enabled"
)
_JOB_DIR_OPTIONS = {
    "reviews_dir": "the folder with fraud_reviews.parquet, if it is not the location",
    "rates_dir": "the folder with exchange_rates.parquet, if it is not the location",
    "inherited_dir": "the folder with legacy_customer_history.parquet, if it is not the location",
    "export_dir": "where star_flat_export publishes",
}


class UsageError(WarehouseError):
    """The options given do not go together."""


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.schema_prefix, options.buckets)


def _source(spark: SparkSession, options: Namespace) -> Source:
    day = options.date or date.today()
    if options.format == "csv":
        return CsvExportSource(spark, options.source, day, options.multi_line)
    if options.format == "jdbc":
        return DatabaseSource(
            spark, extract_date=day, **json.loads(Path(options.source).read_text())
        )
    return ParquetSource(spark, options.source)


def _read_ingest_config(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(
        path,
        SOURCE_TABLES["ingest_sources"],
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def jobs() -> None:
    """List the jobs that `run` accepts."""
    for heading, group in JOB_GROUPS.items():
        print(heading)
        for job in group:
            print(f"  {job.__name__:34}{job.__doc__.splitlines()[0]}")


def land(spark: SparkSession, options: Namespace) -> None:
    """Copy the source tables that a list names to the landing area as CSV, and report on each entry."""
    _write_or_show(
        ingest(
            _read_ingest_config(spark, options.list),
            _source(spark, options),
            options.landing,
        ),
        options,
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Load extracts through bronze and silver into gold, and audit each load."""
    source = _source(spark, options)
    warehouse = _warehouse(spark, options)
    configuration = _read_ingest_config(spark, options.list) if options.list else None
    if options.date:
        run_load(source, warehouse, options.date, configuration=configuration)
    else:
        run_pending_loads(source, warehouse, configuration=configuration)


def restate(spark: SparkSession, options: Namespace) -> None:
    """Take an extract that came after later ones into gold, and list the rows that this changes."""
    if not options.date:
        raise UsageError("restate needs the --date of the late extract")
    warehouse = Warehouse.existing(spark, options.warehouse, options.schema_prefix)
    changes = restate_gold(_source(spark, options), warehouse, options.date)
    refresh_marts(warehouse, options.date)
    _write_or_show(changes, options)


def partner_files(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of gateway CSV files into bronze and silver, quarantining those with a wrong header."""
    warehouse = _warehouse(spark, options)
    load_partner_files(warehouse, read_file_lines(spark, options.folder))
    load_partner_silver(warehouse, options.date or date.today())


def run(spark: SparkSession, options: Namespace) -> None:
    """Run one job and show or write its result."""
    job = JOBS[options.job]
    settings = {
        name: value
        for name in ("warehouse", *_JOB_DIR_OPTIONS)
        if (value := getattr(options, name))
    }
    if refused := settings.keys() - inspect.signature(job).parameters.keys():
        raise UsageError(f"{options.job} takes no --{min(refused).replace('_', '-')}")
    if options.warehouse:
        settings["warehouse"] = _warehouse(spark, options)
    _write_or_show(job(spark, options.location, **settings), options)


def audit(spark: SparkSession, options: Namespace) -> int | None:
    """Check the stored tables as they are now."""
    warehouse = Warehouse.existing(spark, options.warehouse, schema_prefix=None)
    today = get_latest_extract_date(warehouse.table(LOAD_LOG)) or date.today()
    results = materialize(
        audit_warehouse(
            warehouse,
            today,
            FULL_AUDIT_CHECKS + (EXTENDED_CHECKS if options.thorough else ()),
        )
    )
    _write_or_show(results.orderBy("section", "table_name", "check_name"), options)
    return (
        EXIT_CHECKS_FAILED
        if options.strict and not results.filter("status = 'FAIL'").isEmpty()
        else None
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Query the stored tables, such as gold.dim_card, in Spark SQL."""
    prefix = (
        f"{options.schema_prefix}stored_"
        if options.pascal_case
        else options.schema_prefix
    )
    warehouse = Warehouse.existing(spark, options.warehouse, prefix)
    if options.pascal_case:
        publish_pascal_case_views(warehouse, options.schema_prefix)
    _write_or_show(spark.sql(options.statement), options)


def follow(spark: SparkSession, options: Namespace) -> None:
    """Keep tables current from the Parquet files that arrive in a folder."""
    job = STREAMS[options.stream](_warehouse(spark, options), options.inbox)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of many loads, and print the folders that no current table needs any more."""
    warehouse = Warehouse.existing(spark, options.warehouse, options.schema_prefix)
    tables = warehouse.stored_tables()
    for table in tables:
        table.compact()
    landing = f"{warehouse.root}/landing"
    landed = sorted(
        name
        for name in Files(spark, landing).names_in(landing)
        if not name.startswith("_")
    )
    for owner in (*tables, *(Editions(spark, f"{landing}/{name}") for name in landed)):
        for folder in owner.superseded_folders():
            print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cardmart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--schema-prefix",
        default="",
        help="put before bronze, silver and gold in the catalog",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=0,
        help="buckets of a new warehouse's index of fact ids",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, shows_rows: bool = False) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        if shows_rows:
            added.add_argument(
                "--rows", type=int, default=60, help="how many rows to show"
            )
            added.add_argument(
                "--output", help="write all rows to this new Parquet folder instead"
            )
        return added

    def with_source(added: ArgumentParser, date_help: str) -> ArgumentParser:
        added.add_argument(
            "source",
            help="a folder, or for jdbc a JSON file with the fields of DatabaseSource",
        )
        added.add_argument(
            "--format", choices=("parquet", "csv", "jdbc"), default="parquet"
        )
        added.add_argument("--date", type=date.fromisoformat, help=date_help)
        added.add_argument(
            "--multi-line", action="store_true", help="CSV values may hold line breaks"
        )
        return added

    command(jobs)

    added = with_source(
        command(land, shows_rows=True),
        "the day of the extract, if the source does not say",
    )
    added.add_argument("list", help=_SOURCES_FILE_HELP)
    added.add_argument("landing")

    added = with_source(command(load), "load this extract instead of all pending ones")
    added.add_argument("warehouse")
    added.add_argument(
        "--list", help=f"the tables to land and load into bronze: {_SOURCES_FILE_HELP}"
    )

    with_source(
        command(restate, shows_rows=True), "the day of the late extract"
    ).add_argument("warehouse")

    added = command(partner_files)
    added.add_argument("folder")
    added.add_argument("warehouse")
    added.add_argument(
        "--date", type=date.fromisoformat, help="the day of delivery; today if left out"
    )

    added = command(run, shows_rows=True)
    added.add_argument("job", choices=JOBS, metavar="job")
    added.add_argument(
        "location",
        help="a folder of extracts or, for reports, detection and models, a warehouse",
    )
    added.add_argument(
        "--warehouse",
        help="keep the tables that the job stores here, not in scratch space",
    )
    for name, meaning in _JOB_DIR_OPTIONS.items():
        added.add_argument(f"--{name.replace('_', '-')}", help=meaning)

    added = command(audit, shows_rows=True)
    added.add_argument("warehouse")
    added.add_argument(
        "--thorough", action="store_true", help="also check all keys and all end dates"
    )
    added.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with status {EXIT_CHECKS_FAILED} if a check fails",
    )

    added = command(sql, shows_rows=True)
    added.add_argument("warehouse")
    added.add_argument("statement")
    added.add_argument(
        "--pascal-case",
        action="store_true",
        help="name columns like CustomerID and IsCurrent",
    )

    added = command(follow)
    added.add_argument("stream", choices=STREAMS)
    added.add_argument("inbox")
    added.add_argument("warehouse")
    added.add_argument(
        "--every",
        help="keep looking at this interval, such as '1 minute', instead of stopping",
    )

    command(compact).add_argument("warehouse")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.action is jobs:
        jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardmart").setLevel(logging.INFO)
    try:
        return options.action(build_session(options.master), options) or 0
    except (WarehouseError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
