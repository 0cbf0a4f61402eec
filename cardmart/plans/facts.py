"""The gold fact table: one row per transaction, referencing the dimension versions valid on its load date."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.dates import date_key, month_number
from cardmart.operators.increments import (
    get_applied_extract_dates,
    filter_new_rows,
    iter_pending_dates,
)
from cardmart.operators.joins import lookup, without_keys
from cardmart.operators.keys import (
    assign_partitions_by_period,
    with_dense_keys,
    with_keys_by_period,
)
from cardmart.operators.placement import TASK_COLUMN
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.cleansing import TRANSACTIONS, build_calendar, cleanse
from cardmart.plans.dimensions import (
    DIMENSIONS,
    Dimension,
    load_dates,
    prepare_dimensions,
    validate_load_order,
)
from cardmart.schemas import FACT_TRANSACTIONS, TableSpec, select_fields
from cardmart.session import map_concurrently, run_steps_concurrently
from cardmart.sources.extracts import StagedExtracts, is_in_extracts, read_table
from cardmart.storage.scratch import scratch_scope
from cardmart.storage.table import LoadReport, Table
from cardmart.storage.warehouse import Warehouse

_KEY = FACT_TRANSACTIONS.key
_ID = TRANSACTIONS.natural_id


def id_index(warehouse: Warehouse, facts: Table) -> Table:
    """Update and return a fact table's id index, a narrow table bucketed by transaction id.

    The facts themselves are clustered by date for queries. Surrogate keys increase monotonically, so the
    unindexed rows are those above the index's maximum key, even if the last load was interrupted.
    """
    index_schema = select_fields(facts.spec.schema, _KEY, _ID)
    index = warehouse.table(
        TableSpec("indexes", facts.spec.name, index_schema, key=_KEY, bucketed_by=_ID)
    )
    if (max_indexed_key := index.version().max_key) < facts.version().max_key:
        index.append(facts.read().filter(F.col(_KEY) > max_indexed_key))
    return index


def get_keys_as_of(warehouse: Warehouse, dimension: Dimension, day: date) -> DataFrame:
    """Return each member's natural id and surrogate key as of `day`. Parquet statistics skip expired versions."""
    validity_filter = (
        f"start_date <= DATE '{day}' AND (end_date IS NULL OR end_date > DATE '{day}')"
    )
    return (
        warehouse.table(dimension.table)
        .read()
        .filter(validity_filter)
        .select(dimension.natural_id, dimension.key)
    )


def build_new_facts(
    warehouse: Warehouse,
    table: Table,
    extract_df: DataFrame,
    day: date,
    dense_keys: bool = False,
) -> DataFrame:
    """Return the extract's transactions not yet in `table`, with surrogate keys and dimension keys as of `day`.

    The duplicate check and the three dimension lookups each use one id column. Their results are joined back to the
    full rows in the shuffle that assigns keys and clusters facts by month, so that a date filter skips most files.
    The index is updated concurrently with hot key detection for the lookups.
    """
    month = month_number("transaction_date")
    partitioned = assign_partitions_by_period(extract_df, [_ID], month)
    skew = SkewStrategy(extract_df, TASK_COLUMN)

    def lookup_dimension_keys(dimension: Dimension) -> DataFrame:
        join_key = dimension.natural_id
        return lookup(
            partitioned.questions(join_key),
            get_keys_as_of(warehouse, dimension, day),
            [join_key],
            skew=skew,
        )

    lookups = (partial(lookup_dimension_keys, dim) for dim in DIMENSIONS)
    index, *lookup_dfs = run_steps_concurrently(
        warehouse.spark, partial(id_index, warehouse, table), *lookups
    )
    new_df = filter_new_rows(index, partitioned, [_ID])
    joined_df = partitioned.joined(
        new_df,
        {dim.natural_id: keys_df for dim, keys_df in zip(DIMENSIONS, lookup_dfs)},
    )
    columns = [*extract_df.columns, *(dim.key for dim in DIMENSIONS)]
    max_key = table.version().max_key
    if dense_keys:
        keyed_df = with_dense_keys(joined_df.select(*columns), _KEY, [_ID], max_key)
    else:
        keyed_df = with_keys_by_period(joined_df, _KEY, [_ID], month, max_key)
    return keyed_df.select(*columns, _KEY).withColumn(
        "date_key", date_key("transaction_date")
    )


def load_facts(
    warehouse: Warehouse, extract_df: DataFrame, day: date, dense_keys: bool = False
) -> LoadReport:
    """Append the silver transactions of one extract that are not stored yet.

    The dimensions must be loaded up to `day`. A transaction whose customer, card or merchant has
    no version by then is kept with a null key, which the audit counts. `dense_keys` assigns consecutive
    surrogate keys to the new facts in transaction id order.
    """
    table = warehouse.table(FACT_TRANSACTIONS)
    if not table.has_applied(day.isoformat()):
        validate_load_order(table, day)
    with scratch_scope(warehouse.spark):
        return table.append(
            build_new_facts(warehouse, table, extract_df, day, dense_keys),
            day.isoformat(),
        )


def read_facts_with_version_starts(
    warehouse: Warehouse, loaded_from: date | None = None
) -> DataFrame:
    """Read all facts, or those loaded on or after `loaded_from`, with the start dates of their dimension versions."""
    stored_df = warehouse.table(FACT_TRANSACTIONS).read(with_lineage=True)
    filtered_df = (
        stored_df.filter(F.col("extract_date") >= loaded_from)
        if loaded_from
        else stored_df
    )
    facts_df = filtered_df.drop(*FACT_TRANSACTIONS.lineage.names)
    skew = SkewStrategy(facts_df, "transaction_key")
    start_exprs = map_concurrently(
        warehouse.spark,
        partial(_infer_start_date_from_key, warehouse, facts_df),
        DIMENSIONS,
    )
    for dimension, start_expr in zip(DIMENSIONS, start_exprs):
        name = f"{dimension.name}_start"
        if start_expr is None:
            starts_df = (
                warehouse.table(dimension.table)
                .read()
                .select(dimension.key, F.col("start_date").alias(name))
            )
            facts_df = lookup(facts_df, starts_df, [dimension.key], skew=skew)
        else:
            facts_df = facts_df.withColumn(name, start_expr)
    return facts_df


def _infer_start_date_from_key(
    warehouse: Warehouse, facts: DataFrame, dimension: Dimension
) -> Column | None:
    """Return an expression mapping a dimension key to its version's start date, or None if a join is required.

    Each load assigns keys above all earlier ones, so each start date has its own key range.
    A restatement can make the ranges overlap, and a corrupted dimension can be missing keys within them.
    """
    versions_df = warehouse.table(dimension.table).read()
    key = dimension.key
    # Safe to collect: there is at most one range per calendar date.
    key_bounds = versions_df.groupBy("start_date").agg(F.min(key), F.max(key)).collect()
    key_ranges = sorted((min_key, max_key, day) for day, min_key, max_key in key_bounds)
    if not key_ranges or any(
        prev_max >= next_min
        for (_, prev_max, _), (next_min, _, _) in pairwise(key_ranges)
    ):
        return None
    if not without_keys(
        facts.select(key).dropna().distinct(), versions_df, [key]
    ).isEmpty():
        return None

    def build_binary_search(ranges: Sequence[tuple[int, int, date]]) -> str:
        if len(ranges) == 1:
            return f"DATE '{ranges[0][2]}'"
        mid = len(ranges) // 2
        return f"if({key} < {ranges[mid][0]}, {build_binary_search(ranges[:mid])}, {build_binary_search(ranges[mid:])})"

    return F.when(F.col(key).isNotNull(), F.expr(build_binary_search(key_ranges)))


def prepare_fact_loads(
    warehouse: Warehouse, source_dir: str, completed_dates: Sequence[date]
) -> StagedExtracts:
    """Stage the silver transactions of extracts not in `completed_dates`, and update all four dimensions."""

    def stage_transactions() -> StagedExtracts:
        raw_df = read_table(warehouse.spark, source_dir, TRANSACTIONS.raw_table).filter(
            ~is_in_extracts(completed_dates)
        )
        staged = StagedExtracts(cleanse(raw_df, TRANSACTIONS, from_files=True))
        load_dates(
            warehouse, build_calendar(staged.read_all()).drop("extract_date").distinct()
        )
        return staged

    extracts, _ = run_steps_concurrently(
        warehouse.spark,
        stage_transactions,
        lambda: prepare_dimensions(warehouse, source_dir),
    )
    return extracts


def gold_fact_transactions(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the dimensions and then the facts, extract by extract, and return the fact table.

    A transaction is stored as it first arrived; resends and corrections are ignored. The latest loaded
    extract is reprocessed in case it has new rows. An older pending extract raises `LoadOrderError`.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    completed_dates = get_applied_extract_dates(warehouse.table(FACT_TRANSACTIONS))[:-1]
    with prepare_fact_loads(warehouse, source_dir, completed_dates) as extracts:
        for day in iter_pending_dates(
            extracts.days, completed_dates, FACT_TRANSACTIONS.full_name
        ):
            load_facts(warehouse, extracts.read(day), day)
    return read_facts_with_version_starts(warehouse)
