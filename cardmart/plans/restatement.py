"""Restate gold for a late-arriving extract, as if all extracts had arrived in order.

SCD2 history stores only records that changed something. A late extract can turn a later, previously
unchanged record into a change, so the source must retain every extract that has been loaded.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.errors import LoadOrderError
from cardmart.functions.dates import date_key
from cardmart.functions.logic import differs
from cardmart.operators.increments import get_applied_extract_dates, filter_new_rows
from cardmart.operators.joins import lookup, union_all
from cardmart.operators.keys import with_bucketed_keys
from cardmart.operators.scd2 import join_as_of, derive_history
from cardmart.operators.sieve import (
    split_by_bloom_filter,
    with_few_keys,
    without_few_keys,
)
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.cleansing import TRANSACTIONS, Entity, build_calendar, cleanse
from cardmart.plans.dimensions import DIMENSIONS, Dimension, load_dates
from cardmart.plans.facts import id_index, read_facts_with_version_starts
from cardmart.schemas import DIM_DATE, FACT_TRANSACTIONS, RAW_TABLES, TableSpec
from cardmart.session import run_steps_concurrently
from cardmart.sources.extracts import (
    ParquetSource,
    Source,
    collect_extract_dates,
    is_in_extracts,
)
from cardmart.storage.scratch import materialize
from cardmart.storage.warehouse import Warehouse

# Columns that uniquely identify a row in each gold table, independent of its surrogate key.
_NATURAL_KEYS = {
    **{
        dimension.table: (dimension.natural_id, "start_date")
        for dimension in DIMENSIONS
    },
    DIM_DATE: ("full_date",),
    FACT_TRANSACTIONS: (TRANSACTIONS.natural_id,),
}
_SURROGATE_KEYS = (FACT_TRANSACTIONS.key, *(dimension.key for dimension in DIMENSIONS))


def restate_gold(source: Source, warehouse: Warehouse, day: date) -> DataFrame:
    """Apply the extract for `day` to gold and return a diff of the inserted, deleted and updated rows.

    Retained rows keep their surrogate keys. Each table records the extract on commit, so rerunning
    completes an interrupted restatement and is a no-op for a finished one.
    """
    before = _snapshot_gold(warehouse, day)
    if not warehouse.table(FACT_TRANSACTIONS).has_applied(day.isoformat()):
        loaded_dates = {
            extract_date
            for dimension in DIMENSIONS
            for extract_date in get_applied_extract_dates(
                warehouse.table(dimension.table)
            )
        }
        if missing_dates := {day, *loaded_dates} - set(
            collect_extract_dates(*map(source.read, RAW_TABLES))
        ):
            raise LoadOrderError(
                f"restating needs the extract of {min(missing_dates)}, which the source does not hold"
            )
        transactions_df = materialize(_cleanse_extracts(source, TRANSACTIONS, [day]))
        steps = [
            partial(_restate_dimension, source, warehouse, dimension, day)
            for dimension in DIMENSIONS
        ]
        run_steps_concurrently(
            warehouse.spark,
            *steps,
            partial(load_dates, warehouse, build_calendar(transactions_df)),
        )
        _restate_facts(warehouse, transactions_df, day)
    after = _snapshot_gold(warehouse, day)
    return union_all(
        _diff_table(spec, before[spec], after[spec], key_cols)
        for spec, key_cols in _NATURAL_KEYS.items()
    )


def _cleanse_extracts(
    source: Source, entity: Entity, extract_dates: Sequence[date]
) -> DataFrame:
    raw_df = source.read(entity.raw_table).filter(is_in_extracts(extract_dates))
    return cleanse(raw_df, entity, from_files=isinstance(source, ParquetSource))


def _restate_dimension(
    source: Source, warehouse: Warehouse, dimension: Dimension, day: date
) -> None:
    table = warehouse.table(dimension.table)
    join_keys = list(_NATURAL_KEYS[dimension.table])
    if table.has_applied(day.isoformat()):
        return
    silver_df = _cleanse_extracts(
        source, dimension.entity, [*get_applied_extract_dates(table), day]
    )
    history_df = derive_history(dimension.attributes(silver_df), dimension.policy)
    joined_df = materialize(
        lookup(history_df, table.read().select(*join_keys, dimension.key), join_keys)
    )
    is_new = F.col(dimension.key).isNull()
    new_versions_df = with_bucketed_keys(
        joined_df.filter(is_new), dimension.key, join_keys, table.version().max_key
    )
    table.replace(
        joined_df.filter(~is_new).unionByName(new_versions_df),
        day.isoformat(),
        settled=~F.col("is_current"),
    )


def _restate_facts(warehouse: Warehouse, extract_df: DataFrame, day: date) -> None:
    """Upsert the extract into facts loaded after `day` and refresh their dimension keys. Earlier facts stay valid."""
    table = warehouse.table(FACT_TRANSACTIONS)
    surrogate_key = FACT_TRANSACTIONS.key
    join_keys = [TRANSACTIONS.natural_id]
    is_later_extract = F.col("extract_date") > day
    later_facts_df = (
        table.read(with_lineage=True)
        .filter(is_later_extract)
        .select(surrogate_key, *extract_df.columns)
    )
    new_facts_df = filter_new_rows(id_index(warehouse, table), extract_df, join_keys)
    superseded_df = materialize(
        with_few_keys(
            later_facts_df.select(*join_keys, surrogate_key), extract_df, join_keys
        )
    )
    candidates_df, _ = split_by_bloom_filter(extract_df, superseded_df, join_keys)
    facts_df = union_all(
        [
            without_few_keys(later_facts_df, superseded_df, join_keys),
            lookup(candidates_df, superseded_df, join_keys, "inner"),
            with_bucketed_keys(
                new_facts_df, surrogate_key, join_keys, table.version().max_key
            ),
        ]
    )
    skew = SkewStrategy(union_all([later_facts_df, extract_df]), *join_keys)
    for dimension in DIMENSIONS:
        versions_df = warehouse.table(dimension.table).read()
        column_mapping = {dimension.key: dimension.key}
        facts_df = join_as_of(
            facts_df,
            versions_df,
            dimension.natural_id,
            F.col("extract_date"),
            column_mapping,
            skew=skew,
        )
    restated_df = facts_df.withColumn(
        "date_key", date_key("transaction_date")
    ).repartitionByRange("date_key", surrogate_key)
    table.replace_where(is_later_extract, restated_df, day.isoformat())


def _snapshot_gold(warehouse: Warehouse, day: date) -> dict[TableSpec, DataFrame]:
    """Snapshot the dimensions and the facts loaded on or after `day`, with version start dates replacing surrogate keys."""
    table_dfs = {spec: warehouse.table(spec).read() for spec in _NATURAL_KEYS}
    table_dfs[FACT_TRANSACTIONS] = read_facts_with_version_starts(
        warehouse, loaded_from=day
    )
    return {spec: df.drop(*_SURROGATE_KEYS) for spec, df in table_dfs.items()}


def _diff_table(
    spec: TableSpec, before_df: DataFrame, after_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in before_df.columns if name not in key_cols]
    old, new = F.col("old"), F.col("new")
    joined_df = before_df.select(*key_cols, F.struct(*value_cols).alias("old")).join(
        after_df.select(*key_cols, F.struct(*value_cols).alias("new")),
        list(key_cols),
        "full",
    )
    change_type = (
        F.when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    )
    changed_cols = F.concat_ws(
        ",", *(F.when(differs(old[name], new[name]), name) for name in value_cols)
    )
    return joined_df.filter(differs(old, new)).select(
        F.lit(spec.full_name).alias("table_name"),
        F.col(key_cols[0]).cast("string").alias("natural_id"),
        *key_cols[1:],
        change_type.alias("change_type"),
        F.when(change_type == "UPDATE", changed_cols).alias("changed_columns"),
    )
