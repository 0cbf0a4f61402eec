"""Declarative data quality checks, evaluated in one pass per table plus one per grouping key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.operators.joins import union_all
from cardmart.operators.small_tables import create_local_df
from cardmart.schemas import INT, STRING, build_schema

CHECK_ID_COLUMNS = ("section", "table_name", "check_name")

# Maps each check to the table pass, and the slot within that pass, that holds its metric.
_CHECK_LOOKUP_SCHEMA = build_schema(
    pass_no=INT, slot=INT, **dict.fromkeys(CHECK_ID_COLUMNS, STRING)
)


@dataclass(frozen=True)
class Check:
    """Counts the rows of a table for which the SQL `condition` is true.

    If `key` is set, matching rows are first counted per value of that column, and `penalty` maps
    each value and its count to a contribution to the metric. If `missing_from` is set, only
    rows whose key is absent from that table are counted.
    """

    section: str
    table_name: str
    check_name: str
    condition: str = "true"
    key: str | None = None
    penalty: Callable[[Column, Column], Column] | None = None
    missing_from: str | None = None


def surplus_rows(key: Column, rows: Column) -> Column:
    """Penalty that counts a key's duplicate rows beyond the first, or all rows if the key is null."""
    return F.when(key.isNull(), rows).otherwise(F.greatest(rows - 1, F.lit(0)))


def repeated_key(_key: Column, rows: Column) -> Column:
    """Penalty that counts each duplicated key once."""
    return (rows > 1).cast("bigint")


def check_status(violations: Column) -> Column:
    """Return PASS for zero violations, FAIL for any, and null if they were not counted."""
    return F.when(violations == 0, "PASS").when(violations != 0, "FAIL")


def compute_check_metrics(
    spark: SparkSession, checks: Sequence[Check], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Compute each check's `measured` value on the tables that `read_table` returns by name; 0 for an empty table.

    Row-level checks on a table share one scan, keyed checks shuffle only the keys of matching
    rows, and a single aggregation sums the results for all tables.
    """
    passes = _group_checks_into_passes(checks)
    slots = [_slot_column_name(index) for index in range(max(map(len, passes)))]
    partial_metrics = [
        spark.range(len(passes), numPartitions=1).selectExpr("int(id) AS pass_no")
    ]
    check_lookup = []
    for pass_no, pass_checks in enumerate(passes):
        partial_metrics.append(
            _compute_partial_metrics(pass_checks, read_table).withColumn(
                "pass_no", F.lit(pass_no)
            )
        )
        check_lookup += [
            {**vars(check), "pass_no": pass_no, "slot": slot}
            for slot, check in enumerate(pass_checks)
        ]

    # The lookup table has one row per declared check, so it is always small enough to broadcast.
    return (
        union_all(partial_metrics)
        .groupBy("pass_no")
        .agg(F.array(*map(F.sum, slots)).alias("sums"))
        .join(
            F.broadcast(create_local_df(spark, check_lookup, _CHECK_LOOKUP_SCHEMA)),
            "pass_no",
        )
        .selectExpr(*CHECK_ID_COLUMNS, "coalesce(sums[slot], 0) AS measured")
    )


def _slot_column_name(index: int) -> str:
    return f"slot_{index}"


def _group_checks_into_passes(checks: Sequence[Check]) -> list[list[Check]]:
    """Group checks by table and key. Row-level checks get their own pass to avoid shuffling their counts per key."""
    passes: dict[tuple, list[Check]] = {}
    for check in checks:
        passes.setdefault((check.table_name, check.key, check.missing_from), []).append(
            check
        )
    return list(passes.values())


def _compute_partial_metrics(
    checks: Sequence[Check], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Compute each row's contribution to the metrics, or each key's for keyed checks."""
    df = read_table(checks[0].table_name)
    slots = {_slot_column_name(index): check for index, check in enumerate(checks)}
    count_exprs = {
        slot: f"if({check.condition}, 1L, 0L)" for slot, check in slots.items()
    }
    key = checks[0].key
    if key is None:
        return df.selectExpr(
            *(f"{count} AS {slot}" for slot, count in count_exprs.items())
        )
    matching_rows = df.filter(" OR ".join(f"({check.condition})" for check in checks))
    key_counts = matching_rows.groupBy(key).agg(
        *(F.expr(f"sum({count}) AS {slot}") for slot, count in count_exprs.items())
    )
    if checks[0].missing_from:
        key_counts = key_counts.join(
            read_table(checks[0].missing_from).select(key).distinct(), key, "left_anti"
        )
    penalties = {
        slot: check.penalty(F.col(key), F.col(slot))
        for slot, check in slots.items()
        if check.penalty
    }
    return key_counts.withColumns(penalties).drop(key)
