"""Data quality rules for the raw tables, defined by data stewards in a config table instead of in code."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardmart.functions import text
from cardmart.functions.logic import is_true
from cardmart.functions.measures import total
from cardmart.operators.checks import surplus_rows, check_status
from cardmart.operators.joins import union_all
from cardmart.operators.small_tables import iter_config_batches, create_local_df
from cardmart.plans.cleansing import nullify_empty_strings
from cardmart.schemas import BIGINT, RAW_TABLES, build_schema, get_string_columns
from cardmart.sources.extracts import read_table
from cardmart.storage.scratch import materialize

_COUNTS_SCHEMA = build_schema(rule_id=BIGINT, rows_checked=BIGINT, violations=BIGINT)


def _is_null(rule: Row) -> Column:
    return F.col(rule.column_name).isNull()


def _lacks_required_text(rule: Row) -> Column:
    return ~F.col(rule.column_name).contains(rule.required_text)


def _is_out_of_range(rule: Row) -> Column:
    value = text.parse_money(rule.column_name)
    is_invalid = (
        value.isNull()
        | (value < F.lit(rule.min_value))
        | (value > F.lit(rule.max_value))
    )
    return ~_is_null(rule) & is_invalid


def _is_future_or_invalid_date(rule: Row) -> Column:
    return ~_is_null(rule) & ~is_true(
        text.parse_iso_date(rule.column_name) <= F.col("extract_date")
    )


_ROW_RULES = {
    "not_null": _is_null,
    "contains": _lacks_required_text,
    "range": _is_out_of_range,
    "past_date": _is_future_or_invalid_date,
}
_UNIQUE_RULE_KIND = "unique"


def _is_valid_rule(rule: Row, tables: Mapping[str, DataFrame]) -> bool:
    return (
        rule.table_name in tables
        and rule.column_name in get_string_columns(tables[rule.table_name].schema)
        and rule.rule_kind in (*_ROW_RULES, _UNIQUE_RULE_KIND)
        and (rule.rule_kind != "contains" or bool(rule.required_text))
    )


def _count_row_rule_violations(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    counts = (
        F.struct(
            F.lit(rule.rule_id).cast(BIGINT).alias("rule_id"),
            F.count("*").alias("rows_checked"),
            F.count_if(_ROW_RULES[rule.rule_kind](rule)).alias("violations"),
        )
        for rule in rules
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _count_duplicates(df: DataFrame, rule: Row) -> DataFrame:
    value_counts = df.groupBy(rule.column_name, "extract_date").count()
    return value_counts.agg(
        F.lit(rule.rule_id).cast(BIGINT).alias("rule_id"),
        total("count").alias("rows_checked"),
        total(surplus_rows(F.col(rule.column_name), F.col("count"))).alias(
            "violations"
        ),
    )


def _count_batch_violations(
    spark: SparkSession, rules: Sequence[Row], tables: Mapping[str, DataFrame]
) -> DataFrame:
    invalid_rules = (
        {"rule_id": rule.rule_id} for rule in rules if not _is_valid_rule(rule, tables)
    )
    results = [create_local_df(spark, invalid_rules, _COUNTS_SCHEMA)]
    for name, raw_df in tables.items():
        df = nullify_empty_strings(raw_df)
        table_rules = [
            rule
            for rule in rules
            if rule.table_name == name and _is_valid_rule(rule, tables)
        ]
        results += [
            _count_duplicates(df, rule)
            for rule in table_rules
            if rule.rule_kind == _UNIQUE_RULE_KIND
        ]
        if row_rules := [
            rule for rule in table_rules if rule.rule_kind != _UNIQUE_RULE_KIND
        ]:
            results.append(_count_row_rule_violations(df, row_rules))
    return union_all(results)


def run_rules(
    rules_df: DataFrame, tables: Mapping[str, DataFrame], rules_at_once: int = 200
) -> DataFrame:
    """Count violations per rule in batches of `rules_at_once`. Row-level rules in a batch share one scan per table.

    Supported kinds are `not_null`, `unique` (within an extract), `contains` (substring), `range` (numeric)
    and `past_date`. Missing values violate only the first two. A rule with an unknown table, column or
    kind, or a `contains` rule without `required_text`, is reported as INVALID and does not block the others.
    """
    spark = rules_df.sparkSession
    batches = iter_config_batches(rules_df, rules_at_once)
    results = [
        create_local_df(spark, [], _COUNTS_SCHEMA),
        *(
            materialize(_count_batch_violations(spark, batch, tables))
            for batch in batches
        ),
    ]
    return union_all(results).withColumn(
        "status", F.coalesce(check_status(F.col("violations")), F.lit("INVALID"))
    )


def configured_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the rules from the `quality_rules` table in `source_dir` against its four raw tables."""
    tables = {name: read_table(spark, source_dir, name) for name in RAW_TABLES}
    return run_rules(read_table(spark, source_dir, "quality_rules"), tables)
