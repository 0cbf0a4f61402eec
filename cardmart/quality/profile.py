"""Profiling of raw data before cleansing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.csv_lines import split_fields
from cardmart.functions.measures import total
from cardmart.operators.joins import union_all
from cardmart.plans.cleansing import nullify_empty_strings
from cardmart.schemas import RAW_TABLES, get_string_columns
from cardmart.sources.extracts import read_table
from cardmart.sources.partner_files import (
    EXPECTED_FIELD_COUNT,
    header_status,
    is_blank,
    line_content,
)


def profile_text_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each string column per extract: missing, padded and distinct counts, lengths and the most frequent value.

    All metrics derive from a single count per distinct value, so they are exact and heavily skewed
    values are partially aggregated before the shuffle.
    """
    value_counts = (
        nullify_empty_strings(raw_df)
        .unpivot(
            "extract_date", get_string_columns(raw_df.schema), "column_name", "value"
        )
        .groupBy("value", "column_name", "extract_date")
        .count()
    )
    value = F.col("value")
    most_frequent = F.min(
        F.when(
            value.isNotNull(), F.struct((-F.col("count")).alias("negated_count"), value)
        )
    )
    return value_counts.groupBy("extract_date", "column_name").agg(
        total("count").alias("row_count"),
        total("count", value.isNull()).alias("missing_count"),
        total("count", value.startswith(" ") | value.endswith(" ")).alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["negated_count"], F.lit(0)).alias("top_count"),
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every string column of the four raw tables per extract to reveal data quality issues and drift."""
    return union_all(
        profile_text_columns(read_table(spark, source_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in RAW_TABLES
    )


def profile_partner_files(lines: DataFrame) -> DataFrame:
    """Return each partner file's header status and its counts of data, blank, short, long and duplicate lines."""
    line_no = F.col("line_no")
    content = F.col("content")
    field_count = F.col("width")
    distinct_lines = (
        lines.groupBy(
            F.when(line_no > 1, line_content()).alias("content"),
            F.when(line_no == 1, header_status()).alias("header_status"),
            "file_name",
        )
        .count()
        .withColumn("width", F.when(~is_blank(content), F.size(split_fields(content))))
    )
    header_statuses = (
        F.when(F.bool_or(F.col("header_status") == status), status)
        for status in ("OK", "REORDERED")
    )
    return distinct_lines.groupBy("file_name").agg(
        F.coalesce(*header_statuses, F.lit("INVALID")).alias("header_status"),
        total("count", field_count.isNotNull()).alias("data_lines"),
        total("count", is_blank(content)).alias("blank_lines"),
        total("count", field_count < EXPECTED_FIELD_COUNT).alias("short_lines"),
        total("count", field_count > EXPECTED_FIELD_COUNT).alias("long_lines"),
        total(F.col("count") - 1, field_count.isNotNull()).alias("repeated_lines"),
    )


def audit_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each partner file in `landing_lines` before it is loaded."""
    return profile_partner_files(read_table(spark, source_dir, "landing_lines"))
