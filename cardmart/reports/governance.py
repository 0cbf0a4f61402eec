"""Governance reports: data quality check results across loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions.measures import ratio
from cardmart.operators.checks import CHECK_ID_COLUMNS
from cardmart.quality.audit import audit_history
from cardmart.quality.checklist import ROW_COUNT_SECTION, STANDARD_CHECKS


def build_quality_scorecard(quality_results: DataFrame) -> DataFrame:
    """Summarise check results per load and section, plus an `all` rollup. Change metrics are null for the first load."""
    violations = F.col("measured")
    previous_violations = F.col("measured_before")
    passed_count = F.count_if(violations == 0)
    is_new_failure = F.when(
        previous_violations.isNotNull(), (previous_violations == 0) & (violations != 0)
    )
    return (
        quality_results.filter(F.col("section") != ROW_COUNT_SECTION)
        .withColumn(
            "measured_before",
            F.lag(violations).over(
                Window.partitionBy(*CHECK_ID_COLUMNS).orderBy("extract_date")
            ),
        )
        .withColumn("section", F.explode(F.array("section", F.lit("all"))))
        .groupBy("extract_date", "section")
        .agg(
            F.count("*").alias("checks"),
            passed_count.alias("passed"),
            ratio(passed_count, F.count("*")).alias("pass_rate"),
            F.sum(violations).alias("violations"),
            F.sum(violations - previous_violations).alias("violations_change"),
            F.sum(is_new_failure.cast("int")).alias("newly_failed"),
        )
    )


def governance_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Report the quality check pass rate per load and check type, with changes since the previous load."""
    return build_quality_scorecard(audit_history(spark, location, STANDARD_CHECKS))
