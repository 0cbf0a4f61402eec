"""Analyst reviews of transactions, used as ground-truth fraud labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.sources.extracts import read_table


def read_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fraud_reviews")


def derive_fraud_labels(reviews_df: DataFrame) -> DataFrame:
    """Return one `label` per transaction with a completed review: true if any review confirmed fraud, else false."""
    completed_df = reviews_df.filter(
        "is_confirmed IS NOT NULL AND transaction_id IS NOT NULL"
    )
    return completed_df.groupBy("transaction_id").agg(
        F.bool_or("is_confirmed").alias("label")
    )
