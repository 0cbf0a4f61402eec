"""Detection of duplicate charges billed under a new transaction id, which deduplication by id misses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions import text
from cardmart.functions.dates import MICROS_PER_MINUTE, clock_micros, period_start
from cardmart.operators.joins import lookup, union_all
from cardmart.operators.ordering import with_global_row_number
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.cleansing import TRANSACTIONS, cleanse, keep_first_deliveries
from cardmart.sources.extracts import read_table
from cardmart.storage.scratch import materialize

DUPLICATE_KEY_COLUMNS = ("card_id", "merchant_id", "amount", "currency")
_OUTPUT_COLUMNS = (
    "transaction_id",
    "customer_id",
    *DUPLICATE_KEY_COLUMNS,
    "authorized_at",
)


def find_duplicate_purchases(facts: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return purchases made at most `max_gap_micros` after another with the same duplicate key.

    Purchases are sessionized, and each duplicate gets its session's original purchase and a `repeat_no`.
    Matching purchases in one time bucket of `max_gap_micros` always share a session, so the window runs on
    one row per bucket and its size is bounded by the time range. Row numbering is distributed across
    tasks, so a session can be any length.
    """
    is_timed_purchase = (text.normalize_code("transaction_type") == "PURCHASE") & F.col(
        "authorized_at"
    ).isNotNull()
    time_bucket = period_start(clock_micros("authorized_at"), max_gap_micros + 1)
    purchases = materialize(
        facts.filter(is_timed_purchase).select(
            *_OUTPUT_COLUMNS, time_bucket.alias("slot")
        )
    )

    window = Window.partitionBy(*DUPLICATE_KEY_COLUMNS).orderBy("slot")
    is_near_previous = (
        F.col("first_at") - F.lag("last_at").over(window) <= max_gap_micros
    )
    is_near_next = F.lead("first_at").over(window) - F.col("last_at") <= max_gap_micros
    sort_key = F.struct(
        F.col("authorized_at").alias("original_at"),
        F.col("transaction_id").alias("original_id"),
    )
    session_start = F.when(F.expr("follows IS NOT TRUE"), F.col("earliest"))
    session_buckets = (
        purchases.groupBy(*DUPLICATE_KEY_COLUMNS, "slot")
        .agg(
            F.min(sort_key).alias("earliest"),
            F.min(clock_micros("authorized_at")).alias("first_at"),
            F.max(clock_micros("authorized_at")).alias("last_at"),
            F.count("*").alias("purchases"),
        )
        .withColumns({"follows": is_near_previous, "is_followed": is_near_next})
        .withColumn("original", F.last(session_start, ignorenulls=True).over(window))
        .filter("purchases > 1 OR follows OR is_followed")
        .select(*DUPLICATE_KEY_COLUMNS, "slot", "original.*")
    )

    skew = SkewStrategy(purchases, "transaction_id")
    matched = lookup(
        purchases,
        session_buckets,
        [*DUPLICATE_KEY_COLUMNS, "slot"],
        "inner",
        match_nulls=True,
        skew=skew,
    )
    numbered = with_global_row_number(
        matched, ["original_id", "authorized_at", "transaction_id"], "place"
    )
    originals = numbered.filter("transaction_id = original_id").selectExpr(
        "original_id", "place AS original_place"
    )
    duplicates = numbered.filter("transaction_id <> original_id")
    return lookup(
        duplicates, originals, ["original_id"], skew=SkewStrategy(numbered, "place")
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        "original_id",
        "original_at",
        "place - original_place AS repeat_no"
    )


def duplicate_charges(
    spark: SparkSession, source_dir: str, minutes: int = 10
) -> DataFrame:
    """Find purchases billed again within ten minutes under another id, in the extracts and the daily feed."""
    feeds = union_all(
        read_table(spark, source_dir, name)
        for name in (TRANSACTIONS.raw_table, "daily_transactions")
    )
    facts = keep_first_deliveries(
        cleanse(feeds, TRANSACTIONS, [*_OUTPUT_COLUMNS, "transaction_type"])
    )
    return find_duplicate_purchases(facts, minutes * MICROS_PER_MINUTE)
