"""Spending pattern detection over a customer's or card's history.

Each detector pre-aggregates to one row per key and day, so window partitions are bounded by the
date range even for hot keys, and then joins its results back to the transactions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions import measures, text
from cardmart.functions.logic import is_true
from cardmart.functions.measures import ratio
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.star import open_star_schema
from cardmart.schemas import MONEY_TOTAL
from cardmart.storage.scratch import materialize

# An outlier exceeds this multiple of the customer's mean, given enough transactions in the lookback window.
OUTLIER_MULTIPLE = 5
OUTLIER_MIN_HISTORY = 5
OUTLIER_HISTORY_DAYS = 365

# Flag a merchant once this many cards have fraud within the window following an unflagged visit.
COMPROMISE_MIN_CARDS = 3
COMPROMISE_WINDOW_DAYS = 30

REFUND_WINDOW_DAYS = 60


def detect_amount_outliers(facts: DataFrame) -> DataFrame:
    """Return transactions far above the customer's trailing one-year mean, which excludes the transaction date."""
    keys = ["customer_id", "transaction_date"]
    spending = materialize(facts.select("transaction_id", *keys, "amount", "is_fraud"))
    window = Window.partitionBy("customer_id").orderBy(F.unix_date("transaction_date"))

    def trailing_sum(col_name: str) -> Column:
        prior_total = F.sum(col_name).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        expired_total = F.sum(col_name).over(
            window.rangeBetween(Window.unboundedPreceding, -OUTLIER_HISTORY_DAYS - 1)
        )
        return prior_total - F.coalesce(expired_total, F.lit(0))

    def is_outlier(amount_col: str) -> Column:
        return (
            F.col(amount_col) * F.col("history_count")
            > F.col("history_sum") * OUTLIER_MULTIPLE
        )

    days_with_outliers = (
        spending.groupBy(*keys)
        .agg(
            measures.transaction_count(),
            measures.revenue(),
            F.max("amount").alias("largest"),
        )
        .withColumns(
            {
                "history_count": trailing_sum("transactions"),
                "history_sum": trailing_sum("revenue").cast(MONEY_TOTAL),
                "history_max": F.max("largest").over(
                    window.rangeBetween(-OUTLIER_HISTORY_DAYS, -1)
                ),
            }
        )
        .filter((F.col("history_count") >= OUTLIER_MIN_HISTORY) & is_outlier("largest"))
    )
    mean = ratio("history_sum", "history_count")
    skew = SkewStrategy(spending, "transaction_id")
    return lookup(
        spending, days_with_outliers, keys, "inner", is_outlier("amount"), skew=skew
    ).select(
        *spending.columns,
        "history_count",
        mean.alias("history_mean"),
        "history_max",
        ratio("amount", mean).alias("times_usual"),
    )


def amount_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Flag transactions above five times the customer's mean amount over the previous year."""
    return detect_amount_outliers(open_star_schema(spark, location).facts())


def detect_compromised_merchants(facts: DataFrame) -> DataFrame:
    """Return merchants where unflagged visits were followed by fraud on several cards.

    A visit is a distinct card, merchant and date with an unflagged transaction. It counts once,
    regardless of how many flagged transactions follow it or at which merchants.
    """
    keys = ["card_id", "transaction_date"]
    txn_date = F.col("transaction_date")
    visits = materialize(
        facts.select(
            "merchant_id", *keys, is_true(F.col("is_fraud")).alias("is_fraud")
        ).distinct()
    )
    lookahead = (
        Window.partitionBy("card_id")
        .orderBy(txn_date.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pre_fraud_days = (
        visits.groupBy(*keys)
        .agg(F.max(F.when(F.col("is_fraud"), txn_date)).alias("fraud_on"))
        .withColumn(
            "is_followed",
            F.datediff(F.min("fraud_on").over(lookahead), txn_date)
            <= COMPROMISE_WINDOW_DAYS,
        )
        .filter("is_followed")
    )
    return (
        lookup(visits.filter("NOT is_fraud"), pre_fraud_days, keys)
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("visits"),
            F.count_if("is_followed").alias("followed_visits"),
            F.count_distinct(F.when(F.col("is_followed"), F.col("card_id"))).alias(
                "cards_hit"
            ),
        )
        .filter(F.col("cards_hit") >= COMPROMISE_MIN_CARDS)
        .withColumn("follow_rate", ratio("followed_visits", "visits"))
    )


def common_purchase_points(spark: SparkSession, location: str) -> DataFrame:
    """Find merchants where card data may have leaked: cards used there show fraud within 30 days."""
    return detect_compromised_merchants(open_star_schema(spark, location).facts())


def match_refunds(facts: DataFrame) -> DataFrame:
    """Match each refund to the latest purchase with the same card, merchant and amount 0 to 60 days earlier.

    Same-day ties go to the highest transaction id. Multiple refunds may match the same purchase.
    """
    match_keys = ["card_id", "merchant_id", "amount"]
    txn_type = F.col("kind")
    transactions = materialize(
        facts.withColumn("kind", text.normalize_code("transaction_type"))
        .filter(txn_type.isin("PURCHASE", "REFUND"))
        .select("transaction_id", *match_keys, "transaction_date", "is_fraud", "kind")
    )
    purchase = F.when(
        txn_type == "PURCHASE",
        F.struct("transaction_date", "transaction_id", "is_fraud"),
    )
    matched_days = (
        transactions.groupBy(*match_keys, "transaction_date")
        .agg(
            F.max(purchase).alias("purchase"),
            F.bool_or(txn_type == "REFUND").alias("has_refund"),
        )
        .withColumn(
            "purchase",
            F.max("purchase").over(
                Window.partitionBy(*match_keys).orderBy("transaction_date")
            ),
        )
        .withColumn(
            "days_between", F.datediff("transaction_date", "purchase.transaction_date")
        )
        .filter(F.col("has_refund") & (F.col("days_between") <= REFUND_WINDOW_DAYS))
    )
    return lookup(
        transactions.filter(txn_type == "REFUND"),
        matched_days,
        [*match_keys, "transaction_date"],
    ).select(
        "transaction_id",
        *match_keys,
        F.col("purchase.transaction_id").alias("purchase_id"),
        "days_between",
        F.col("purchase.is_fraud").alias("purchase_was_fraud"),
    )


def refund_matching(spark: SparkSession, location: str) -> DataFrame:
    """Match refunds, which cleansing turns into positive revenue, to the purchases they reverse."""
    return match_refunds(open_star_schema(spark, location).facts())
