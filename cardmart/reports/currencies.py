"""Revenue and fraud amounts converted to the home currency at each transaction date's exchange rate."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions import measures, text
from cardmart.operators.joins import lookup, union_all
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.star import open_star_schema
from cardmart.sources.extracts import read_table
from cardmart.storage.scratch import materialize

HOME_CURRENCY = "VDR"
_RATE_JOIN_KEYS = ["currency", "transaction_date"]


def get_effective_rates(quotes: DataFrame, currency_dates: DataFrame) -> DataFrame:
    """Forward-fill the latest valid `rate` to each `currency` and `transaction_date` in `currency_dates`.

    Quotes never expire. If a date has several quotes, the last entered (highest `rate_id`) is used.
    Each currency has one row per day, so the window partitions stay small.
    """
    valid_quotes = quotes.select(
        text.normalize_code("currency").alias("currency"),
        F.col("rate_date").alias("transaction_date"),
        "rate",
        "rate_id",
    ).filter("transaction_date IS NOT NULL AND currency <> '' AND rate > 0")
    daily_rates = (
        union_all([valid_quotes, currency_dates.select(*_RATE_JOIN_KEYS)])
        .groupBy(*_RATE_JOIN_KEYS)
        .agg(F.max_by("rate", "rate_id").alias("rate"))
    )
    currency_window = Window.partitionBy("currency").orderBy("transaction_date")
    return daily_rates.withColumn(
        "rate", F.last("rate", ignorenulls=True).over(currency_window)
    )


def summarise_converted_revenue(
    facts: DataFrame, quotes: DataFrame, home_currency: str
) -> DataFrame:
    """Aggregate transactions by month and currency, with monthly totals. Facts without a rate count as `unconverted`."""
    rates = materialize(get_effective_rates(quotes, facts))
    rate = F.when(F.col("currency") == home_currency, 1).otherwise(F.col("rate"))

    def sum_home_amount(condition: Column | None = None) -> Column:
        return measures.total("home_amount", condition).cast("decimal(38,2)")

    return (
        lookup(
            facts, rates, _RATE_JOIN_KEYS, skew=SkewStrategy(facts, "transaction_id")
        )
        .withColumn("month_start", F.trunc("transaction_date", "month"))
        .withColumn("home_amount", F.round(F.col("amount") * rate, 2))
        .groupingSets(
            [["month_start", "currency"], ["month_start"]], "month_start", "currency"
        )
        .agg(
            (F.grouping("currency") == 1).alias("is_total"),
            measures.transaction_count(),
            F.count_if(F.isnull("home_amount")).alias("unconverted"),
            F.when(F.grouping("currency") == 0, measures.money_total("amount")).alias(
                "revenue"
            ),
            sum_home_amount().alias("revenue_home"),
            sum_home_amount(F.col("is_fraud")).alias("fraud_amount_home"),
        )
        .select(
            *("month_start", "is_total", "currency", "transactions", "unconverted"),
            *("revenue", "revenue_home", "fraud_amount_home"),
        )
    )


def revenue_in_home_currency(
    spark: SparkSession,
    location: str,
    rates_dir: str | None = None,
    home_currency: str = HOME_CURRENCY,
) -> DataFrame:
    """Report monthly revenue and fraud amounts in the home currency at daily rates, per currency and in total."""
    star = open_star_schema(spark, location)
    facts = star.for_reuse(
        star.facts().select("transaction_id", *_RATE_JOIN_KEYS, "amount", "is_fraud")
    )
    return summarise_converted_revenue(
        facts, read_table(spark, rates_dir or location, "exchange_rates"), home_currency
    )
