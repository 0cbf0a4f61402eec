"""Executive reports: KPIs and their trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions import measures
from cardmart.functions.dates import month_number, month_start
from cardmart.functions.logic import differs
from cardmart.functions.measures import money_total, ratio, total
from cardmart.plans.star import open_star_schema
from cardmart.schemas import MONEY_TOTAL
from cardmart.storage.scratch import materialize

_ACTIVE_ID_COLUMNS = {
    "active_customers": "customer_id",
    "active_cards": "card_id",
    "active_merchants": "merchant_id",
}
_ADDITIVE_MEASURES = (
    "transactions",
    "revenue",
    "fraud_count",
    "fraud_amount",
    "high_value_count",
)


def _aggregate_quarterly_activity(facts: DataFrame) -> DataFrame:
    """Aggregate measures and counts of active, new-in-year and new ids per quarter and id type (`role`).

    Counting first occurrences makes distinct counts additive, so quarters roll up to years and the grand total.
    Measures are attributed to the first role only, to avoid double-counting the exploded facts.
    """
    is_first_role = F.col("role") == 0
    is_first_role_fraud = is_first_role & F.col("is_fraud")
    totals_per_id = (
        facts.select(
            "*", F.posexplode(F.array(*_ACTIVE_ID_COLUMNS.values())).alias("role", "id")
        )
        .groupBy(
            "id",
            "role",
            F.year("transaction_date").alias("year"),
            F.quarter("transaction_date").alias("quarter"),
        )
        .agg(
            F.count_if(is_first_role).alias("transactions"),
            money_total("amount", is_first_role).alias("revenue"),
            F.count_if(is_first_role_fraud).alias("fraud_count"),
            money_total("amount", is_first_role_fraud).alias("fraud_amount"),
            F.count_if(is_first_role & F.col("high_value_indicator")).alias(
                "high_value_count"
            ),
        )
    )
    id_window = Window.partitionBy("id", "role").orderBy("year", "quarter")
    return (
        totals_per_id.withColumn("last_active", F.lag("year").over(id_window))
        .groupBy("year", "quarter", "role")
        .agg(
            *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
            F.count("*").alias("active"),
            F.count_if(differs(F.col("last_active"), F.col("year"))).alias(
                "new_in_year"
            ),
            F.count_if(F.col("last_active").isNull()).alias("new"),
        )
    )


def compute_kpis(facts: DataFrame) -> DataFrame:
    """Compute transaction and fraud measures and exact active customer, card and merchant counts per `period`."""
    period_activity = _aggregate_quarterly_activity(facts).selectExpr(
        "*",
        "stack(3, concat(year, '-Q', quarter), active, string(year), new_in_year, 'ALL', new) AS (period, ids)",
    )
    return period_activity.groupBy("period").agg(
        total("transactions").alias("transactions"),
        money_total("revenue").alias("revenue"),
        ratio(money_total("revenue"), total("transactions")).alias("avg_amount"),
        total("fraud_count").alias("fraud_count"),
        money_total("fraud_amount").alias("fraud_amount"),
        ratio(total("fraud_count"), total("transactions")).alias("fraud_rate"),
        total("high_value_count").alias("high_value_count"),
        *(
            total("ids", F.col("role") == role).alias(name)
            for role, name in enumerate(_ACTIVE_ID_COLUMNS)
        ),
    )


def executive_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Report KPIs per quarter (`2024-Q3`), per year (`2024`) and overall (`ALL`)."""
    return compute_kpis(open_star_schema(spark, location).facts())


def compute_monthly_revenue(facts: DataFrame) -> DataFrame:
    """Compute monthly revenue per currency over the full date range, zero-filling months with no transactions."""
    observed_totals = materialize(
        facts.groupBy("currency", month_number("transaction_date").alias("month")).agg(
            measures.transaction_count(), measures.revenue()
        )
    )
    all_months = observed_totals.agg(
        F.sequence(F.min("month"), F.max("month"))
    ).scalar()
    month_spine = (
        observed_totals.select("currency").distinct().withColumn("months", all_months)
    )
    monthly_totals = (
        observed_totals.unionByName(
            month_spine.select("currency", F.explode("months").alias("month")),
            allowMissingColumns=True,
        )
        .groupBy("currency", "month")
        .agg(
            total("transactions").alias("transactions"),
            money_total("revenue").alias("revenue"),
        )
        .withColumn("month_start", month_start(F.col("month")))
    )
    currency_window = Window.partitionBy("currency").orderBy("month")
    ytd_window = Window.partitionBy("currency", F.year("month_start")).orderBy("month")
    lagged_revenue = {
        "month": F.lag("revenue", 1).over(currency_window),
        "year": F.lag("revenue", 12).over(currency_window),
    }
    revenue = F.col("revenue")
    return monthly_totals.select(
        "currency",
        "month_start",
        "transactions",
        revenue,
        *(
            (revenue - previous).cast(MONEY_TOTAL).alias(f"{period}_change")
            for period, previous in lagged_revenue.items()
        ),
        *(
            ratio(revenue - previous, previous).alias(f"{period}_growth")
            for period, previous in lagged_revenue.items()
        ),
        F.sum(revenue).over(ytd_window).cast(MONEY_TOTAL).alias("revenue_ytd"),
    )


def revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Report monthly and year-to-date revenue per currency, with month-over-month and year-over-year growth."""
    return compute_monthly_revenue(open_star_schema(spark, location).facts())


def compute_daily_fraud_rates(facts: DataFrame) -> DataFrame:
    """Compute the fraud rate per channel and day. Trailing rates are ratios of counts summed over calendar days."""
    channel_window = Window.partitionBy("channel").orderBy(
        F.unix_date("transaction_date")
    )

    def compute_trailing_rate(days: int) -> Column:
        trailing_window = channel_window.rangeBetween(1 - days, 0)
        return ratio(
            F.sum("fraud_count").over(trailing_window),
            F.sum("transactions").over(trailing_window),
        ).alias(f"rate_{days}d")

    daily_counts = facts.groupBy("channel", "transaction_date").agg(
        measures.transaction_count(), measures.fraud_count()
    )
    return daily_counts.select(
        "*", measures.fraud_rate(), compute_trailing_rate(7), compute_trailing_rate(30)
    )


def fraud_rate_trend(spark: SparkSession, location: str) -> DataFrame:
    """Report the daily fraud rate per channel with its trailing 7-day and 30-day rates."""
    return compute_daily_fraud_rates(open_star_schema(spark, location).facts())
