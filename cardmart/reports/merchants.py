"""Merchant reports: performance, spending patterns and the effect of reclassification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions import measures
from cardmart.functions.dates import calendar_attributes
from cardmart.functions.measures import money_total, ratio, total
from cardmart.functions.rules import SPEND_BANDS
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import compute_rank_counts
from cardmart.operators.scd2 import pair_with_previous_version
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.dimensions import MERCHANT
from cardmart.plans.star import StarSchema, open_star_schema
from cardmart.storage.scratch import materialize

# A correctly rated merchant reaches this log-likelihood ratio by chance less than 2% of the time.
MISRATING_THRESHOLD = 4


def rank_merchants(star: StarSchema) -> DataFrame:
    """Return transaction measures for every known merchant, with its rank and revenue share in its current category.

    There are few categories, so a window partitioned by category would limit parallelism; see `compute_rank_counts`.
    """
    attribute_cols = ("merchant_name", "merchant_category", "risk_level")
    members = star.for_reuse(star.members(MERCHANT, *attribute_cols))
    merchant_totals = (
        star.linked_only(
            star.facts(), members.select("merchant_id", "known_since"), MERCHANT
        )
        .groupBy("merchant_id")
        .agg(
            *measures.transaction_measures(),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    measure_cols = ["transactions", "customers", "revenue", "fraud_count"]
    merchants = materialize(
        members.join(merchant_totals, "merchant_id", "left")
        .fillna(0, measure_cols)
        .withColumn("negated", -F.col("revenue"))
    )
    rank_counts = compute_rank_counts(merchants, "merchant_category", "negated")
    category_totals = merchants.groupBy("merchant_category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    skew = SkewStrategy(merchants, "merchant_id")
    ranked_merchants = lookup(
        merchants,
        rank_counts,
        ["merchant_category", "negated"],
        match_nulls=True,
        skew=skew,
    )
    return lookup(
        ranked_merchants,
        category_totals,
        ["merchant_category"],
        match_nulls=True,
        skew=skew,
    ).select(
        "merchant_id",
        *attribute_cols,
        *measure_cols,
        measures.fraud_rate(),
        (F.col("lesser") + 1).alias("category_rank"),
        ratio("revenue", "category_revenue").alias("category_share"),
    )


def merchant_performance(spark: SparkSession, location: str) -> DataFrame:
    """Report revenue, customer count and fraud per merchant, with its rank and revenue share in its category."""
    return rank_merchants(open_star_schema(spark, location))


def pivot_spend_bands_by_category(star: StarSchema) -> DataFrame:
    """Pivot transaction count and revenue by spend band, with one row per linked merchant category."""
    band_conditions = {
        band: F.col("spend_category") == label for band, label in SPEND_BANDS.items()
    }
    count_exprs = {
        f"{band}_count": F.count_if(condition)
        for band, condition in band_conditions.items()
    }
    revenue_exprs = {
        f"{band}_revenue": money_total("amount", condition)
        for band, condition in band_conditions.items()
    }
    agg_exprs = {
        **count_exprs,
        **revenue_exprs,
        "high_value": F.count_if("high_value_indicator"),
        "transactions": F.count("*"),
    }
    totals_per_load = (
        star.facts()
        .groupBy("merchant_id", "extract_date")
        .agg(*(agg_exprs[name].alias(name) for name in agg_exprs))
    )
    return (
        star.link(totals_per_load, MERCHANT, "merchant_category")
        .groupBy("merchant_category")
        .agg(
            *(total(name).alias(name) for name in count_exprs),
            *(money_total(name).alias(name) for name in revenue_exprs),
            ratio(total("high_value"), total("transactions")).alias("high_value_share"),
        )
    )


def spend_category_mix(spark: SparkSession, location: str) -> DataFrame:
    """Report low, medium and high spending for each merchant category."""
    return pivot_spend_bands_by_category(open_star_schema(spark, location))


def summarise_by_day_type(star: StarSchema) -> DataFrame:
    """Aggregate transactions by month, weekend flag and merchant segment. `trading_days` counts date dimension rows."""
    period_cols = ["year", "month", "is_weekend"]
    facts, calendar = star.facts_with_calendar("merchant_id", "amount", "is_fraud")
    trading_days = calendar.groupBy(*period_cols).agg(
        F.count("*").alias("trading_days")
    )
    return (
        star.link(facts, MERCHANT, "merchant_segment")
        .fillna({"merchant_segment": "Unknown"})
        .withColumns(calendar_attributes("transaction_date"))
        .groupBy(*period_cols, "merchant_segment")
        .agg(*measures.transaction_measures())
        .join(trading_days, period_cols)
        .select(
            *period_cols,
            "merchant_segment",
            "transactions",
            "revenue",
            measures.fraud_rate(),
            "trading_days",
            ratio("revenue", "trading_days").alias("revenue_per_day"),
        )
    )


def weekend_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compare weekend and weekday transactions per month and merchant segment."""
    return summarise_by_day_type(open_star_schema(spark, location))


def compare_before_after_reclassification(
    facts: DataFrame, versions: DataFrame, days: int
) -> DataFrame:
    """Aggregate a merchant's transactions over the `days` before and after each category or risk level change.

    The change date is included in the after period.
    """
    reclassifications = (
        pair_with_previous_version(
            versions, "merchant_id", ["merchant_category", "risk_level"]
        )
        .selectExpr(
            "merchant_id",
            "start_date AS changed_on",
            "previous.merchant_category AS old_category",
            "merchant_category AS new_category",
            "previous.risk_level AS old_risk",
            "risk_level AS new_risk",
        )
        .filter("old_category <> new_category OR old_risk <> new_risk")
    )
    daily_totals = facts.groupBy("merchant_id", "transaction_date").agg(
        *measures.transaction_measures()
    )
    day_offset = F.datediff("transaction_date", "changed_on")
    period_conditions = {"before": day_offset < 0, "after": day_offset >= 0}
    return (
        lookup(
            reclassifications,
            daily_totals,
            ["merchant_id"],
            where=day_offset.between(-days, days - 1),
        )
        .groupBy(*reclassifications.columns)
        .agg(
            *(
                total("transactions", condition).alias(f"transactions_{period}")
                for period, condition in period_conditions.items()
            ),
            *(
                money_total("revenue", condition).alias(f"revenue_{period}")
                for period, condition in period_conditions.items()
            ),
            *(
                total("fraud_count", condition).alias(f"fraud_{period}")
                for period, condition in period_conditions.items()
            ),
        )
    )


def merchant_reclassification_effect(
    spark: SparkSession, location: str, days: int = 90
) -> DataFrame:
    """Compare a merchant's transactions and fraud before and after reclassification (90 days each by default)."""
    star = open_star_schema(spark, location)
    return compare_before_after_reclassification(
        star.facts(), star.versions(MERCHANT), days
    )


def find_excess_fraud_merchants(star: StarSchema) -> DataFrame:
    """Find merchants with significantly more flagged transactions than expected for their current risk level.

    Only facts loaded while the merchant had that risk level are counted. `evidence` is the Poisson
    log-likelihood ratio of the merchant's fraud rate against the rate for its risk level.
    """
    rating_keys = ["merchant_id", "risk_level"]
    totals_per_load = (
        star.facts()
        .groupBy("merchant_id", "extract_date")
        .agg(*measures.transaction_measures())
    )
    rating_totals = (
        star.link(totals_per_load, MERCHANT, "risk_level")
        .groupBy(*rating_keys)
        .agg(*measures.rollup_transaction_measures())
        .drop("revenue")
    )
    merchants = materialize(
        star.current(MERCHANT)
        .select(*rating_keys, "merchant_name")
        .join(rating_totals, rating_keys)
    )
    risk_level_rates = merchants.groupBy("risk_level").agg(
        ratio(total("fraud_count"), total("transactions")).alias("level_rate")
    )
    observed = F.col("fraud_count")
    expected = F.col("transactions") * F.col("level_rate")
    return (
        lookup(
            merchants,
            risk_level_rates,
            ["risk_level"],
            skew=SkewStrategy(merchants, "merchant_id"),
        )
        .select("*", measures.fraud_rate())
        .withColumn(
            "evidence",
            observed * F.log(ratio(observed, expected)) - observed + expected,
        )
        .filter((observed > expected) & (F.col("evidence") >= MISRATING_THRESHOLD))
    )


def misrated_merchants(spark: SparkSession, location: str) -> DataFrame:
    """List merchants whose risk level needs review because their fraud rate is significantly higher than expected."""
    return find_excess_fraud_merchants(open_star_schema(spark, location))
