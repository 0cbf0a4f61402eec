"""Fraud reports: totals, breakdowns by channel, merchant and time, and fraud rule performance."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cardmart.functions import measures, rules
from cardmart.functions.dates import DAY_NAMES, weekday_name
from cardmart.functions.logic import is_true
from cardmart.functions.measures import decimal_ratio, money_total, ratio, total
from cardmart.operators.joins import lookup, union_all
from cardmart.plans.dimensions import CARD, CUSTOMER, MERCHANT
from cardmart.plans.star import StarSchema, open_star_schema
from cardmart.schemas import SCORE
from cardmart.sources.reviews import read_reviews, derive_fraud_labels
from cardmart.storage.scratch import materialize_with_metrics

# Candidate values for the fraud rule's amount and score thresholds, evaluated by the sweep.
AMOUNT_THRESHOLDS = (5_000, 10_000, 20_000)
SCORE_THRESHOLDS = tuple(Decimal("0.05") * step for step in range(21))


def summarise_fraud(facts: DataFrame) -> DataFrame:
    """Return a single row of fraud totals. Accepts either the stored gold fact table or the reporting facts."""
    return facts.agg(
        F.count("*").alias("total_transactions"),
        measures.fraud_count(),
        decimal_ratio(
            F.count_if("is_fraud") * 100, F.count("*"), DecimalType(5, 2)
        ).alias("fraud_rate_pct"),
        measures.fraud_amount(),
        decimal_ratio(
            F.sum("fraud_score"), F.count("fraud_score"), DecimalType(8, 4)
        ).alias("avg_fraud_score"),
    )


def fraud_summary(spark: SparkSession, location: str) -> DataFrame:
    """Report the count, percentage and amount of flagged transactions, and the mean score of all transactions."""
    return summarise_fraud(open_star_schema(spark, location).facts())


def build_fraud_cube(star: StarSchema) -> DataFrame:
    """Build a cube of fraud measures over channel, merchant category and weekday.

    `totalled` is the grouping id: a bitmask of the rolled-up columns (4, 2 and 1 respectively). Facts are
    pre-aggregated to the cube's finest grain because the cube expands its input eightfold.
    """
    cube_cols = ("channel", "merchant_category", "day_name")
    fraud_rate = ratio(total("fraud_count"), total("transactions"))
    base_totals, metrics = materialize_with_metrics(
        star.link(star.facts(), MERCHANT, "merchant_category")
        .groupBy(*cube_cols)
        .agg(
            measures.transaction_count(),
            measures.fraud_count(),
            measures.fraud_amount(),
        ),
        rate=fraud_rate,
    )
    agg_exprs = {
        "transactions": total("transactions"),
        "fraud_count": total("fraud_count"),
        "fraud_amount": money_total("fraud_amount"),
        "fraud_rate": fraud_rate,
        "lift": ratio(fraud_rate, F.lit(metrics["rate"])),
    }
    return (
        base_totals.cube(*cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select("totalled", *cube_cols, *agg_exprs)
    )


def fraud_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Report the fraud rate and its lift over the overall rate by channel, merchant category and weekday."""
    return build_fraud_cube(open_star_schema(spark, location))


def find_fraud_at_high_risk_merchants(star: StarSchema) -> DataFrame:
    """Return all flagged facts whose linked merchant version is high-risk, with the reason for the flag."""
    flagged_facts = star.link(
        star.facts().filter("is_fraud"),
        MERCHANT,
        "merchant_name",
        "merchant_category",
        "is_high_risk",
    )
    enriched_facts = star.link(
        star.link(flagged_facts.filter("is_high_risk"), CUSTOMER, "full_name"),
        CARD,
        "card_tier",
    )
    return enriched_facts.select(
        *("transaction_id", "transaction_date", "amount", "fraud_score", "channel"),
        rules.fraud_reason(F.col("amount"), F.col("fraud_score")).alias("reason"),
        *(
            "merchant_id",
            "merchant_name",
            "merchant_category",
            "customer_id",
            "full_name",
            "card_id",
            "card_tier",
        ),
    )


def high_risk_transactions(spark: SparkSession, location: str) -> DataFrame:
    """List every flagged transaction at a high-risk merchant, with customer and card details."""
    return find_fraud_at_high_risk_merchants(open_star_schema(spark, location))


def summarise_scores_by_risk_level(star: StarSchema) -> DataFrame:
    """Compute the fraud rate and the mean, median and 95th percentile score per merchant risk level and overall.

    Scores have five digits of precision, so their histogram is bounded in size and gives exact percentiles.
    """
    histogram = (
        star.link(star.facts(), MERCHANT, "risk_level")
        .groupBy("risk_level", "fraud_score")
        .agg(measures.transaction_count(), measures.fraud_count())
        .selectExpr(
            "stack(2, false, risk_level, true, NULL) AS (is_total, risk_level)",
            *("fraud_score", "transactions", "fraud_count"),
            "if(fraud_score IS NULL, 0, transactions) AS scored",
        )
    )
    risk_window = Window.partitionBy("is_total", "risk_level")
    cumulative_cols = {
        "up_to": F.sum("scored").over(risk_window.orderBy("fraud_score")),
        "of": F.sum("scored").over(risk_window),
    }

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("of") * percent, F.col("fraud_score"))
        )

    return (
        histogram.withColumns(cumulative_cols)
        .groupBy("is_total", "risk_level")
        .agg(
            total("transactions").alias("transactions"),
            ratio(total("fraud_count"), total("transactions")).alias("fraud_rate"),
            total("scored").alias("scored"),
            ratio(F.sum(F.col("fraud_score") * F.col("scored")), total("scored")).alias(
                "avg_score"
            ),
            compute_percentile(50).alias("median_score"),
            compute_percentile(95).alias("p95_score"),
        )
    )


def risk_gauge(spark: SparkSession, location: str) -> DataFrame:
    """Report the fraud rate and fraud score statistics, overall and per merchant risk level."""
    return summarise_scores_by_risk_level(open_star_schema(spark, location))


def summarise_fraud_by_hour_of_week(facts: DataFrame) -> DataFrame:
    """Aggregate fraud for all 168 hours of the week in terminal local time, excluding facts with no `authorized_at`."""
    hour_of_week = F.col("hour_of_week")
    observed_totals = (
        facts.filter("authorized_at IS NOT NULL")
        .groupBy(
            (F.weekday("authorized_at") * 24 + F.hour("authorized_at")).alias(
                "hour_of_week"
            )
        )
        .agg(
            measures.transaction_count(),
            measures.fraud_count(),
            measures.fraud_amount(),
        )
    )
    hour_spine = facts.sparkSession.range(len(DAY_NAMES) * 24, numPartitions=1).toDF(
        "hour_of_week"
    )
    return (
        union_all([observed_totals, hour_spine])
        .groupBy(
            weekday_name((hour_of_week / 24).cast("int")).alias("day_name"),
            (hour_of_week % 24).cast("int").alias("hour_of_day"),
        )
        .agg(
            total("transactions").alias("transactions"),
            total("fraud_count").alias("fraud_count"),
            money_total("fraud_amount").alias("fraud_amount"),
        )
        .select("*", measures.fraud_rate())
    )


def fraud_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Report fraud by weekday and actual hour of day, which the date-derived `transaction_hour` cannot provide."""
    return summarise_fraud_by_hour_of_week(
        open_star_schema(spark, location).facts(with_clock=True)
    )


def sweep_thresholds(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the fraud rule's confusion matrix on labelled transactions for each threshold pair in the grid.

    Transactions are pre-aggregated by label, score and amount bucket, so only those groups are crossed with the grid.
    An all-null placeholder row ensures every threshold pair appears even when there are no labels.
    """
    highest_threshold_exceeded = F.coalesce(
        *(
            F.when(F.col("amount") > threshold, threshold)
            for threshold in sorted(AMOUNT_THRESHOLDS, reverse=True)
        )
    )
    bucket_totals = (
        lookup(facts, derive_fraud_labels(reviews), ["transaction_id"], "inner")
        .groupBy(
            "label",
            "fraud_score",
            highest_threshold_exceeded.alias("highest_limit_exceeded"),
        )
        .agg(measures.transaction_count(), measures.revenue())
    )
    is_flagged = is_true(
        F.expr("highest_limit_exceeded >= amount_limit OR fraud_score > score_limit")
    )
    is_confirmed = F.col("label")
    return (
        union_all(
            [bucket_totals, facts.sparkSession.range(1, numPartitions=1).select()]
        )
        .withColumn("amount_limit", F.explode(F.lit(list(AMOUNT_THRESHOLDS))))
        .withColumn(
            "score_limit",
            F.explode(
                F.array(
                    *(F.lit(threshold).cast(SCORE) for threshold in SCORE_THRESHOLDS)
                )
            ),
        )
        .groupBy("amount_limit", "score_limit")
        .agg(
            total("transactions", is_flagged & is_confirmed).alias("true_pos"),
            total("transactions", is_flagged & ~is_confirmed).alias("false_pos"),
            total("transactions", ~is_flagged & is_confirmed).alias("false_neg"),
            total("transactions", ~is_flagged & ~is_confirmed).alias("true_neg"),
            money_total("revenue", ~is_flagged & is_confirmed).alias("missed_amount"),
        )
        .withColumn("precision_rate", ratio("true_pos", F.expr("true_pos + false_pos")))
        .withColumn("recall_rate", ratio("true_pos", F.expr("true_pos + false_neg")))
    )


def fraud_threshold_sweep(
    spark: SparkSession, location: str, reviews_dir: str | None = None
) -> DataFrame:
    """Evaluate 63 combinations of the fraud rule's amount and score thresholds against analyst review labels."""
    return sweep_thresholds(
        open_star_schema(spark, location).facts(),
        read_reviews(spark, reviews_dir or location),
    )


def build_review_funnel(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviewed, confirmed and cleared transactions per quarter and flag `reason` (NONE if unflagged)."""
    review_cases = reviews.groupBy("transaction_id").agg(
        F.bool_or("is_confirmed").alias("verdict"),
        F.min("reviewed_on").alias("first_review"),
    )
    reason = F.coalesce(
        rules.fraud_reason(F.col("amount"), F.col("fraud_score")), F.lit("NONE")
    )
    is_confirmed = F.col("verdict")
    return (
        lookup(facts, review_cases, ["transaction_id"])
        .groupBy(
            F.trunc("transaction_date", "quarter").alias("quarter_start"),
            reason.alias("reason"),
        )
        .agg(
            measures.transaction_count(),
            F.count("first_review").alias("reviewed"),
            F.count_if(is_confirmed).alias("confirmed"),
            F.count_if(~is_confirmed).alias("cleared"),
            money_total("amount", is_confirmed).alias("confirmed_amount"),
            F.avg(F.datediff("first_review", "transaction_date")).alias(
                "avg_days_to_review"
            ),
        )
        .withColumn("review_rate", ratio("reviewed", "transactions"))
        .withColumn(
            "confirmation_rate", ratio("confirmed", F.expr("confirmed + cleared"))
        )
    )


def review_outcomes(
    spark: SparkSession, location: str, reviews_dir: str | None = None
) -> DataFrame:
    """Report the analyst review rate, time to first review and confirmation rate for each flag reason."""
    return build_review_funnel(
        open_star_schema(spark, location).facts(),
        read_reviews(spark, reviews_dir or location),
    )


def evaluate_score_discrimination(facts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Measure how well the fraud score separates confirmed from cleared cases, per year and channel.

    `auc` is the probability that a confirmed case scores higher than a cleared one, with ties counting half. It is
    exact because the score histogram gives the number of cases below each score. Invalid scores are excluded.
    """
    group_cols = ("year", "channel")
    score = F.col("fraud_score")
    confirmed_count = F.col("confirmed")
    cleared_count = F.col("cleared")
    cleared_below = (
        F.sum(cleared_count).over(Window.partitionBy(*group_cols).orderBy(score))
        - cleared_count / 2
    )
    return (
        lookup(
            facts.filter(rules.is_score_in_range(score)),
            derive_fraud_labels(reviews),
            ["transaction_id"],
            "inner",
        )
        .withColumn("year", F.year("transaction_date"))
        .groupBy(*group_cols, score)
        .agg(
            F.count_if("label").alias("confirmed"),
            F.count_if(~F.col("label")).alias("cleared"),
        )
        .withColumn("outscored", cleared_below)
        .groupBy(*group_cols)
        .agg(
            total(confirmed_count).alias("confirmed"),
            total(cleared_count).alias("cleared"),
            ratio(F.sum(score * confirmed_count), total(confirmed_count)).alias(
                "avg_confirmed_score"
            ),
            ratio(F.sum(score * cleared_count), total(cleared_count)).alias(
                "avg_cleared_score"
            ),
            ratio(
                ratio(
                    F.sum(confirmed_count * F.col("outscored")), total(confirmed_count)
                ),
                total(cleared_count),
            ).alias("auc"),
        )
    )


def fraud_score_power(
    spark: SparkSession, location: str, reviews_dir: str | None = None
) -> DataFrame:
    """Report how well the gateway's score separates fraud (ROC AUC) per year and channel, regardless of threshold."""
    return evaluate_score_discrimination(
        open_star_schema(spark, location).facts(),
        read_reviews(spark, reviews_dir or location),
    )
