"""Fraud detection rules for lost, stolen or compromised cards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import MICROS_PER_MINUTE, MICROS_PER_SECOND, clock_micros
from cardmart.functions.logic import any_of, contradicts, is_true
from cardmart.functions.measures import (
    fraud_amount,
    money_total,
    total,
    transaction_measures,
)
from cardmart.functions.rules import IN_PERSON_CHANNELS
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import with_previous_row
from cardmart.operators.scd2 import join_as_of
from cardmart.operators.skew import SkewStrategy
from cardmart.operators.time_windows import compute_rolling_sums
from cardmart.plans.dimensions import CARD, MERCHANT
from cardmart.plans.star import StarSchema, open_star_schema
from cardmart.schemas import DATE, MONEY_TOTAL
from cardmart.storage.scratch import materialize


def detect_high_velocity(facts: DataFrame, minutes: int, min_count: int) -> DataFrame:
    """Return transactions whose card has at least `min_count` transactions in the trailing `minutes` window.

    Transactions with the same card and timestamp share a window, so rolling sums are computed at
    that grain and the few rows that raise an alert are joined back to the transactions.
    """
    keys = ["card_id", "authorized_at"]
    timestamped = materialize(
        facts.filter("authorized_at IS NOT NULL").select(
            "transaction_id", *keys, "amount", "is_fraud"
        )
    )
    aggs = {
        "span_count": F.count("*"),
        "span_amount": F.sum("amount"),
        "span_fraud_count": F.count_if("is_fraud"),
    }
    timestamp_totals = timestamped.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    alerts = (
        compute_rolling_sums(
            timestamp_totals, *keys, minutes * MICROS_PER_MINUTE, list(aggs)
        )
        .filter(F.col("span_count") >= min_count)
        .withColumn("span_amount", F.col("span_amount").cast(MONEY_TOTAL))
    )
    # The join key can be skewed: a terminal whose clock was reset gives all its transactions the same timestamp.
    skew = SkewStrategy(timestamped, "transaction_id")
    return lookup(
        timestamped.select("transaction_id", *keys), alerts, keys, "inner", skew=skew
    )


def card_velocity_alerts(
    spark: SparkSession, location: str, minutes: int = 10, min_count: int = 3
) -> DataFrame:
    """Flag transactions that are at least the third on their card within ten minutes."""
    return detect_high_velocity(
        open_star_schema(spark, location).facts(with_clock=True), minutes, min_count
    )


def detect_impossible_travel(star: StarSchema, minutes: int) -> DataFrame:
    """Return in-person transactions where the card's previous one was in another city at most `minutes` earlier."""
    in_person = star.facts(with_clock=True).filter(
        F.col("channel").isin(*IN_PERSON_CHANNELS)
    )
    visits = (
        star.link(in_person.filter("authorized_at IS NOT NULL"), MERCHANT, "city")
        .filter("city IS NOT NULL")
        .select(
            "card_id",
            clock_micros("authorized_at").alias("at"),
            "transaction_id",
            "city",
        )
    )
    return (
        with_previous_row(visits, ["card_id"], ["at", "transaction_id"], "previous")
        .withColumn("gap", F.col("at") - F.col("previous.at"))
        .filter(
            (F.col("city") != F.col("previous.city"))
            & (F.col("gap") <= minutes * MICROS_PER_MINUTE)
        )
        .select(
            "transaction_id",
            "card_id",
            "city",
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            F.col("previous.city").alias("previous_city"),
            F.floor(F.col("gap") / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def card_city_hops(spark: SparkSession, location: str, minutes: int = 60) -> DataFrame:
    """Flag cards used at a POS terminal or ATM in two different cities within an hour."""
    return detect_impossible_travel(open_star_schema(spark, location), minutes)


def detect_invalid_card_use(star: StarSchema) -> DataFrame:
    """Return transactions whose card was invalid as of the transaction date. Null values are not flagged."""
    card_cols = {
        "card_status": "card_status",
        "expiry_date": "expiry_date",
        "holder_id": "customer_id",
    }
    flags = {
        "was_expired": is_true(
            F.col("expiry_date").cast(DATE) < F.col("transaction_date")
        ),
        "was_inactive": contradicts(F.col("card_status"), F.lit("ACTIVE")),
        "wrong_holder": contradicts(F.col("holder_id"), F.col("customer_id")),
    }
    facts = star.facts()
    card_versions = star.versions(CARD)
    return (
        join_as_of(
            facts,
            card_versions,
            "card_id",
            F.col("transaction_date"),
            card_cols,
            how="inner",
            skew=star.skew,
        )
        .withColumns(flags)
        .filter(any_of(map(F.col, flags)))
        .select(
            "transaction_id",
            "card_id",
            "transaction_date",
            "amount",
            "card_status",
            *flags
        )
    )


def unusable_card_transactions(spark: SparkSession, location: str) -> DataFrame:
    """List transactions on a card that was expired, inactive or held by another customer at the time."""
    return detect_invalid_card_use(open_star_schema(spark, location))


def detect_dormant_card_use(facts: DataFrame, idle_days: int) -> DataFrame:
    """Return daily card totals for dates at least `idle_days` after the card's previous use."""
    last_used = F.lag("transaction_date").over(
        Window.partitionBy("card_id").orderBy("transaction_date")
    )
    return (
        facts.groupBy("card_id", "transaction_date")
        .agg(*transaction_measures())
        .withColumn("idle_days", F.datediff("transaction_date", last_used))
        .filter(F.col("idle_days") >= idle_days)
        .select(
            "card_id",
            "transaction_date",
            "idle_days",
            "transactions",
            "revenue",
            "fraud_count",
        )
    )


def dormant_card_wakeups(
    spark: SparkSession, location: str, idle_days: int = 180
) -> DataFrame:
    """List cards used again after 180 days of inactivity, which is typical of lost or forgotten cards."""
    return detect_dormant_card_use(open_star_schema(spark, location).facts(), idle_days)


def summarize_use_after_fraud_flag(facts: DataFrame, hours: int) -> DataFrame:
    """Return monthly totals of the transactions that a card hold of `hours` after each fraud flag would block."""
    card_totals = (
        facts.filter("authorized_at IS NOT NULL")
        .groupBy("card_id", "authorized_at")
        .agg(*transaction_measures(), fraud_amount())
        .withColumn("recent_flags", F.col("fraud_count"))
    )
    is_held = F.col("recent_flags") > F.col("fraud_count")
    return (
        compute_rolling_sums(
            card_totals,
            "card_id",
            "authorized_at",
            hours * 60 * MICROS_PER_MINUTE,
            ["recent_flags"],
        )
        .groupBy(F.trunc(F.to_date("authorized_at"), "month").alias("month_start"))
        .agg(
            total("fraud_count").alias("flagged"),
            total("transactions", is_held).alias("held"),
            total("fraud_count", is_held).alias("held_flagged"),
            money_total("revenue", is_held).alias("held_amount"),
            money_total("fraud_amount", is_held).alias("held_flagged_amount"),
        )
    )


def card_hold_backtest(
    spark: SparkSession, location: str, hours: int = 24
) -> DataFrame:
    """Backtest a 24-hour card hold after each fraud flag, counting blocked transactions whether flagged or not."""
    return summarize_use_after_fraud_flag(
        open_star_schema(spark, location).facts(with_clock=True), hours
    )
