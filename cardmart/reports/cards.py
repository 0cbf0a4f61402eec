"""Card portfolio reports: tier transitions, cardholder history, month-end snapshots and credit utilisation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import month_number, month_start
from cardmart.functions.measures import money_total
from cardmart.functions.rules import tier_level
from cardmart.operators.scd2 import (
    join_as_of,
    join_overlapping_versions,
    pair_with_previous_version,
)
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.dimensions import CARD, CUSTOMER
from cardmart.plans.star import open_star_schema
from cardmart.schemas import DATE, MONEY_TOTAL


def summarise_tier_transitions(versions: DataFrame) -> DataFrame:
    """Aggregate card changes by load and tier transition, including credit limit, type and status changes."""
    limit_change = F.col("credit_limit") - F.col("previous.credit_limit")
    tier_change = tier_level(F.col("card_tier")) - tier_level(
        F.col("previous.card_tier")
    )
    return (
        pair_with_previous_version(
            versions,
            "card_id",
            ["card_tier", "credit_limit", "card_type", "card_status"],
        )
        .groupBy(
            F.col("start_date").alias("changed_on"),
            F.col("previous.card_tier").alias("from_tier"),
            F.col("card_tier").alias("to_tier"),
            F.when(tier_change > 0, "UP")
            .when(tier_change < 0, "DOWN")
            .otherwise("SAME")
            .alias("direction"),
        )
        .agg(
            F.count("*").alias("cards"),
            F.count_if(limit_change > 0).alias("limits_raised"),
            F.count_if(limit_change < 0).alias("limits_cut"),
            money_total(limit_change).alias("net_limit_change"),
            F.count_if(F.expr("card_type <> previous.card_type")).alias("type_changes"),
            F.count_if(F.expr("card_status <> previous.card_status")).alias(
                "status_changes"
            ),
        )
    )


def card_tier_moves(spark: SparkSession, location: str) -> DataFrame:
    """Report card upgrades, downgrades and status changes per load, with the net credit limit change."""
    return summarise_tier_transitions(open_star_schema(spark, location).versions(CARD))


def card_holder_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Join card and cardholder histories, returning one row per card and period in which neither changed."""
    star = open_star_schema(spark, location)
    card_columns = ("card_tier", "card_status", "credit_limit", "customer_id")
    cards = star.for_reuse(
        star.versions(CARD).select("card_id", "start_date", "end_date", *card_columns)
    )
    holder_columns = ["full_name", "city", "age_group"]
    return join_overlapping_versions(
        cards,
        star.versions(CUSTOMER),
        "customer_id",
        holder_columns,
        SkewStrategy(cards, "card_id"),
    )


def _compute_portfolio_deltas(versions: DataFrame) -> DataFrame:
    """Return the portfolio deltas for each card version in its start, expiry and end months."""
    start_month = month_number("start_date")
    end_month = month_number("end_date")
    first_expired_month = month_number(F.date_add(F.col("expiry_date").cast(DATE), 1))
    effective_expiry_month = F.when(
        first_expired_month <= F.coalesce(end_month, first_expired_month),
        F.greatest(start_month, first_expired_month),
    )
    return versions.withColumns(
        {"enters": start_month, "expires": effective_expiry_month, "leaves": end_month}
    ).selectExpr(
        "card_tier",
        "card_status",
        "customer_id",
        """stack(3,
            enters,   1,  credit_limit,  available_credit, 0,
            expires,  0,  NULL,          NULL,             1,
            leaves,  -1, -credit_limit, -available_credit, -int(expires IS NOT NULL)
        ) AS (month, cards, total_limit, total_available, expired_cards)""",
    )


def summarise_month_end_portfolio(
    versions: DataFrame, through_date: date | None
) -> DataFrame:
    """Return month-end card, cardholder and credit totals per tier and status, through the month of `through_date`.

    Balances are running sums of deltas, so each version produces at most three rows instead of one per month
    it is valid. A cardholder is counted while they have at least one card with that tier and status.
    """
    group_keys = ("card_tier", "card_status")
    balance_columns = ("cards", "total_limit", "total_available", "expired_cards")
    last_month = month_number(F.lit(through_date).cast(DATE))

    cards_held = F.sum("cards").over(
        Window.partitionBy("customer_id", *group_keys).orderBy("month")
    )
    monthly_deltas = (
        _compute_portfolio_deltas(versions)
        .filter(F.col("month") <= last_month)
        .groupBy("customer_id", *group_keys, "month")
        .agg(*(F.sum(name).alias(name) for name in balance_columns))
        .withColumn(
            "holders",
            (cards_held > 0).cast("int") - (cards_held > F.col("cards")).cast("int"),
        )
        .groupBy(*group_keys, "month")
        .agg(*(F.sum(name).alias(name) for name in (*balance_columns, "holders")))
    )
    group_window = Window.partitionBy(*group_keys).orderBy("month")
    return (
        monthly_deltas.withColumns(
            {
                name: F.sum(name).over(group_window)
                for name in (*balance_columns, "holders")
            }
        )
        .withColumn(
            "holds_through",
            F.coalesce(F.lead("month").over(group_window) - 1, last_month),
        )
        .filter("cards > 0")
        .withColumn("month", F.explode(F.sequence("month", "holds_through")))
        .select(
            F.last_day(month_start(F.col("month"))).alias("snapshot_date"),
            *group_keys,
            "cards",
            "holders",
            F.col("total_limit").cast(MONEY_TOTAL),
            F.col("total_available").cast(MONEY_TOTAL),
            "expired_cards",
        )
    )


def card_portfolio_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Build month-end snapshots of the card portfolio from the first extract to the latest."""
    star = open_star_schema(spark, location)
    return summarise_month_end_portfolio(star.versions(CARD), star.latest_load(CARD))


def find_overspent_months(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the months in which a card's spend exceeded its available credit as of month end."""
    month_window = Window.partitionBy("card_id", "month_start")
    daily_spend = (
        facts.groupBy("card_id", "transaction_date")
        .agg(money_total("amount").alias("amount"))
        .withColumn("month_start", F.trunc("transaction_date", "month"))
        .withColumn(
            "spend", F.sum("amount").over(month_window.orderBy("transaction_date"))
        )
    )
    limit_columns = {
        "available_credit": "available_credit",
        "credit_limit": "credit_limit",
    }
    return (
        join_as_of(
            daily_spend,
            versions,
            "card_id",
            F.last_day("month_start"),
            limit_columns,
            backdate_first=True,
            how="inner",
        )
        .filter("spend > available_credit")
        .groupBy("card_id", "month_start", *limit_columns)
        # Amounts are positive, so the maximum running spend equals the monthly total.
        .agg(
            F.max("spend").cast(MONEY_TOTAL).alias("spend"),
            F.min("transaction_date").alias("first_over_date"),
        )
        .selectExpr(
            "card_id",
            "month_start",
            "spend",
            *limit_columns,
            "first_over_date",
            "spend > credit_limit AS over_limit",
        )
    )


def card_limit_usage(spark: SparkSession, location: str) -> DataFrame:
    """Report the months in which a card's spend exceeded its available credit, and the date it first did."""
    star = open_star_schema(spark, location)
    return find_overspent_months(star.facts(), star.versions(CARD))
