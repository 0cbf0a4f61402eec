"""Approximate aggregations that accept a small, known error for a much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cardmart.functions import measures
from cardmart.operators.joins import lookup
from cardmart.plans.star import open_star_schema
from cardmart.schemas import BIGINT, DATE, MONEY, STRING, TableSpec, build_schema
from cardmart.storage.scratch import materialize
from cardmart.storage.warehouse import Warehouse

CUSTOMER_SKETCHES = TableSpec(
    "mart",
    "monthly_customer_sketches",
    build_schema(
        channel=STRING, month_start=DATE, transactions=BIGINT, customers=BinaryType()
    ),
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50": 0.50, "p90": 0.90, "p95": 0.95, "p99": 0.99}


def build_monthly_sketches(facts: DataFrame) -> DataFrame:
    """Build a transaction count and a HyperLogLog sketch of customer ids per channel and month."""
    return facts.groupBy(
        "channel", F.trunc("transaction_date", "month").alias("month_start")
    ).agg(
        measures.transaction_count(),
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers using only the sketches."""
    is_source_month = F.col("months_later") == 0
    return (
        sketches.withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(
            "channel",
            F.add_months("month_start", F.col("months_later")).alias("month_start"),
        )
        .agg(
            measures.total("transactions", is_source_month).alias("transactions"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_source_month, F.col("customers")))
            ).alias("customers_month"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_12m"),
        )
        .filter("transactions > 0")
    )


def approx_active_customers(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate monthly and trailing 12-month active customers per channel."""
    sketch_table = (warehouse or Warehouse.temporary(spark)).table(CUSTOMER_SKETCHES)
    sketch_table.replace(
        build_monthly_sketches(open_star_schema(spark, location).facts())
    )
    return active_customers(sketch_table.read())


def estimate_amount_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate amount percentiles per currency and channel, alongside the exact count and maximum."""
    approx_percentiles = F.percentile_approx(
        F.col("amount").cast("double"), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    summary = facts.groupBy("currency", "channel").agg(
        measures.transaction_count(),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        approx_percentiles.alias("estimates"),
    )
    # Clamp to the exact min and max: the sketch uses doubles, which can round a very large amount out of range.
    clamped_percentiles = (
        F.greatest(
            "min_amount",
            F.least("max_amount", F.col("estimates")[index].try_cast(MONEY)),
        ).alias(name)
        for index, name in enumerate(PERCENTILES)
    )
    return summary.select(
        "currency", "channel", "transactions", "max_amount", *clamped_percentiles
    )


def approx_amount_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate amount percentiles to check whether the spend bands and the fraud threshold are still appropriate."""
    return estimate_amount_percentiles(open_star_schema(spark, location).facts())


def find_heavy_hitter_merchants(facts: DataFrame, percent: int) -> DataFrame:
    """Find merchants that account for at least `percent` percent of a year's transactions.

    Partial aggregation before the shuffle makes exact counts cheap enough, so
    `est_transactions` is exact despite its name.
    """
    merchant_counts = materialize(
        facts.groupBy(F.year("transaction_date").alias("year"), "merchant_id").agg(
            F.count("*").alias("est_transactions")
        )
    )
    yearly_totals = merchant_counts.groupBy("year").agg(
        F.sum("est_transactions").alias("year_transactions")
    )
    is_heavy_hitter = (
        F.col("est_transactions") * 100 >= F.col("year_transactions") * percent
    )
    # With one row per year, the totals are always small enough to broadcast.
    return lookup(
        merchant_counts, F.broadcast(yearly_totals), ["year"], "inner", is_heavy_hitter
    )


def approx_heavy_merchants(
    spark: SparkSession, location: str, percent: int = 1
) -> DataFrame:
    """Find merchants that account for at least a given share of a year's transactions (one percent by default)."""
    return find_heavy_hitter_merchants(
        open_star_schema(spark, location).facts(), percent
    )
