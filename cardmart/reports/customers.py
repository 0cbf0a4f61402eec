"""Customer reports: segments, top spenders, RFM scores, cohort retention and change history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions import measures
from cardmart.operators.changes import explode_attribute_changes
from cardmart.operators.ordering import compute_rank_counts, get_top_n
from cardmart.operators.scd2 import pair_with_previous_version
from cardmart.plans.dimensions import CUSTOMER
from cardmart.plans.star import StarSchema, open_star_schema
from cardmart.storage.scratch import materialize_with_metrics

AUDITED_ATTRIBUTES = (
    "full_name",
    "gender",
    "city",
    "country",
    "email",
    "date_of_birth",
    "age",
)
SCORE_LEVELS = 5


def summarise_spending_by_segment(star: StarSchema) -> DataFrame:
    """Aggregate customers, spending and fraud by the age group, gender and city of the linked customer version."""
    totals_per_load = (
        star.facts()
        .groupBy("customer_id", "extract_date")
        .agg(*measures.transaction_measures())
    )
    segments, metrics = materialize_with_metrics(
        star.link(totals_per_load, CUSTOMER, "age_group", "gender", "city")
        .fillna({"age_group": "Unknown"})
        .groupBy("age_group", "gender", "city")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            *measures.rollup_transaction_measures(),
        ),
        revenue=F.sum("revenue").cast("double"),
    )
    revenue_share = measures.ratio("revenue", F.lit(metrics["revenue"])).alias(
        "revenue_share"
    )
    return segments.select("*", revenue_share, measures.fraud_rate()).drop(
        "fraud_count"
    )


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Report spending and fraud per customer segment. Facts with no matching customer get the age group `Unknown`."""
    return summarise_spending_by_segment(open_star_schema(spark, location))


def get_top_spenders(star: StarSchema, size: int) -> DataFrame:
    """Return the top `size` customers by revenue across all their versions, with their current attributes."""
    card_totals = (
        star.facts()
        .groupBy("customer_id", "card_id", "extract_date")
        .agg(
            *measures.transaction_measures(),
            F.max("transaction_date").alias("last_date"),
        )
    )
    attribute_cols = ("full_name", "city", "age_group")
    customer_totals = (
        star.linked_only(card_totals, star.members(CUSTOMER, *attribute_cols), CUSTOMER)
        .groupBy("customer_id", *attribute_cols)
        .agg(
            *measures.rollup_transaction_measures(),
            F.count_distinct("card_id").alias("cards_used"),
            F.max("last_date").alias("last_date"),
        )
        .select(
            "customer_id",
            *attribute_cols,
            "revenue",
            "transactions",
            "fraud_count",
            "cards_used",
            "last_date",
        )
    )
    return get_top_n(customer_totals, [F.desc("revenue"), "customer_id"], size, "place")


def top_customers(spark: SparkSession, location: str, size: int = 20) -> DataFrame:
    """Report the top customers by spend (20 by default). Ties are broken by the lower customer id."""
    return get_top_spenders(open_star_schema(spark, location), size)


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the exact share of customers who rank lower.

    The ranking is only used to find the minimum value for each score. Every customer is then compared
    with those thresholds (at most 15), so tied values get the same score and no join back is needed.
    """
    customers, metrics = materialize_with_metrics(
        facts.groupBy("customer_id").agg(
            F.max(F.unix_date("transaction_date")).alias("last_day"),
            measures.transaction_count(),
            measures.revenue(),
        ),
        last_day=F.max("last_day"),
    )
    score_to_measure = {
        "recency_score": "last_day",
        "frequency_score": "transactions",
        "spend_score": "revenue",
    }
    measure_values = customers.unpivot(
        [], list(score_to_measure.values()), "measure", "value"
    )
    threshold_rows = (
        compute_rank_counts(measure_values, "measure", "value")
        .groupBy(
            "measure",
            F.expr(f"1 + {SCORE_LEVELS} * lesser DIV group_rows").alias("score"),
        )
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def score_measure(measure: str) -> Column:
        thresholds = sorted(
            (
                (row.score, row.value)
                for row in threshold_rows
                if row.measure == measure
            ),
            reverse=True,
        )
        return F.coalesce(
            *(
                F.when(F.col(measure) >= min_value, score)
                for score, min_value in thresholds
            ),
            F.lit(1),
        )

    return customers.select(
        "customer_id",
        (F.lit(metrics["last_day"]) - F.col("last_day")).alias("recency_days"),
        "transactions",
        "revenue",
        *(
            score_measure(measure).alias(name)
            for name, measure in score_to_measure.items()
        ),
    )


def customer_value_scores(spark: SparkSession, location: str) -> DataFrame:
    """Report recency, frequency and spend (RFM) scores for every customer id in the fact table."""
    return compute_rfm_scores(open_star_schema(spark, location).facts())


def summarise_cohort_activity(facts: DataFrame) -> DataFrame:
    """Group customers into cohorts by first active quarter and compute each cohort's quarterly retention."""
    first_quarter = F.min("quarter_start").over(Window.partitionBy("customer_id"))
    quarters_later = (F.months_between("quarter_start", "cohort_start") / 3).cast("int")
    return (
        facts.groupBy(
            "customer_id", F.trunc("transaction_date", "quarter").alias("quarter_start")
        )
        .agg(measures.revenue())
        .withColumn("cohort_start", first_quarter)
        .groupBy("cohort_start", quarters_later.alias("quarters_later"))
        .agg(
            F.count("*").alias("active_customers"),
            measures.money_total("revenue").alias("revenue"),
        )
        # The whole cohort is active in its first quarter, so the maximum is the cohort size.
        .withColumn(
            "cohort_customers",
            F.max("active_customers").over(Window.partitionBy("cohort_start")),
        )
        .withColumn("retention", measures.ratio("active_customers", "cohort_customers"))
    )


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Report retention and revenue over time for each quarterly cohort of new customers."""
    return summarise_cohort_activity(open_star_schema(spark, location).facts())


def preview_version_history(versions: DataFrame, size: int) -> DataFrame:
    """Return the first `size` versions, ordered by id and start date, of customers with multiple versions."""
    version_history = (
        versions.withColumn(
            "versions", F.count("*").over(Window.partitionBy("customer_id"))
        )
        .filter("versions > 1")
        .select(
            "customer_id",
            "full_name",
            "city",
            "age",
            "start_date",
            "end_date",
            "is_current",
        )
        .withColumn(
            "record_status", F.when(F.col("is_current"), "Active").otherwise("Expired")
        )
    )
    return get_top_n(version_history, ["customer_id", "start_date"], size, "row_no")


def customer_history_sample(
    spark: SparkSession, location: str, size: int = 10
) -> DataFrame:
    """List versions of changed customers (10 by default), labelled Active or Expired, to spot-check the SCD2 merge."""
    return preview_version_history(
        open_star_schema(spark, location).versions(CUSTOMER), size
    )


def get_attribute_history(versions: DataFrame) -> DataFrame:
    """Return one row per customer version and attribute that changed from the previous version."""
    version_pairs = pair_with_previous_version(
        versions, "customer_id", [*AUDITED_ATTRIBUTES, "start_date"]
    )
    return explode_attribute_changes(
        version_pairs,
        F.col("previous"),
        F.struct(*AUDITED_ATTRIBUTES),
        AUDITED_ATTRIBUTES,
    ).select(
        "customer_id",
        F.col("start_date").alias("changed_on"),
        "attribute",
        "old_value",
        "new_value",
        F.col("attribute").isin(*CUSTOMER.policy.tracked).alias("is_tracked"),
        F.datediff("start_date", "previous.start_date").alias("days_in_old_version"),
    )


def customer_audit_trail(spark: SparkSession, location: str) -> DataFrame:
    """List customer attribute changes with the date, old and new values, and whether the attribute is SCD2-tracked."""
    return get_attribute_history(open_star_schema(spark, location).versions(CUSTOMER))


def count_moves_between_cities(versions: DataFrame) -> DataFrame:
    """Count moves per pair of non-null cities. `net_moves` subtracts moves in the opposite direction."""
    city_moves = (
        pair_with_previous_version(versions, "customer_id", ["city"])
        .filter("previous.city <> city")
        .groupBy(
            F.col("previous.city").alias("from_city"), F.col("city").alias("to_city")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.max("start_date").alias("last_move"),
        )
    )
    city_pair_window = Window.partitionBy(
        F.least("from_city", "to_city"), F.greatest("from_city", "to_city")
    )
    net_moves = 2 * F.col("moves") - F.sum("moves").over(city_pair_window)
    return city_moves.select(
        "from_city",
        "to_city",
        "moves",
        "customers",
        net_moves.alias("net_moves"),
        "last_move",
    )


def customer_relocations(spark: SparkSession, location: str) -> DataFrame:
    """Report customer moves between cities, derived from the customer version history."""
    return count_moves_between_cities(
        open_star_schema(spark, location).versions(CUSTOMER)
    )
