"""Feed monitoring: late-arriving transactions and fraud score drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions import measures, rules
from cardmart.functions.dates import month_number, month_start
from cardmart.functions.measures import ratio
from cardmart.plans.cleansing import TRANSACTIONS
from cardmart.plans.star import DerivedStarSchema, open_star_schema
from cardmart.sources.extracts import collect_extract_dates, read_table

SCORE_BINS = 10
BASELINE_MONTHS = 12
# Conventional population stability index (PSI) thresholds for a large or moderate shift.
PSI_THRESHOLDS = {"LARGE": 0.25, "MODERATE": 0.1}
# Added to every bin count so that the logarithm is defined for empty bins.
_SMOOTHING = 0.5


def summarise_arrival_delays(
    facts: DataFrame, extract_dates: Sequence[date]
) -> DataFrame:
    """Aggregate facts by load and `loads_missed`, the number of earlier extracts on or after the transaction date."""
    date_array = F.split(F.lit(",".join(map(str, extract_dates))), ",").try_cast(
        "array<date>"
    )
    missed_dates = F.filter(
        date_array,
        lambda day: (day >= F.col("transaction_date")) & (day < F.col("extract_date")),
    )
    load_total = F.sum("transactions").over(Window.partitionBy("extract_date"))
    return (
        facts.groupBy("extract_date", "transaction_date")
        .agg(*measures.transaction_measures())
        .groupBy("extract_date", F.size(missed_dates).alias("loads_missed"))
        .agg(
            *measures.rollup_transaction_measures(),
            F.min("transaction_date").alias("oldest_date"),
        )
        .withColumn("share_of_load", ratio("transactions", load_total))
    )


def arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the late-arriving share of each load, which shows how much it restates published figures."""
    extract_dates = collect_extract_dates(
        read_table(spark, source_dir, TRANSACTIONS.raw_table)
    )
    return summarise_arrival_delays(
        DerivedStarSchema(spark, source_dir).facts(), extract_dates
    )


def _population_stability_index(current_col: str, baseline_col: str) -> Column:
    """Compute the PSI of two histograms, each an array column with its total in `<name>_total`."""

    def smoothed_share(count: Column, histogram_col: str) -> Column:
        return (count + _SMOOTHING) / (
            F.col(f"{histogram_col}_total") + _SMOOTHING * F.size(histogram_col)
        )

    def psi_term(current_count: Column, baseline_count: Column) -> Column:
        current_share = smoothed_share(current_count, current_col)
        baseline_share = smoothed_share(baseline_count, baseline_col)
        return (current_share - baseline_share) * F.log(current_share / baseline_share)

    return F.aggregate(
        F.zip_with(current_col, baseline_col, psi_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def compute_score_drift(facts: DataFrame) -> DataFrame:
    """Compute the PSI of each month's fraud score distribution against the previous twelve months.

    Scores fall into ten equal-width bins, plus one for null or out-of-range scores. `psi` and
    `shift` are null if the baseline period has no facts.
    """
    score = F.when(rules.is_score_in_range(F.col("fraud_score")), F.col("fraud_score"))
    bin_index = F.coalesce(
        F.when(score == 1, SCORE_BINS - 1),
        F.floor(score * SCORE_BINS),
        F.lit(SCORE_BINS),
    )
    bins = range(SCORE_BINS + 1)
    baseline_window = (
        Window.partitionBy("year").orderBy("month").rangeBetween(-BASELINE_MONTHS, -1)
    )
    year_index = F.floor(F.col("month") / BASELINE_MONTHS)
    psi = F.col("psi")
    shift_labels = (
        F.when(psi >= threshold, label) for label, threshold in PSI_THRESHOLDS.items()
    )
    return (
        facts.withColumn("bin", bin_index)
        .groupBy(month_number("transaction_date").alias("month"))
        .agg(
            F.array(*(F.count_if(F.col("bin") == i) for i in bins)).alias("now"),
            F.count("*").alias("now_total"),
            ratio(F.sum(score), F.count(score)).alias("avg_score"),
        )
        # The window is partitioned by year, so replicate each month into the next year's partition as its baseline.
        .withColumn("year", F.explode(F.array(year_index, year_index + 1)))
        .withColumns(
            {
                "before": F.array(
                    *(F.sum(F.col("now")[i]).over(baseline_window) for i in bins)
                ),
                "before_total": F.sum("now_total").over(baseline_window),
            }
        )
        .filter(F.col("year") == year_index)
        .select(
            month_start(F.col("month")).alias("month_start"),
            F.col("now_total").alias("transactions"),
            ratio(F.col("now")[SCORE_BINS], "now_total").alias("unscored_share"),
            "avg_score",
            _population_stability_index("now", "before").alias("psi"),
        )
        .withColumn("shift", F.coalesce(*shift_labels, F.when(psi.isNotNull(), "NONE")))
    )


def fraud_score_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report drift in the gateway's fraud scores, which changes the transactions flagged by the fixed fraud threshold."""
    return compute_score_drift(open_star_schema(spark, location).facts())
