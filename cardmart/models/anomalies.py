"""Unsupervised anomaly scoring and ranking of transactions.

Each customer, card and merchant is profiled on its amounts and one categorical feature. A transaction
is compared with the profiles of its three entities on a leave-one-out basis, so that it cannot bias
its own baseline. Profiles with few transactions are smoothed towards the global profile. A transaction
is also compared with its card's usual velocity and credit limit. Each comparison yields a component
score in nats, and the anomaly score is their sum.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.rules import IN_PERSON_CHANNELS, REMOTE_CHANNELS
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import with_global_row_number
from cardmart.operators.sieve import lookup_few
from cardmart.operators.skew import SkewStrategy
from cardmart.plans.dimensions import CARD, CUSTOMER, MERCHANT, Dimension
from cardmart.plans.star import StarSchema, open_star_schema
from cardmart.storage.scratch import materialize, materialize_with_metrics

# Weight of the global prior in each profile, as a pseudo-count of transactions.
PRIOR_ROWS = 10
# Log amounts are scaled to integer hundredths so that sums are exact regardless of order.
_SIZE_UNITS = 100
_MIN_SIZE_VARIANCE = 10.0**2
_CHANNELS = (*IN_PERSON_CHANNELS, *REMOTE_CHANNELS)


@dataclass(frozen=True)
class _CategoricalFeature:
    """A feature encoded from 0 to `levels - 1` (null if unknown) and profiled per entity of type `party`."""

    name: str
    party: str
    levels: int

    def tallies(self) -> dict[str, Column]:
        return {
            f"{self.name}_{level}": F.count_if(F.col(self.name) == level)
            for level in range(self.levels)
        }


_LOCATION_FEATURE = _CategoricalFeature("place", "customer", 2)
_CHANNEL_FEATURE = _CategoricalFeature("channel", "card", len(_CHANNELS) + 1)
_HOUR_FEATURE = _CategoricalFeature("hour", "merchant", 6)
_CATEGORICAL_FEATURES = (_LOCATION_FEATURE, _CHANNEL_FEATURE, _HOUR_FEATURE)
_DIMENSION_ATTRIBUTES = {CUSTOMER: "city", CARD: "credit_limit", MERCHANT: "city"}
_SCORE_COMPONENTS = (
    *(f"{feature.party}_amount" for feature in _CATEGORICAL_FEATURES),
    *(feature.name for feature in _CATEGORICAL_FEATURES),
    "pace",
    "credit",
)
_CARD_HOUR_KEYS = ["card_id", "transaction_date", "clock_hour"]


def _build_observations(star: StarSchema) -> DataFrame:
    return star.facts_in_place(with_clock=True).select(
        *(
            "transaction_id",
            "customer_id",
            "card_id",
            "merchant_id",
            "transaction_date",
            "amount",
            "extract_date",
        ),
        F.round(F.log("amount") * _SIZE_UNITS).cast("bigint").alias("size"),
        F.array_position(F.lit(list(_CHANNELS)), F.col("channel"))
        .cast("int")
        .alias("channel"),
        (F.hour("authorized_at") / 4).cast("int").alias("hour"),
        F.hour("authorized_at").alias("clock_hour"),
    )


def _collect_attribute_history(
    star: StarSchema, dimension: Dimension, attribute: str
) -> DataFrame:
    """Collect an attribute's `history` for each dimension member. There is at most one version per day."""
    history = F.collect_list(
        F.struct("start_date", "end_date", F.col(attribute).alias("value"))
    )
    return materialize(
        star.versions(dimension)
        .groupBy(dimension.natural_id)
        .agg(history.alias("history"))
    )


def _value_as_of_load() -> Column:
    """Return the `history` value in effect on the fact's extract date, or null if there is none."""
    is_valid = "span.start_date <= extract_date AND (span.end_date IS NULL OR extract_date < span.end_date)"
    return F.expr(f"get(filter(history, span -> {is_valid}), 0).value")


def _away_from_home_flag() -> Column:
    """For in-person payments, return 1 if the merchant's `city` differs from the customer's in `history`, else 0."""
    in_person = F.col("channel").between(1, len(IN_PERSON_CHANNELS))
    return F.when(in_person, F.col("city") != _value_as_of_load()).cast("int")


def _count_by_location(
    observations: DataFrame, histories: dict[str, DataFrame]
) -> DataFrame:
    """Count each customer's payments inside and outside their home city. Only ids and counts are shuffled."""
    in_person = observations.filter(
        F.col("channel").between(1, len(IN_PERSON_CHANNELS))
    )
    skew = SkewStrategy(in_person, "transaction_id")
    with_merchant = lookup(
        in_person, histories["merchant"], ["merchant_id"], skew=skew
    ).withColumn("city", _value_as_of_load())
    with_customer = lookup(
        with_merchant.drop("history"), histories["customer"], ["customer_id"], skew=skew
    )
    level_counts = (
        count.alias(name) for name, count in _LOCATION_FEATURE.tallies().items()
    )
    return (
        with_customer.withColumn("place", _away_from_home_flag())
        .groupBy("customer_id")
        .agg(*level_counts)
    )


def _amount_aggregates() -> dict[str, Column]:
    log_amount = F.col("size")
    sum_of_squares = F.sum((log_amount * log_amount).cast("decimal(18,0)")).cast(
        "double"
    )
    return {
        "facts": F.count("*"),
        "sizes": F.sum(log_amount),
        "squares": sum_of_squares,
    }


def _amount_score(global_stats: dict) -> Column:
    """Score how far the log amount exceeds the entity's mean, on a heavy-tailed scale; 0 if it is below."""
    fact_count = max(global_stats["facts"], 1)
    prior_mean = (global_stats["sizes"] or 0) / fact_count
    prior_mean_square = (global_stats["squares"] or 0) / fact_count
    log_amount = F.col("size")
    effective_count = F.col("facts") - 1 + PRIOR_ROWS
    mean = (F.col("sizes") - log_amount + PRIOR_ROWS * prior_mean) / effective_count
    mean_square = (
        F.col("squares") - log_amount * log_amount + PRIOR_ROWS * prior_mean_square
    ) / effective_count
    variance = F.greatest(mean_square - mean * mean, F.lit(_MIN_SIZE_VARIANCE))
    # Decrease in the log density of Student's t-distribution with seven degrees of freedom.
    return 4 * F.log1p(
        F.pow(F.greatest(log_amount - mean, F.lit(0.0)), 2) / (7 * variance)
    )


def _categorical_score(feature: _CategoricalFeature, global_stats: dict) -> Column:
    """Return the log probability ratio of the entity's most frequent level to this row's level; 0 if unknown."""
    level = F.col(feature.name)
    count_columns = list(feature.tallies())
    smoothed_total = sum(global_stats[name] + 1 for name in count_columns)
    weights = F.array(
        *(
            F.col(name)
            - (level == index).cast("int")
            + PRIOR_ROWS * (global_stats[name] + 1) / smoothed_total
            for index, name in enumerate(count_columns)
        )
    )
    return F.coalesce(F.log(F.array_max(weights) / weights[level]), F.lit(0.0))


def _find_multi_use_hours(observations: DataFrame) -> DataFrame:
    """Return the hours in which a card was used more than once. `further_uses` counts uses after the first."""
    by_card_hour = observations.filter("clock_hour IS NOT NULL").groupBy(
        *_CARD_HOUR_KEYS
    )
    return by_card_hour.agg((F.count("*") - 1).alias("further_uses")).filter(
        "further_uses > 0"
    )


def _velocity_score(global_stats: dict) -> Column:
    """Score the card's additional uses in this hour against its baseline hourly rate, on a log scale."""
    hours = 24 * (global_stats["days"] or 1)
    baseline_rate = (F.col("facts") - F.col("further_uses")) / hours
    return F.coalesce(F.log1p(F.col("further_uses") / baseline_rate), F.lit(0.0))


def score_anomalies(star: StarSchema) -> DataFrame:
    """Return each fact with its component scores, their sum (`anomaly_score`), the largest (`main_reason`) and rank."""
    level_counts = {**_CHANNEL_FEATURE.tallies(), **_HOUR_FEATURE.tallies()}
    days = F.datediff(F.max("transaction_date"), F.min("transaction_date")) + 1
    observations, global_stats = materialize_with_metrics(
        _build_observations(star), days=days, **_amount_aggregates(), **level_counts
    )
    histories = {
        dimension.name: _collect_attribute_history(star, dimension, name)
        for dimension, name in _DIMENSION_ATTRIBUTES.items()
    }
    location_counts = materialize(_count_by_location(observations, histories))
    location_columns = list(_LOCATION_FEATURE.tallies())
    global_stats |= (
        location_counts.agg(*(F.sum(name).alias(name) for name in location_columns))
        .fillna(0)
        .first()
        .asDict()
    )
    skew = SkewStrategy(observations, "transaction_id")

    def add_entity_scores(
        facts: DataFrame, feature: _CategoricalFeature, **derived_columns: Column
    ) -> DataFrame:
        """Join an entity's profile and history as one row, so scoring shuffles the facts at most once per entity."""
        entity_keys = [f"{feature.party}_id"]
        aggregates = _amount_aggregates() | (
            {} if feature is _LOCATION_FEATURE else feature.tallies()
        )
        profiles = observations.groupBy(*entity_keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        if feature is _LOCATION_FEATURE:
            profiles = profiles.join(location_counts, entity_keys, "left").fillna(
                0, location_columns
            )
        profiles = profiles.join(histories[feature.party], entity_keys, "left")
        entity_scores = {
            f"{feature.party}_amount_surprise": _amount_score(global_stats),
            f"{feature.name}_surprise": _categorical_score(feature, global_stats),
        }
        joined = lookup(facts, profiles, entity_keys, skew=skew).withColumns(
            derived_columns
        )
        return joined.withColumns(entity_scores).drop(
            *profiles.drop(*entity_keys).columns
        )

    share_of_limit = F.coalesce(
        F.col("amount").cast("double") / _value_as_of_load(), F.lit(0.0)
    )
    card_scores = {
        "pace_surprise": _velocity_score(global_stats),
        "credit_surprise": F.log1p(share_of_limit),
    }
    scored = lookup_few(
        observations,
        materialize(_find_multi_use_hours(observations)),
        _CARD_HOUR_KEYS,
        skew=skew,
    )
    scored = add_entity_scores(scored, _HOUR_FEATURE, city=_value_as_of_load())
    scored = add_entity_scores(scored, _LOCATION_FEATURE, place=_away_from_home_flag())
    scored = add_entity_scores(scored, _CHANNEL_FEATURE, **card_scores)

    components = {reason: F.col(f"{reason}_surprise") for reason in _SCORE_COMPONENTS}
    top_component = F.greatest(
        *(
            F.struct(component.alias("nats"), F.lit(name).alias("reason"))
            for name, component in components.items()
        )
    )
    output_columns = (
        "transaction_id",
        "customer_id",
        "card_id",
        "merchant_id",
        "transaction_date",
        "amount",
        *components.values(),
    )
    score = sum(components.values())
    ranked = with_global_row_number(
        scored.select(*output_columns), [score.desc(), "transaction_id"], "anomaly_rank"
    )
    return ranked.select(
        *output_columns,
        top_component["reason"].alias("main_reason"),
        score.alias("anomaly_score"),
        "anomaly_rank",
    )


def transaction_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Rank all transactions by how anomalous they are for their customer, card and merchant."""
    return score_anomalies(open_star_schema(spark, location))
