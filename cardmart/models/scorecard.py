"""Scorecards: additive models stored as an interpretable table of weights.

A feature maps each row to a level, such as a channel, and a value, which is 1 for categorical features.
A row's score is the sum over its features of the value times the level's weight. Every level seen in
training gets a weight regardless of cardinality, because fitting and scoring run as aggregations and joins.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.measures import ratio
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy
from cardmart.operators.small_tables import create_local_df
from cardmart.schemas import DOUBLE, STRING, build_schema
from cardmart.storage.scratch import RollingCheckpoint, materialize_with_metrics

WEIGHTS_SCHEMA = build_schema(feature=STRING, level=STRING, weight=DOUBLE)

# Distributed floating-point sums vary in their last bits between runs, so weights are rounded.
WEIGHT_DECIMAL_PLACES = 6
# A full Newton step overshoots for a level whose odds are far from the average.
_MAX_LOG_ODDS_STEP = 2.0

_INTERCEPT = "intercept"
_ANY_LEVEL = "(any)"
_MISSING_LEVEL = "(missing)"


@dataclass(frozen=True)
class Feature:
    """A scorecard input feature.

    Attributes:
        level: the row's category, with null treated as its own category; None for a numeric feature.
        value: the multiplier for the level's weight, with null treated as 0; None for a categorical feature.
        prior_rows: regularisation strength, as the row count at which a weight is shrunk halfway towards 0.
    """

    name: str
    level: Column | None = None
    value: Column | None = None
    prior_rows: float = 1.0

    def level_text(self) -> Column:
        return (
            F.lit(_ANY_LEVEL)
            if self.level is None
            else F.coalesce(self.level.cast("string"), F.lit(_MISSING_LEVEL))
        )

    def number(self) -> Column:
        return (
            F.lit(1.0)
            if self.value is None
            else F.coalesce(self.value.cast("double"), F.lit(0.0))
        )


def fit_least_squares(
    examples: DataFrame,
    features: Sequence[Feature],
    target: Column,
    iterations: int = 2,
) -> DataFrame:
    """Fit weights whose score predicts the numeric `target`. The result is empty if there are no examples."""
    cells, mean = _aggregate_examples(examples, features, target)
    if mean is None:
        return create_local_df(cells.sparkSession, [], WEIGHTS_SCHEMA)
    return _backfit(
        cells, features, mean, lambda score: (score, F.lit(1.0)), iterations, inf
    )


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Feature],
    target: Column,
    iterations: int = 3,
) -> DataFrame:
    """Fit weights whose score is the log-odds of `target`. The result is empty unless both classes are present."""

    def sigmoid_with_derivative(score: Column) -> tuple[Column, Column]:
        probability = 1 / (1 + F.exp(-score))
        return probability, probability * (1 - probability)

    cells, mean = _aggregate_examples(examples, features, target.cast("int"))
    if mean in (None, 0, 1):
        return create_local_df(cells.sparkSession, [], WEIGHTS_SCHEMA)
    return _backfit(
        cells,
        features,
        log(mean / (1 - mean)),
        sigmoid_with_derivative,
        iterations,
        _MAX_LOG_ODDS_STEP,
    )


def _aggregate_examples(
    examples: DataFrame, features: Sequence[Feature], target: Column
) -> tuple[DataFrame, float | None]:
    """Return one cell per distinct feature combination, with its count and mean `label`, and the overall mean.

    Training on these cells, weighted by count, is equivalent to training on the examples but uses far fewer rows.
    """
    levels = (
        feature.level_text().alias(f"{feature.name}_level") for feature in features
    )
    values = (feature.number().alias(f"{feature.name}_value") for feature in features)
    cells, metrics = materialize_with_metrics(
        examples.groupBy(*levels, *values)
        .agg(
            F.count("*").alias("examples"),
            ratio(F.sum(target), F.count("*")).alias("label"),
        )
        .withColumn("cell", F.monotonically_increasing_id()),
        mean=ratio(F.expr("sum(examples * label)"), F.sum("examples")),
    )
    return cells, metrics["mean"]


def _backfit(
    cells: DataFrame,
    features: Sequence[Feature],
    intercept: float,
    inverse_link: Callable[[Column], tuple[Column, Column]],
    iterations: int,
    max_step: float,
) -> DataFrame:
    """Fit one feature at a time, updating all of its weights with a Newton step on the residuals.

    `inverse_link` maps a score to the predicted label and its derivative. Each cell stores its levels' weights.
    """
    intercept = round(intercept, WEIGHT_DECIMAL_PLACES)
    prediction, derivative = inverse_link(
        intercept
        + sum(
            F.expr(f"{feature.name}_weight * {feature.name}_value")
            for feature in features
        )
    )
    cells = cells.withColumns(
        {f"{feature.name}_weight": F.lit(0.0) for feature in features}
    )
    checkpoint = RollingCheckpoint()
    for feature in [*features] * iterations:
        level = f"{feature.name}_level"
        weight = f"{feature.name}_weight"
        value = F.col(f"{feature.name}_value")
        gradient = F.sum(
            F.col("examples") * value * (F.col("label") - prediction)
        ) - feature.prior_rows * F.max(weight)
        hessian = (
            F.sum(F.col("examples") * value * value * derivative) + feature.prior_rows
        )
        step = F.greatest(
            F.least(gradient / hessian, F.lit(max_step)), F.lit(-max_step)
        )
        updated_weights = cells.groupBy(level).agg(
            F.round(F.max(weight) + step, WEIGHT_DECIMAL_PLACES).alias(weight)
        )
        cells = checkpoint.advance(
            lookup(
                cells.drop(weight),
                updated_weights,
                [level],
                skew=SkewStrategy(cells, "cell"),
            )
        )

    stack_args = (
        f"'{feature.name}', {feature.name}_level, {feature.name}_weight"
        for feature in features
    )
    stack_expr = f"stack({len(features) + 1}, '{_INTERCEPT}', '{_ANY_LEVEL}', double({intercept}), {', '.join(stack_args)})"
    return cells.selectExpr(f"{stack_expr} AS (feature, level, weight)").distinct()


def with_score(
    df: DataFrame, weights: DataFrame, features: Sequence[Feature], row_id: str
) -> DataFrame:
    """Add a `score` column from the stored `weights`, or null if they are empty. Unseen levels contribute 0."""
    with_levels = df.withColumns(
        {f"_{feature.name}_level": feature.level_text() for feature in features}
    )
    scored = with_levels
    skew = SkewStrategy(with_levels, row_id)
    score = weights.filter(F.col("feature") == _INTERCEPT).select("weight").scalar()
    for feature in features:
        level = f"_{feature.name}_level"
        weight = f"_{feature.name}_weight"
        feature_weights = weights.filter(F.col("feature") == feature.name).selectExpr(
            f"level AS {level}", f"weight AS {weight}"
        )
        scored = lookup(scored, feature_weights, [level], skew=skew)
        score += F.coalesce(weight, F.lit(0.0)) * feature.number()
    return scored.select(*df.columns, score.alias("score"))
