"""Fraud models that score a transaction from its own attributes and those of its merchant.

Both models train only on data available before a cutoff date. This avoids leakage, so their error
on later facts is a realistic estimate of their error in production.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions import rules, text
from cardmart.models.scorecard import (
    WEIGHTS_SCHEMA,
    Feature,
    fit_least_squares,
    fit_logistic_regression,
    with_score,
)
from cardmart.operators.joins import lookup
from cardmart.operators.small_tables import create_local_df
from cardmart.plans.dimensions import MERCHANT
from cardmart.plans.star import StarSchema, open_star_schema
from cardmart.schemas import BIGINT, DATE, DOUBLE, STRING, TableSpec, build_schema
from cardmart.sources.reviews import read_reviews, derive_fraud_labels
from cardmart.storage.scratch import materialize
from cardmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = date(2025, 1, 1)

CLASSIFIER = TableSpec("models", "fraud_classifier", WEIGHTS_SCHEMA)
SCORE_ESTIMATOR = TableSpec("models", "fraud_score_estimator", WEIGHTS_SCHEMA)
EVALUATIONS = TableSpec(
    "models",
    "evaluations",
    build_schema(
        model=STRING, cutoff=DATE, held_out_rows=BIGINT, mean_squared_error=DOUBLE
    ),
)


def _prepare_model_inputs(star: StarSchema) -> DataFrame:
    return materialize(
        star.link(
            star.facts(with_clock=True), MERCHANT, "risk_level", "merchant_category"
        ).select(
            *(
                "transaction_id",
                "transaction_date",
                "fraud_score",
                "amount",
                "currency",
                "channel",
            ),
            text.normalize_code("transaction_type").alias("transaction_type"),
            F.hour("authorized_at").alias("hour"),
            *("risk_level", "merchant_category"),
        )
    )


def _context_features(prior_rows: float) -> list[Feature]:
    """Return the transaction features other than the gateway score and the merchant's risk level."""
    categorical_columns = (
        "channel",
        "currency",
        "transaction_type",
        "merchant_category",
    )
    log_amount_bucket = F.least(F.floor(F.log10(F.col("amount") + 1) * 2), F.lit(10))
    return [
        *(
            Feature(name, F.col(name), prior_rows=prior_rows)
            for name in categorical_columns
        ),
        Feature("hours_from", F.col("hour") - F.col("hour") % 2, prior_rows=prior_rows),
        Feature("amount_magnitude", log_amount_bucket, prior_rows=prior_rows),
    ]


def _classifier_features() -> list[Feature]:
    score = F.when(rules.is_score_in_range(F.col("fraud_score")), F.col("fraud_score"))
    return [
        Feature("score_above_half", value=score - 0.5, prior_rows=0.1),
        Feature("score_tenth", F.round(score, 1), prior_rows=2),
        Feature("risk_level", F.col("risk_level"), prior_rows=50),
        *_context_features(prior_rows=50),
    ]


def _estimator_features() -> list[Feature]:
    """Use each risk level's mean score as the baseline, adjusted by strongly regularised context features."""
    return [
        Feature("risk_level", F.col("risk_level"), prior_rows=0),
        *_context_features(prior_rows=200),
    ]


def _save_weights(
    warehouse: Warehouse, spec: TableSpec, weights: DataFrame
) -> DataFrame:
    table = warehouse.table(spec)
    table.replace(weights)
    return table.read()


def _record_evaluation(
    warehouse: Warehouse,
    model: TableSpec,
    cutoff: date,
    held_out: DataFrame,
    error: Column,
) -> None:
    metrics = held_out.agg(
        F.count(error).alias("held_out_rows"),
        F.avg(error * error).alias("mean_squared_error"),
    )
    evaluation = {"model": model.name, "cutoff": cutoff, **metrics.first().asDict()}
    warehouse.table(EVALUATIONS).append(
        create_local_df(warehouse.spark, [evaluation], EVALUATIONS.schema)
    )
    log.info("%s", evaluation)


def classify(
    star: StarSchema, reviews: DataFrame, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Predict the `probability` of confirmed fraud for each fact on or after `cutoff`, with its `label` if known.

    A logistic scorecard is trained on earlier facts, labelled only by reviews made before `cutoff`.
    """
    facts = _prepare_model_inputs(star)
    features = _classifier_features()
    is_before_cutoff = F.col("transaction_date") < cutoff
    training_labels = derive_fraud_labels(reviews.filter(F.col("reviewed_on") < cutoff))
    examples = lookup(
        facts.filter(is_before_cutoff), training_labels, ["transaction_id"], "inner"
    )
    weights = _save_weights(
        warehouse,
        CLASSIFIER,
        fit_logistic_regression(examples, features, F.col("label")),
    )

    held_out = with_score(
        facts.filter(~is_before_cutoff), weights, features, "transaction_id"
    )
    scored = lookup(held_out, derive_fraud_labels(reviews), ["transaction_id"]).select(
        "transaction_id",
        "label",
        (1 / (1 + F.exp(-F.col("score")))).alias("probability"),
    )
    _record_evaluation(
        warehouse,
        CLASSIFIER,
        cutoff,
        scored,
        F.col("probability") - F.col("label").cast("double"),
    )
    return scored


def fraud_classifier(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    reviews_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a fraud classifier on resolved cases, save the model, and score the facts on or after `cutoff`."""
    reviews = read_reviews(spark, reviews_dir or location)
    return classify(
        open_star_schema(spark, location),
        reviews,
        warehouse or Warehouse.temporary(spark),
        cutoff,
    )


def estimate_scores(star: StarSchema, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Predict an `estimated_score` from 0 to 1 for every fact, without its own score or fraud flag as features.

    A least-squares scorecard is trained on the facts before `cutoff` that have a valid `given_score`.
    """
    valid_score = F.when(
        rules.is_score_in_range(F.col("fraud_score")), F.col("fraud_score")
    )
    facts = _prepare_model_inputs(star).withColumns(
        {
            "given_score": valid_score,
            "is_training": valid_score.isNotNull()
            & (F.col("transaction_date") < cutoff),
        }
    )
    features = _estimator_features()
    weights = fit_least_squares(
        facts.filter("is_training"), features, F.col("given_score")
    )
    raw_score = F.col("score")
    predictions = with_score(
        facts,
        _save_weights(warehouse, SCORE_ESTIMATOR, weights),
        features,
        "transaction_id",
    ).select(
        "transaction_id",
        "given_score",
        "is_training",
        F.when(raw_score < 0, 0.0)
        .when(raw_score > 1, 1.0)
        .otherwise(raw_score)
        .alias("estimated_score"),
    )
    error = F.col("estimated_score") - F.col("given_score")
    _record_evaluation(
        warehouse, SCORE_ESTIMATOR, cutoff, predictions.filter("NOT is_training"), error
    )
    return predictions


def fraud_score_estimate(
    spark: SparkSession,
    location: str,
    warehouse: Warehouse | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate a fraud score for every transaction, so that missing or out-of-range scores can be imputed."""
    return estimate_scores(
        open_star_schema(spark, location),
        warehouse or Warehouse.temporary(spark),
        cutoff,
    )
