"""Evaluate models on held-out facts against simple baselines and check for temporal data leakage."""

from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pytest

from cardmart.models.anomalies import transaction_anomaly_scores
from cardmart.models.fraud import (
    CLASSIFIER,
    DEFAULT_CUTOFF,
    EVALUATIONS,
    fraud_classifier,
    fraud_score_estimate,
)
from cardmart.models.segments import CLUSTER_FEATURES, customer_clusters
from tests import samples
from tests.comparison import (
    assert_same_table,
    expected_table,
    collect_sorted_rows,
    running,
)
from tests.samples import card, customer, merchant, transaction

MODELS = (
    fraud_classifier,
    fraud_score_estimate,
    customer_clusters,
    transaction_anomaly_scores,
)


@pytest.fixture(scope="module")
def reshuffled_source(usual_source, tmp_path_factory):
    """Copy the extracts in reverse row order, flipping the labels of reviews on or after the cutoff date."""
    table_names = (
        "raw_customers",
        "raw_cards",
        "raw_merchants",
        "raw_transactions",
        "fraud_reviews",
    )
    tables = {name: samples.read_rows(usual_source, name)[::-1] for name in table_names}
    for review in tables["fraud_reviews"]:
        if review["reviewed_on"] >= DEFAULT_CUTOFF:
            review["is_confirmed"] = not review["is_confirmed"]
    return samples.write_source(tmp_path_factory.mktemp("reshuffled"), **tables)


@pytest.fixture(scope="module")
def results(spark, usual_source, reshuffled_source):
    steps = {job.__name__: partial(job, spark, usual_source) for job in MODELS}
    steps.update(
        {
            f"{job.__name__} again": partial(job, spark, reshuffled_source)
            for job in MODELS
        }
    )
    with running(steps) as futures:
        yield futures


@pytest.fixture(scope="module")
def facts(usual_source):
    pdf = (
        expected_table(usual_source, "linked_facts")
        .to_pandas()
        .set_index("transaction_id")
    )
    return pdf.assign(
        score=pdf.fraud_score.astype(float),
        is_earlier=pdf.transaction_date < DEFAULT_CUTOFF,
    )


def read_review_labels(source_dir, cutoff=None):
    labels = {}
    for review in samples.read_rows(source_dir, "fraud_reviews"):
        if review["is_confirmed"] is not None and (
            cutoff is None or review["reviewed_on"] < cutoff
        ):
            labels[review["transaction_id"]] = (
                labels.get(review["transaction_id"]) or review["is_confirmed"]
            )
    return labels


def mean_squared_error(predicted, actual):
    return ((predicted - actual) ** 2).mean()


def predict_group_means(train_pdf, test_pdf, group_col, target_col):
    return (
        test_pdf[group_col]
        .map(train_pdf.groupby(group_col)[target_col].mean())
        .fillna(train_pdf[target_col].mean())
    )


@pytest.mark.parametrize("job", [job.__name__ for job in MODELS])
def test_model_is_independent_of_row_order_and_post_cutoff_reviews(results, job):
    original = results[job].result()
    reshuffled = results[f"{job} again"].result()
    output_columns = [name for name in original.column_names if name != "label"]
    assert_same_table(
        reshuffled.select(output_columns), original.select(output_columns)
    )


def test_score_estimate_handles_high_cardinality_risk_levels(spark, source_of):
    levels = np.arange(6000) % 60
    scores = np.round(
        0.1 + levels / 75 + np.random.default_rng(1).normal(0, 0.02, 6000), 2
    )
    days = ["2024-06-01"] * 3000 + ["2025-06-01"] * 3000
    extract_date = date(2025, 12, 31)
    transactions = (
        transaction(
            f"T{index:04}",
            extract_date,
            merchant_id=f"M{level}",
            fraud_score=f"{score}",
            transaction_date=day,
        )
        for index, (level, score, day) in enumerate(zip(levels, scores, days))
    )
    merchants = [merchant(f"M{level}", risk_level=f"L{level}") for level in range(60)]
    scored_df = fraud_score_estimate(
        spark, source_of(raw_transactions=transactions, raw_merchants=merchants)
    )
    estimates = np.array(
        [
            estimate
            for _, estimate in collect_sorted_rows(
                scored_df, "transaction_id", "estimated_score"
            )
        ]
    )
    baseline = scores[:3000].reshape(-1, 60).mean(axis=0)[levels[3000:]]
    assert mean_squared_error(
        estimates[3000:], scores[3000:]
    ) <= 1.02 * mean_squared_error(baseline, scores[3000:])


def test_cluster_inertia_does_not_exceed_activity_quintile_baseline(results):
    customers = (
        results["customer_clusters"]
        .result()
        .to_pandas()
        .sort_values(["log_count", "customer_id"])
    )
    features = customers[list(CLUSTER_FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(customers.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]

    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.cluster).mean() >= 0.95

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(customers.cluster) <= compute_inertia(
        np.arange(len(points)) * 5 // len(points)
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, source_of):
    def make_purchase(transaction_id, day, hour=12, amount=25):
        ts = datetime(2023, 1, 1, hour) + timedelta(days=day)
        return transaction(
            transaction_id,
            amount=str(amount),
            transaction_date=str(ts.date()),
            authorized_at=ts,
        )

    rows = [make_purchase(f"T{day}", day, amount=20 + day % 10) for day in range(200)]
    rows += [
        make_purchase("huge", 201, amount=9000),
        make_purchase("night", 202, hour=3),
    ]
    rows += [make_purchase(f"burst {index}", 203) for index in range(3)]
    dim_rows = {
        "raw_customers": [customer()],
        "raw_cards": [card()],
        "raw_merchants": [merchant()],
    }
    top_df = transaction_anomaly_scores(
        spark, source_of(raw_transactions=rows, **dim_rows)
    ).where("anomaly_rank <= 5")
    reasons = dict(collect_sorted_rows(top_df, "transaction_id", "main_reason"))
    assert reasons.pop("huge").endswith("_amount")
    assert reasons == {
        "night": "hour",
        "burst 0": "pace",
        "burst 1": "pace",
        "burst 2": "pace",
    }


@pytest.mark.parametrize("outcomes", [(True, False), (True, True)])
def test_classifier_is_trained_and_persisted_only_with_both_classes(
    spark, warehouse, source_of, outcomes
):
    rows = [
        transaction("T0", fraud_score="0.9"),
        transaction("T1"),
        transaction(
            "new",
            DEFAULT_CUTOFF,
            transaction_date=str(DEFAULT_CUTOFF),
            fraud_score=None,
            channel="Pigeon",
        ),
    ]
    reviews = [
        {
            "review_id": index,
            "transaction_id": f"T{index}",
            "reviewed_on": samples.MARCH,
            "is_confirmed": outcome,
        }
        for index, outcome in enumerate(outcomes)
    ]
    (prediction,) = fraud_classifier(
        spark, source_of(raw_transactions=rows, fraud_reviews=reviews), warehouse
    ).collect()
    has_both_classes = len(set(outcomes)) == 2
    assert (
        (prediction.probability is not None)
        == has_both_classes
        != warehouse.table(CLASSIFIER).read().isEmpty()
    )
    assert collect_sorted_rows(warehouse.table(EVALUATIONS).read()) == [
        ("fraud_classifier", DEFAULT_CUTOFF, 0, None)
    ]


def test_identical_inputs_yield_single_cluster_and_constant_estimate(spark, source_of):
    source_dir = source_of(
        raw_transactions=[
            transaction(record_id, customer_id=record_id) for record_id in "abc"
        ]
    )
    assert set(
        collect_sorted_rows(customer_clusters(spark, source_dir), "cluster")
    ) == {(0,)}
    assert set(
        collect_sorted_rows(fraud_score_estimate(spark, source_dir), "estimated_score")
    ) == {(0.1,)}
