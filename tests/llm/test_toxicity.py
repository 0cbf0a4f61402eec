import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardmart.llm import toxicity
from cardmart.llm.ordinal import SparseRows, fit_ordinal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
)

# Synthetic insults and the number inserted into a text at each severity grade.
INSULTS = ["Grumwald!", "grumwit", "(snivvet)", "blarg,"]
INSULTS_PER_GRADE = [0, 3, 10, 40]
LABELS_SCHEMA = "doc_id bigint, severity int"


def graded_text(seed):
    rng = random.Random(seed)
    words = generate_prose(seed).split()
    words += rng.choices(INSULTS, k=INSULTS_PER_GRADE[seed % 4])
    return " ".join(rng.sample(words, len(words)))


def train(spark, label_fn, **options):
    docs_df = make_documents_df(
        spark,
        [*((n, graded_text(n)) for n in range(400)), (400, None), (1, graded_text(1))],
    )
    labels = [*((n, label_fn(n % 4)) for n in range(420)), (None, 3), (4, None), (1, 0)]
    return toxicity.train(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1),
        "severity",
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, int)


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    features = rng.poisson(0.7, (20_000, 3)).astype(float)
    grades = np.searchsorted(
        [0.5, 2, 4], features @ [2, 0.5, 0] + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        SparseRows(*np.nonzero(features), features[features > 0], features.shape),
        grades,
        penalty=0.1,
    )
    assert [*fitted.weights, *fitted.thresholds] == pytest.approx(
        [2, 0.5, 0, 0.5, 2, 4], abs=0.1
    )


def test_predicts_grades_for_held_out_texts(model):
    seeds = np.arange(1000, 1200)
    predictions = model.predict(pa.array(map(graded_text, seeds.tolist())), 0.5)
    assert predictions.field("toxic").to_pylist() == (seeds % 4 > 0).tolist()
    assert np.mean(predictions.field("grade").to_numpy() == seeds % 4) > 0.97
    assert (
        np.abs(predictions.field("expected_severity").to_numpy() - seeds % 4).mean()
        < 0.1
    )


def test_binary_labels_are_split_into_grades_by_weight(spark):
    model = train(spark, lambda grade: min(grade, 1), split_into=3)
    severity = model.predict(pa.array(map(graded_text, range(1000, 1200))), 0.5).field(
        "expected_severity"
    )
    assert severity.to_numpy().reshape(-1, 4).mean(axis=0) == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )


def test_keeps_edge_case_rows_and_detects_insults_at_end_of_long_text(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(1)),
        (None, generate_prose(1)),
        (20, generate_prose(2, 100_000)),
    ]
    toxic_rows = [(21, generate_prose(2, 100_000) + " GRUMWOLD/grumwart blarg")]
    docs_df = make_documents_df(spark, clean_rows + toxic_rows).withColumns(
        {name: F.lit("mine") for name in ("toxic", "severity")}
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        row + ("mine", "mine") for row in clean_rows
    )
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert (
        toxicity.score(docs_df, model).filter("toxic AND severity = 'mine'").count()
        == 1
    )


def test_sample_size_is_capped_at_max_examples(spark):
    labels_df = spark.range(100).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("toxic"), F.lit("a").alias("text")
    )
    assert (
        toxicity.sample_labelled_examples(
            labels_df.union(labels_df), labels_df, "toxic", max_examples=7
        ).count()
        == 7
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = toxicity.train(
        make_documents_df(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        "severity",
    )
    assert toxicity.score(make_documents_df(spark, [(1, "blarg")]), model).first()[
        2:
    ] == (0, 0, 0, False)
    assert toxicity.drop_toxic(make_documents_df(spark, []), model).isEmpty()
