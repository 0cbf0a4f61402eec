"""Toxicity severity grading using ordinal regression on word and stem features.

Terms can only increase a text's severity, so harmless words do not dilute toxic content, and length
alone does not make a text toxic. Scoring reads each full text once and needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import expand_ranges, from_lists, lengths_to_offsets, to_lists
from cardmart.llm.frames import column, columns_except, unique_column_name
from cardmart.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from cardmart.llm.texts import map_texts, split_words, text_slices
from cardmart.storage.scratch import materialize_with_metrics

MAX_EXAMPLES = 30_000
MAX_TERMS = 2048
PENALTY = 1.0
STEM_LENGTHS = (4, 5, 6, 7, 8)
# A candidate term must meet both a minimum lift (toxic vs. clean examples) and a significance threshold.
_LEAST_LIFT, _LEAST_LOG_LIKELIHOOD_RATIO = 4, 4
# Extracting all terms takes about 50 times as much memory as the input texts.
_COUNTING_SLICE_BYTES = 1 << 20
_RESULT_TYPES = {
    "expected_severity": "double",
    "grade": "int",
    "toxic_probability": "double",
    "toxic": "boolean",
}


class SeverityModel(NamedTuple):
    terms: pa.Array
    """The vocabulary. Whole words have a trailing space; stems do not."""
    regression: OrdinalModel

    def predict(self, texts: pa.Array, cutoff: float) -> pa.Array:
        grades = self.regression.grades
        tail_probs = self.regression.at_least(_term_weights(texts, self.terms)[0])
        probs = -np.diff(tail_probs, append=0, axis=1)
        median = grades[(tail_probs >= 0.5).sum(axis=1) - 1].astype(np.int32)
        toxic_prob = probs[:, grades > 0].sum(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [probs @ grades, median, toxic_prob, toxic_prob >= cutoff],
            list(_RESULT_TYPES),
        )


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the `text` and `grade` of up to `max_examples` labelled documents, sampled by a hash of `doc_id`.

    Labels with a null id or grade are ignored. Ids are deduplicated by taking the maximum grade and text.
    """
    sample = (
        labels.select("doc_id", column(grade_column).cast("int").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))


def train(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    split_into: int = 1,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    penalty: float = PENALTY,
) -> SeverityModel:
    """Fit a model to integer grades, where 0 is non-toxic and higher is more severe.

    Spark selects the `max_terms` most predictive terms from up to `max_examples` examples, and only their counts
    are collected for fitting. With empty input or no toxic examples, the model scores every text as non-toxic.

    Use `split_into` to derive several grades from binary labels: an initial fit ranks the toxic examples
    by their weighted term scores, and the quantile bins of those scores become grades 1, 2 and so on.
    """
    examples, metrics = materialize_with_metrics(
        sample_labelled_examples(documents, labels, grade_column, max_examples),
        toxic=F.count_if(F.col("grade") > 0),
    )
    if not metrics["toxic"]:
        return SeverityModel(
            pa.array([], pa.large_string()),
            OrdinalModel(np.zeros(1, int), np.empty(0), np.empty(0)),
        )
    terms = _select_top_terms(examples, metrics["toxic"] / metrics["rows"], max_terms)
    features, grades = _collect_features(examples, terms)
    regression = fit_ordinal(features, grades, penalty)
    if split_into > 1:
        scores = features.times(regression.weights)
        bin_edges = np.quantile(
            scores[grades > 0], np.arange(1, split_into) / split_into
        )
        regression = fit_ordinal(
            features,
            np.where(grades > 0, 1 + np.searchsorted(bin_edges, scores), 0),
            penalty,
        )
    nonzero_indices = np.flatnonzero(regression.weights)
    return SeverityModel(
        terms.take(nonzero_indices),
        regression._replace(weights=regression.weights[nonzero_indices]),
    )


def score(
    df: DataFrame, model: SeverityModel, text_column: str = "text", cutoff: float = 0.5
) -> DataFrame:
    """Add or replace `expected_severity`, the median `grade`, `toxic_probability` and `toxic`.

    A text is toxic if the probability of a grade above 0 is at least `cutoff`. A null or empty text gets
    the same score as any text with no vocabulary terms. Rows are neither added nor removed.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    result_column = unique_column_name(df, "severity")
    scored = df.withColumn(
        result_column,
        map_texts(
            lambda texts: model.predict(texts, cutoff), column(text_column), schema
        ),
    )
    return scored.select(*columns_except(df, *_RESULT_TYPES), f"{result_column}.*")


def drop_toxic(
    documents: DataFrame,
    model: SeverityModel,
    text_column: str = "text",
    cutoff: float = 0.5,
) -> DataFrame:
    """Filter out toxic documents, preserving all input columns."""
    wrapped = documents.select(
        F.struct("*").alias("document"), column(text_column).alias("text")
    )
    return score(wrapped, model, cutoff=cutoff).filter("NOT toxic").select("document.*")


def _term_weights(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return a document-term matrix of log(1 + count) and its vocabulary: `terms` if given, else all terms found."""
    words = split_words(texts)
    codes, dictionary = words.coded()
    decoded = pa.array(
        [word.decode(errors="replace") for word in dictionary.to_numpy(False)],
        pa.large_string(),
    )
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(pc.ascii_rtrim(decoded, " .,")), r"[^\pL\pM\pN]+"
    )
    tokens = pc.list_flatten(token_lists)
    parent_codes = pc.list_parent_indices(token_lists).to_numpy()
    whole_words = pc.binary_join_element_wise(
        tokens, *pa.array(["", " "], pa.large_string())
    )

    lengths = pc.utf8_length(tokens).to_numpy()
    forms = [
        (whole_words, lengths > 0),
        *((pc.utf8_slice_codeunits(tokens, 0, n), lengths >= n) for n in STEM_LENGTHS),
    ]
    candidates = pa.concat_arrays([form.filter(mask) for form, mask in forms])
    source_codes = np.concatenate([parent_codes[mask] for _, mask in forms])
    terms = pc.unique(candidates) if terms is None else terms
    term_ids = pc.fill_null(pc.index_in(candidates, terms), -1).to_numpy()
    source_codes = source_codes[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]

    terms_per_word = np.bincount(source_codes, minlength=len(dictionary))
    matches = np.flatnonzero(terms_per_word[codes])
    match_indices, entry_indices = expand_ranges(
        lengths_to_offsets(terms_per_word)[codes[matches]],
        terms_per_word[codes[matches]],
    )
    text_indices = np.searchsorted(words.text_offsets, matches, side="right") - 1
    packed_keys, counts = np.unique(
        text_indices[match_indices] << 32
        | term_ids[np.argsort(source_codes)][entry_indices],
        return_counts=True,
    )
    return (
        SparseRows(
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            np.log1p(counts),
            (len(texts), len(terms)),
        ),
        terms,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"], _COUNTING_SLICE_BYTES):
            features, terms = _term_weights(batch["text"][chunk])
            is_toxic = (batch["grade"][chunk].to_numpy() > 0)[features.rows]
            toxic, clean = (
                np.bincount(features.columns[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": terms.cast(pa.string()), "toxic": toxic, "clean": clean}
            )


def _select_top_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> pa.Array:
    """Select the terms most significantly associated with toxic examples, using a likelihood ratio test."""
    toxic, clean = F.col("toxic"), F.col("clean")
    log_likelihood_ratio = sum(
        F.when(
            observed > 0, observed * F.log(observed / (toxic + clean) / prior)
        ).otherwise(0)
        for observed, prior in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    top_terms = (
        examples.mapInArrow(_count_terms, "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(toxic * (1 - toxic_rate) >= _LEAST_LIFT * clean * toxic_rate)
        .filter(log_likelihood_ratio >= _LEAST_LOG_LIKELIHOOD_RATIO)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.large_string())


def _collect_features(
    examples: DataFrame, terms: pa.Array
) -> tuple[SparseRows, np.ndarray]:
    def extract_features(texts: pa.Array) -> pa.Array:
        features, _ = _term_weights(texts, terms)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        list_arrays = [
            to_lists(features.columns, offsets),
            to_lists(features.values, offsets),
        ]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "amounts"])

    sparse = map_texts(
        extract_features, "text", "terms array<bigint>, amounts array<double>"
    )
    table = (
        examples.withColumn("sparse", sparse)
        .select("doc_id", "grade", "sparse.*")
        .toArrow()
        .sort_by("doc_id")
    )
    (column_indices, offsets), (values, _) = from_lists(table["terms"]), from_lists(
        table["amounts"]
    )
    row_indices = np.repeat(np.arange(len(table)), np.diff(offsets))
    return (
        SparseRows(row_indices, column_indices, values, (len(table), len(terms))),
        table["grade"].to_numpy(),
    )
