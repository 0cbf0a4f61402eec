"""Check the queries and the pipeline against plain Python reference results on the sample tables."""

import zlib
from collections import Counter
from functools import partial
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardmart.llm import cli, queries
from cardmart.storage.scratch import materialize
from tests.comparison import running
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    plain_simhash,
    generate_prose,
)
from tests.samples import read_rows

QUERIES = (
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.toxicity_grades,
    queries.quality_verdicts,
    queries.quality_rule_ablations,
    queries.chat_perspectives,
    queries.token_round_trip,
    queries.balanced_shards,
    queries.packed_pieces,
)


@pytest.fixture(scope="module")
def result_of(spark, usual_source):
    with running(
        {query: partial(query, spark, usual_source) for query in QUERIES}
    ) as futures:
        yield lambda query: futures[query].result().to_pandas()


@pytest.fixture(scope="module")
def texts(usual_source):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(usual_source, "documents")
    }


@pytest.fixture(scope="module")
def by_document(result_of, texts):
    def index_by_doc_id(query):
        rows_by_id = {row.doc_id: row for row in result_of(query).itertuples()}
        assert rows_by_id.keys() == texts.keys() and len(result_of(query)) == len(texts)
        return rows_by_id

    return index_by_doc_id


@pytest.fixture(scope="module")
def labels(usual_source):
    return {row["doc_id"]: row for row in read_rows(usual_source, "labels")}


def test_quality_rules_keep_clean_and_reject_low_quality_documents(
    by_document, result_of, labels
):
    verdicts = by_document(queries.quality_verdicts)
    confusion_matrix = Counter(
        (labels[n]["quality"], verdicts[n].kept)
        for n in labels
        if not verdicts[n].base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    current_ablations = result_of(queries.quality_rule_ablations).query(
        "policy_version == 3"
    )
    assert set(current_ablations.kept_documents) == {
        sum(row.kept for row in verdicts.values())
    }


def test_toxicity_predictions_match_labels(by_document, labels):
    grades = by_document(queries.toxicity_grades)
    assert (
        np.mean(
            [grades[n].toxic == bool(label["toxic"]) for n, label in labels.items()]
        )
        > 0.97
    )


def test_language_models_hold_out_one_fold_and_penalize_symbol_heavy_text(
    by_document, texts
):
    scores = by_document(queries.language_model_scores)
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 5 == 1)
        for n, row in scores.items()
    )
    training_tokens = sum(
        len(split_lowercase_words(texts[n])) + 1
        for n, row in scores.items()
        if not row.held_out
    )
    assert all(
        row.train_tokens == training_tokens and row.score < 0 for row in scores.values()
    )
    assert (
        np.median([row.bits_per_byte for row in scores.values() if row.held_out]) < 2.5
    )
    # Runs of one symbol have low per-byte loss, so symbol-heavy text only stands out in the per-word loss.
    loss_per_word = {n: -row.score / row.n_tokens for n, row in scores.items()}
    symbol_losses, other_losses = (
        [
            loss
            for n, loss in loss_per_word.items()
            if ("###" in texts[n]) == has_symbols
        ]
        for has_symbols in (True, False)
    )
    assert np.median(symbol_losses) > 1.2 * np.median(other_losses)


def test_fingerprints_are_sixteen_hex_digits(by_document, texts):
    actual = by_document(queries.simhash_duplicates)
    assert all(
        actual[n].fingerprint == f"{plain_simhash(texts[n]):016x}"
        for n in list(texts)[::10]
    )


def test_token_and_chunk_checksums_match_reference_tokenizer(
    by_document, result_of, texts, tokenizer
):
    token_ids = {
        n: tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in texts.items()
    }
    for n, row in by_document(queries.token_round_trip).items():
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids[n])), texts[n])
        )
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(token_ids[n]),
            *digests,
        )

    chunks = result_of(queries.packed_pieces)
    for row in chunks.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            np.array([*token_ids[row.doc_id], 2], "<u4")[
                row.start : row.start + row.length
            ]
        )
    assert (
        chunks.length.sum()
        == sum(map(len, token_ids.values())) + len(token_ids)
        > 0.99 * 1024 * chunks.sequence_id.nunique()
    )


def test_shards_are_balanced(by_document, texts):
    actual = by_document(queries.balanced_shards)
    encoded = {n: text.encode() for n, text in texts.items()}
    assert all(
        (row.size, row.text_crc32) == (len(encoded[n]) + 1, zlib.crc32(encoded[n]))
        for n, row in actual.items()
    )
    assert np.ptp(np.bincount([row.shard for row in actual.values()], minlength=8)) <= 1


def test_output_counts_match_input_vectors_and_speaker_turns(result_of, usual_source):
    assert len(result_of(queries.embedding_duplicates)) == len(
        read_rows(usual_source, "embeddings")
    )
    speaker_turn_count = sum(
        turn["role"] not in (None, "system")
        for turn in read_rows(usual_source, "conversations")
    )
    assert (
        result_of(queries.chat_perspectives).loss_spans.map(len).sum()
        == speaker_turn_count
    )


def test_pipeline_packs_deduplicated_documents_that_pass_both_filters(
    by_document, result_of
):
    toxicity = by_document(queries.toxicity_grades)
    quality = by_document(queries.quality_verdicts)
    components = {
        n: row.component_id
        for n, row in by_document(queries.simhash_duplicates).items()
    }
    passing_ids = {n for n in components if quality[n].kept and not toxicity[n].toxic}
    min_id_by_component = {components[n]: n for n in sorted(passing_ids, reverse=True)}
    assert (
        set(result_of(corpus_pipeline.run).doc_id)
        == set(min_id_by_component.values())
        < passing_ids
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_handle_edge_case_rows_and_preserve_columns(
    spark, small_source, is_empty
):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS[:5]),
        (7, generate_prose(1)),
        (7, generate_prose(1)),
        (None, generate_prose(2)),
    ]
    docs_df = make_documents_df(spark, [] if is_empty else edge_case_rows).withColumns(
        {"toxic": F.lit("mine"), "kept": F.lit(False)}
    )
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, small_source))
    assert Counter(row.doc_id for row in docs_df.collect()) == Counter(
        [] if is_empty else [7, None]
    )


def test_cli_writes_full_job_output(spark, small_source, tmp_path):
    assert (
        cli.main(["balanced_shards", small_source, str(tmp_path / "shards.parquet")])
        == 0
    )
    assert len(read_rows(str(tmp_path), "shards")) == len(
        read_rows(small_source, "documents")
    )
