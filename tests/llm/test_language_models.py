import base64
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardmart.llm import context_mixing, mixer
from cardmart.llm.arrays import encode_varints, decode_varints
from cardmart.llm.unigram import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    split_lowercase_words,
    get_executed_plan,
    generate_prose,
)

MODEL_SHAPE = mixer.ModelShape(table_bits=18)
# In bits per byte. Words have 1-3 of 20 syllables and 1 in 12 ends in a period, averaging 10.64 bits in 5.18 bytes.
PROSE_ENTROPY = 2.05
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(seed, 300) for seed in range(60)),
    generate_prose(0, 300),
]


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.train(
        make_documents_df(spark, enumerate(TRAINING_TEXTS)),
        shape=MODEL_SHAPE,
        stream_windows=5000,
    )


def extract_byte_windows(text):
    data = (
        b"\n" * 4
        + "".join(word + " " for word in split_lowercase_words(text)).encode()
        + b"\n"
    )
    return np.array(
        [int.from_bytes(data[start : start + 5]) for start in range(len(data) - 4)]
    )


def bits_per_byte(model, texts, learning_rate=context_mixing.LEARNING_RATE):
    return np.divide(*mixer.code_lengths(*model, pa.array(texts), learning_rate))


def reference_code_length(model, text):
    """Compute the code length of one text, using plain loops for prediction and weight updates."""
    weights = np.array([[1.0, 0, 0, 0, 0]] * 8)
    pending_update, bits = np.zeros_like(weights), 0.0
    for position, byte_inputs in enumerate(
        mixer._mixer_inputs(*model, extract_byte_windows(text))[:-1], start=1
    ):
        for bit_index, inputs in enumerate(byte_inputs):
            probability = 1 / (1 + math.exp(-weights[bit_index] @ inputs))
            bits -= math.log2(probability)
            pending_update[bit_index] += (
                context_mixing.LEARNING_RATE * (1 - probability) * inputs
            )
        if position % mixer.STEP_BYTES == 0:
            weights, pending_update = weights + pending_update, np.zeros_like(weights)
    return bits


def test_counters_match_corpus_bit_counts(model):
    windows = np.concatenate([extract_byte_windows(text) for text in TRAINING_TEXTS])
    assert model.counters.sum() == len(windows) * 8 * len(MODEL_SHAPE.orders)
    assert np.array_equal(
        model.counters, mixer.count_bits(MODEL_SHAPE, windows, np.ones(len(windows)))
    )


@pytest.mark.parametrize("context", [b" qui", b"\n\n\n\n", b"\xff\x00zz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    logits = mixer._mixer_inputs(
        *model, int.from_bytes(context) * 256 + np.arange(256)
    )[:-1, :, 0]
    assert (1 / (1 + np.exp(-logits))).prod(axis=1).sum() == pytest.approx(1, abs=1e-4)


def test_held_out_text_compresses_better_than_shuffled_text(model):
    held_out = generate_prose(1000, 600)
    held_out_bpb, shuffled_bpb = bits_per_byte(
        model, [held_out, "".join(random.Random(1).sample(held_out, len(held_out)))]
    )
    assert held_out_bpb < 2.2 and shuffled_bpb > 2.5 * held_out_bpb
    baseline = model._replace(
        mixer=mixer.build_mixer(
            MODEL_SHAPE, np.zeros(mixer.mixer_stats_size(MODEL_SHAPE))
        )
    )
    trained_excess, baseline_excess = (
        bits_per_byte(m, [held_out], 0) - PROSE_ENTROPY for m in (model, baseline)
    )
    assert 0 < trained_excess < baseline_excess / 2


def test_final_mixer_adapts_to_out_of_distribution_text(model):
    reversed_text = generate_prose(1001, 600)[::-1]
    assert bits_per_byte(model, [reversed_text]) < 0.9 * bits_per_byte(
        model, [reversed_text], 0
    )


def test_edge_case_scores_match_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(2000),
        generate_prose(2000),
        "x" * 126,
        "x" * 127,
    ]
    docs_df = make_documents_df(spark, [(None, text) for text in texts]).withColumns(
        {"BITS": F.lit(1), "code_length": F.lit(2)}
    )
    actual = context_mixing.score(docs_df, model).collect()
    assert [row.bits for row in actual] == pytest.approx(
        [reference_code_length(model, text) for text in texts], rel=1e-3
    )
    assert [(row.n_bytes, row.code_length) for row in actual] == [
        (len(extract_byte_windows(text)), 2) for text in texts
    ]


def test_long_text_is_scored_without_truncation(model):
    long_text = generate_prose(3000, 1000) * 600
    bits, _ = mixer.code_lengths(
        *model,
        pa.array([long_text, long_text + " zq" * 100]),
        context_mixing.LEARNING_RATE,
    )
    assert bits[1] - bits[0] > 500


def test_random_text_compresses_poorly_and_does_not_affect_other_scores(model):
    noise = base64.b64encode(random.Random(1).randbytes(400_000)).decode()
    single_bpb = bits_per_byte(model, [generate_prose(4000)])
    batch_bpb = bits_per_byte(model, [noise, generate_prose(4000)])
    assert batch_bpb[0] > 5 and batch_bpb[1] == pytest.approx(single_bpb[0])


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_model = context_mixing.train(make_documents_df(spark, []), shape=MODEL_SHAPE)
    assert bits_per_byte(empty_model, ["anything"]) == pytest.approx(8)
    assert unigram_scores(
        context_mixing.score(make_documents_df(spark, []), empty_model), F.lit(True)
    ).isEmpty()


def test_varints_round_trip_at_every_byte_width():
    values = np.array(
        [
            0,
            *(2**bits + delta for bits in (7, 8, 14, 21, 28) for delta in (-1, 0)),
            2**31 - 1,
        ],
        np.int32,
    )
    offsets = np.array([0, 0, 5, 12, 12])
    assert all(
        map(
            np.array_equal,
            decode_varints(encode_varints(values, offsets)),
            (values, offsets),
        )
    )


@pytest.mark.parametrize("trains_below", [0, 12])
def test_unigram_scores_match_brute_force(spark, trains_below):
    rows = [
        *enumerate(
            [
                generate_prose(1),
                *EDGE_CASE_TEXTS,
                generate_prose(2, 5000),
                generate_prose(3),
            ]
        ),
        (0, generate_prose(1)),
        (None, "no id"),
    ]
    tokens = {doc_id: [*split_lowercase_words(text), None] for doc_id, text in rows}
    counts = Counter(
        token
        for doc_id, _ in rows
        if doc_id in range(trains_below)
        for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    docs_df = make_documents_df(spark, rows).withColumns(
        {"block": F.lit("mine"), "n_known": F.lit("replaced")}
    )
    scores_df = unigram_scores(docs_df, F.col("doc_id") < trains_below, block_bytes=200)
    actual = scores_df.collect()
    assert "Broadcast" not in get_executed_plan(scores_df)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            "mine",
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            abs=1e-7,
        )
