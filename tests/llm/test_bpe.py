import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmart.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1f",
    "a",
    "th",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "<",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_for_whitespace_and_special_tokens(
    vocabulary, tokenizer, texts
):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_tied_ranks_merge_leftmost_first_for_single_and_batched_inputs(
    vocabulary, tokenizer
):
    rng = random.Random(1)
    texts = [letter * size for letter in "a=.0 " for size in range(1, 70)]
    texts += [
        "".join(rng.choices("abeth", k=size)) for size in [*range(1, 300), 20_000]
    ]
    expected = reference_token_ids(tokenizer, texts)
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected
    assert [
        vocabulary.encode(pa.array([text]))[0].as_py() for text in texts[::40]
    ] == expected[::40]


def test_encoding_matches_reference_for_unicode_characters(vocabulary, tokenizer):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x40000, 53)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{character}'s a{character}1 {character}." for character in characters]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_decoding_matches_reference_for_invalid_utf8_and_unknown_ids(
    vocabulary, tokenizer
):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 60000], k=12) for _ in range(300)
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert vocabulary.decode(
        pa.array([*id_sequences, None, [None, -1, 64]])
    ).to_pylist() == [*expected, "", "a"]


def test_round_trips_edge_case_rows(spark, vocabulary, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100_000),
        generate_prose(2),
        generate_prose(2),
    ]
    docs_df = make_documents_df(spark, [(None, text) for text in texts]).withColumn(
        "IDS", F.lit("replaced")
    )
    result_df = bpe.decode(
        bpe.encode(docs_df, vocabulary), vocabulary, output="decoded"
    )
    actual_rows = result_df.collect()
    assert [row.ids for row in actual_rows] == reference_token_ids(tokenizer, texts)
    assert [row.decoded for row in actual_rows] == [text or "" for text in texts]
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_handles_empty_and_null_input(spark, vocabulary, texts):
    result_df = bpe.decode(
        bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary), vocabulary
    )
    assert [(row.ids, row.text) for row in result_df.collect()] == [([], "")] * len(
        texts
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
