import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmart.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from cardmart.llm.packing_plan import linear_groups, plan_packing
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def count_sequences(quotas):
    return max(
        quota.first_sequence + quota.size // quota.per_sequence for quota in quotas
    )


def assert_contiguous(placements, capacity):
    """Assert that the (sequence, offset, length) placements are contiguous and fit within `capacity`."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )


def test_linear_groups_are_equal_sized_and_round_lengths_up():
    assert linear_groups({9: 1, 8: 3, 6: 1, 5: 4}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 1, 6: 1, 5: 1},
        5: {5: 3},
    }


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30)),
    st.integers(1, 12),
    st.integers(0, 20),
)
def test_every_chunk_is_assigned_exactly_once(counts, groups, small_length):
    quotas = plan_packing(counts, 40, groups, small_length)
    chunks = [(quota, index) for quota in quotas for index in range(quota.size)]
    assert sorted((quota.group, quota.first + index) for quota, index in chunks) == [
        (length, i) for length in sorted(counts) for i in range(counts[length])
    ]
    assert_contiguous(
        [
            (
                q.first_sequence + n // q.per_sequence,
                q.offset + n % q.per_sequence * q.group,
                q.group,
            )
            for q, n in chunks
        ],
        40,
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_finds_the_optimum_that_best_fit_alone_misses(scale):
    counts = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert (
        count_sequences(plan_packing(counts, 100, groups=5, small_length=100))
        == 11 * scale
    )
    assert (
        count_sequences(plan_packing(counts, 100, groups=5, small_length=10))
        == 9 * scale
    )


def test_padding_is_under_one_percent_for_typical_lengths():
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 1024 + 1 for _ in range(30_000)]
    assert (
        count_sequences(plan_packing(Counter(lengths), 1024, 256, 256))
        < 1.01 * sum(lengths) / 1024
    )


def test_packed_sequences_preserve_document_tokens(spark, vocabulary, tokenizer):
    boundary_texts = [" a" * size for size in (30, 31, 32, 63)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_prose(0, 5000),
        *(generate_prose(seed, seed) for seed in range(40)),
    ]
    packed_df = pack_chunks(
        chunk_documents(make_documents_df(spark, enumerate(texts)), vocabulary, 32, 2),
        32,
    )
    chunks = sorted(packed_df.collect())
    assert_contiguous([(row.sequence_id, row.offset, row.length) for row in chunks], 32)
    assert all(row.length == 32 for row in chunks if row.piece)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored_tokens = defaultdict(list)
    for row in chunks:
        assert row.start == len(restored_tokens[row.doc_id])
        restored_tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert list(restored_tokens.values()) == [
        [*tokenizer.encode(text or "").ids, 2] for text in texts
    ]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark, vocabulary):
    docs_df = make_documents_df(spark, [(None, "a b"), (1, "c"), (1, "c")]).withColumn(
        "length", F.lit("ignored")
    )
    chunks_df = chunk_documents(docs_df, vocabulary, 4, 2)
    actual = pack_chunks(
        chunks_df.withColumns(
            {name: F.lit("mine") for name in ("OFFSET", "group", "row")}
        ),
        4,
    ).collect()
    assert Counter((row.doc_id, row.length, row.group) for row in actual) == {
        (None, 3, "mine"): 1,
        (1, 2, "mine"): 2,
    }
    assert_contiguous([(row.sequence_id, row.offset, row.length) for row in actual], 4)


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert pack_chunks(
        chunk_documents(make_documents_df(spark, []), vocabulary, 8, 2), 8
    ).isEmpty()


def test_oversized_or_null_length_chunks_raise(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, 8)
