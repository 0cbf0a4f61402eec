import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmart.llm import embedding_dedup, simhash
from cardmart.llm.binary_codes import Codes, random_rotation
from cardmart.llm.bk_tree import BkTree, hamming_distance
from cardmart.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    plain_simhash,
    generate_prose,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if components[left] != components[right]
    ]:
        for left, right in unmerged_edges:
            components[left] = components[right] = min(
                components[left], components[right]
            )
    return components


def assert_links_equal_brute_force(spark, vectors, labels, config):
    ids = range(len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= config.threshold) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(ids, np.argwhere(adjacency).tolist())
    vectors_df = spark.createDataFrame(
        list(zip(ids, vectors.tolist(), labels.tolist())), VECTORS_SCHEMA
    ).coalesce(2)
    actual = sorted(
        map(tuple, find_near_duplicate_vectors(vectors_df, config).collect())
    )
    assert actual == [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n) for n in ids
    ]


def clustered_fingerprints():
    """Generate random fingerprints, a long near-duplicate chain, and a cluster that varies in only 12 bits."""
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(150):
        values.append(values[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    values += [values[0] ^ rng.getrandbits(12) << 52 for _ in range(150)]
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_search_matches_brute_force(radius):
    values = clustered_fingerprints()
    tree = BkTree.build(np.append(values, values[:9]))
    probes = np.append(values[::3] ^ 1, ~values[:5])
    assert sorted(tree.values) == list(values)
    expected = np.nonzero(hamming_distance(probes[:, None], tree.values) <= radius)
    assert sorted(zip(*tree.search(probes, radius))) == list(zip(*expected))


def test_splitting_oversized_buckets_preserves_components(spark):
    values = clustered_fingerprints()
    expected_edges = values[
        np.argwhere(hamming_distance(values[:, None], values) <= 2)
    ].tolist()
    nodes_df = spark.createDataFrame(
        [(value,) for value in values.tolist()], "node bigint"
    ).coalesce(1)
    edges = simhash.find_near_duplicate_edges(nodes_df, 2, shard_size=10).collect()
    assert reference_connected_components(
        values.tolist(), edges
    ) == reference_connected_components(values.tolist(), expected_edges)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("10m", True), ("1k", False)])
def test_tree_broadcast_respects_threshold_and_preserves_components(
    spark, configure, capsys, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    values = clustered_fingerprints()
    expected_edges = values[
        np.argwhere(hamming_distance(values[:, None], values) <= 2)
    ].tolist()
    edges_df = simhash.find_near_duplicate_edges(
        spark.createDataFrame(zip(values.tolist()), "node bigint"), 2
    )
    edges_df.explain()
    assert ("BroadcastHashJoin [shard" in capsys.readouterr().out) == is_broadcast
    assert reference_connected_components(
        values.tolist(), edges_df.collect()
    ) == reference_connected_components(values.tolist(), expected_edges)


def test_simhash_groups_match_brute_force(spark):
    near_duplicates = [generate_prose(1, 1500) + f" and {i} more" for i in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[generate_prose(2), generate_prose(2).upper()] * 20,
        "a b c d",
        generate_prose(3, 70_000),
        "x " * 900,
    ]
    hashes = dict(enumerate(map(plain_simhash, texts)))
    components = reference_connected_components(
        hashes,
        [
            (a, b)
            for a in hashes
            for b in hashes
            if (hashes[a] ^ hashes[b]).bit_count() < 3
        ],
    )
    assert len(set(components.values())) < len(set(hashes.values()))
    actual = simhash.find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert sorted((n, value % 2**64, group) for n, value, group in actual) == [
        (n, hashes[n], components[n]) for n in hashes
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected_rows = [
        (1, generate_prose(1)),
        (1, generate_prose(2)),
        (None, generate_prose(3)),
        (4, None),
    ]
    duplicate_rows = [
        (1, generate_prose(1)),
        (None, generate_prose(1)),
        (None, generate_prose(3)),
        (5, ""),
        (6, generate_prose(2)),
    ]
    docs_df = make_documents_df(spark, duplicate_rows + expected_rows).withColumns(
        {name: F.lit("mine") for name in ("row", "copy", "node")}
    )
    assert Counter(map(tuple, simhash.drop_near_duplicates(docs_df).collect())) == {
        row + ("mine",) * 3: 1 for row in expected_rows
    }


def test_similarity_estimates_are_unbiased_and_within_error_bounds():
    pair = np.zeros((2, 48))
    pair[0, 0], pair[1, :2] = 1, (0.8, 0.6)
    errors, bounds = [], []
    for seed in range(600):
        rotated = pair @ random_rotation(48, seed)
        code = Codes.of(rotated[:1])
        errors.append(code.estimators(48)[0] @ rotated[1] - 0.8)
        bounds.append(code.error_bounds(48, 0.8, miss_rate=0.05)[0])
    assert abs(np.mean(errors)) < 0.01 < np.std(errors)
    assert np.mean(np.array(errors) < -np.array(bounds)) <= 0.05 and max(bounds) < 0.25


@pytest.mark.parametrize(
    ("block_rows", "is_hashed"), [(2048, False), (60, False), (6, True)]
)
def test_vector_edges_match_brute_force(spark, block_rows, is_hashed):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 20))[
        np.r_[0:60, [0] * 100, rng.integers(0, 60, 140)]
    ]
    vectors = (centres + 0.15 * rng.standard_normal(centres.shape)) * rng.uniform(
        0.1, 9, (300, 1)
    )
    vectors = np.concatenate([vectors, vectors[[61] * 20]])
    labels = np.arange(320) % 10 // 9
    config = SearchConfig(block_rows=block_rows)
    assert bool(config.bucket_bits(270)) == is_hashed
    assert_links_equal_brute_force(spark, vectors, labels, config)


@pytest.mark.parametrize("block_rows", [64, 8])
def test_edges_within_between_and_around_cores_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(32)
    neighbour = centre + 0.19 * rng.standard_normal(32)
    centres = np.repeat([centre, neighbour, centre, centre], [150, 80, 60, 40], axis=0)
    noise_scale = np.repeat([0.03, 0.03, 0.15, 3], [150, 80, 60, 40])[:, None]
    vectors = centres + noise_scale * rng.standard_normal(centres.shape)
    vectors = np.concatenate([vectors, vectors[::11]])
    assert_links_equal_brute_force(
        spark, vectors, np.arange(360) % 8 // 7, SearchConfig(block_rows=block_rows)
    )


@pytest.mark.parametrize("crowd", [400, 1200])
def test_dense_cluster_vectors_get_one_tile_each_regardless_of_cluster_size(
    spark, crowd
):
    rng = np.random.default_rng(3)
    near_duplicates = rng.standard_normal(32) + 0.02 * rng.standard_normal((crowd, 32))
    vectors = np.concatenate([near_duplicates, rng.standard_normal((40, 32))]).tolist()
    distinct_df = spark.createDataFrame(
        list(enumerate(vectors)), "node bigint, vector array<double>"
    ).coalesce(2)
    distinct_df = distinct_df.withColumns(
        {"label": F.lit(0), "dimensions": F.lit(32), "copies": F.lit(1)}
    )
    tiled_df = embedding_dedup._assign_tiles(
        embedding_dedup._materialize_with_cores(
            distinct_df, SearchConfig(block_rows=100)
        ),
        100,
    )
    assert tiled_df.filter(F.col("node") < crowd).count() == crowd


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
    ]
    rows += [(14, [1.0, 2.0, 0.0], 1), (15, [-3.0], 1), (20, [5.0], 1), (21, [0.1], 1)]
    rows += [(30, [1.0, 2.0], 1), (30, [1.0, 2.0], 1), (None, [1e300, 2e300], 1)]
    vectors_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA)
        .coalesce(1)
        .withColumn("node", F.lit("ignored"))
    )
    expected = [
        *((n, 0, n, True) for n in range(16)),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    assert Counter(
        map(tuple, find_near_duplicate_vectors(vectors_df).collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        spark.createDataFrame([], VECTORS_SCHEMA).coalesce(1)
    ).isEmpty()
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
