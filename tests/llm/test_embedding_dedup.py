"""Tests for near-duplicate embedding detection against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm import embedding_dedup
from panelspark.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    tune_beam_width,
    find_embedding_duplicates,
)
from panelspark.llm.hnsw import MAX_BEAM_WIDTH, Graph
from tests import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors() -> np.ndarray:
    """Generate singletons, near-threshold pairs, a loose cluster, a chain and a duplicate group (a third of rows)."""
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(1_000, 32)))
    pairs = base[:150] + rng.uniform(0.2, 0.45, (150, 1)) * unit(
        rng.normal(size=(150, 32))
    )
    cluster = base[200] + 0.25 * unit(rng.normal(size=(150, 32)))
    chain = [
        math.cos(angle) * base[201] + math.sin(angle) * base[202]
        for angle in np.arange(0.2, 3, 0.2)
    ]
    duplicates = base[203] + rng.choice([0, 0.01], (650, 1)) * rng.normal(
        size=(650, 32)
    )
    vectors = rng.permutation(np.vstack([base, pairs, cluster, chain, duplicates]))
    return (vectors * rng.uniform(0.1, 10, (len(vectors), 1))).astype(np.float32)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 90_000])
def test_degrees_and_components_match_brute_force(spark, shard_bytes):
    vectors = make_test_vectors()
    adjacency = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T >= 0.95
    component_ids = np.arange(len(vectors))
    while (
        min_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1)
    ).tolist() != component_ids.tolist():
        component_ids = min_ids

    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]
    assert (
        collect_sorted_rows(find_embedding_duplicates(df, shard_bytes=shard_bytes))
        == expected
    )


@pytest.mark.parametrize("n_shards", [1, 2])
def test_dense_cluster_degrees_are_exact_with_few_cosine_evaluations(
    monkeypatch, n_shards
):
    rng = np.random.default_rng(3)
    noise_scale = rng.choice(
        [0, 0.05, 0.15, 0.3, 0.5], (2_000, 1), p=[0.3, 0.3, 0.36, 0.02, 0.02]
    )
    vectors = unit(np.ones((1, 16))) + noise_scale * unit(rng.normal(size=(2_000, 16)))
    shard_ids = (
        np.arange(2_000) * n_shards // 2_000 if n_shards > 1 else np.arange(2_000)
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & (
        shard_ids[:, None] != shard_ids
    )

    cosines, sizes = embedding_dedup._cosines, []
    monkeypatch.setattr(embedding_dedup, "_VERIFIED_AT_ONCE", 50)
    monkeypatch.setattr(
        embedding_dedup,
        "_cosines",
        lambda a, b: sizes.append(len(a) * len(b)) or cosines(a, b),
    )
    shards = np.split(vectors, n_shards)
    degrees, roots = embedding_dedup._verify_candidates(
        shards[0], shards[-1], len(vectors), 0.95
    )

    assert (
        degrees.tolist() == adjacency.sum(axis=1).tolist()
        and sum(sizes) < 0.15 * len(shards[0]) ** 2
    )
    assert (
        roots.tolist()
        == np.where(degrees > 0, np.flatnonzero(degrees)[0], np.arange(2_000)).tolist()
    )


def test_tuned_beam_width_gives_high_recall_on_unseen_queries():
    rng = np.random.default_rng(1)
    vectors, queries, noise = (
        unit(rng.normal(size=(n, 256))).astype(np.float32) for n in (4_000, 200, 1_000)
    )
    graph = Graph.build(vectors, threshold=0.6)
    beam_width, recall = tune_beam_width(graph, queries, 0.6, wanted=0.98)

    assert INITIAL_BEAM_WIDTH < beam_width <= MAX_BEAM_WIDTH and recall >= 0.98
    unseen_queries = unit(vectors[-1_000:] + 1.2 * noise)
    retrieved = {
        pair
        for rows, nodes in graph.candidates(unseen_queries, beam_width)
        for pair in zip(rows, nodes)
    }
    rows, neighbours = np.nonzero(unseen_queries @ vectors.T >= 0.6)
    assert (
        len(rows) > 100
        and np.mean([pair in retrieved for pair in zip(rows, graph.hosts[neighbours])])
        >= 0.9
    )


def test_falls_back_to_full_scan_when_target_recall_is_unreachable():
    vectors = unit(np.random.default_rng(2).normal(size=(300, 16))).astype(np.float32)
    graph = Graph.build(vectors, threshold=0.95)
    for layer in graph.layers:
        layer[:] = -1
    assert tune_beam_width(graph, vectors, 0.95, wanted=0.98) == (
        2 * MAX_BEAM_WIDTH,
        1.0,
    )


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        [3.0, 4.0],
        [3e200, 4e200],
        [3e-200, 4e-200],
        [-3.0, -4.0],
        [3.0, 4.0, 0.0],
        [2.0],
        [5.0],
    ]
    rows = [*enumerate(valid + invalid), (0, [3.0, 4.0]), (None, [3.0, 4.0])]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "kept"
    )

    groups = brute_force.components(
        [(0, 1), (1, 2), (5, 6), *((i, i) for i in range(len(rows) - 2))]
    )
    expected = sorted(
        (i, len(group) - 1, min(group), i == min(group))
        for group in groups
        for i in group
    )
    assert collect_sorted_rows(find_embedding_duplicates(df)) == [
        (None, 0, None, True),
        *expected,
    ]
    assert find_embedding_duplicates(df.limit(0)).isEmpty()
