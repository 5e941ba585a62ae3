"""Test HNSW embedding deduplication against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from groundstop.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    RecallAudit,
    cluster_embeddings,
    tune_beam_width,
)
from groundstop.llm.hnsw import Graph
from tests.llm.corpora import to_multiset, find_connected_components, create_df

VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_duplicates(seed, count):
    """Generate random vectors with near-threshold pairs, exact duplicates and one large cluster."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((count, 32))
    near_duplicates = base[:100] + rng.standard_normal((100, 32)) * rng.uniform(
        0.1, 0.3, (100, 1)
    )
    cluster = base[-1] + rng.standard_normal((count // 2, 32)) * 0.13
    return rng.permutation(
        np.vstack([base, near_duplicates, cluster, base[:20], 3 * base[10:30]])
    )


def test_clusters_match_brute_force_within_and_across_shards(spark):
    vectors = make_vectors_with_duplicates(0, 900)
    labels = np.minimum(np.arange(len(vectors)) % 5, 1)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = [
        min(component)
        for component in find_connected_components(
            len(vectors), np.argwhere(adjacency).tolist()
        )
    ]
    vectors_df = create_df(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        VECTORS_SCHEMA,
    )
    actual = cluster_embeddings(vectors_df, shard_size=500).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (i, adjacency[i].sum(), root, root == i) for i, root in enumerate(roots)
    )
    assert min(row.audited_recall for row in actual) >= 0.99


def test_clusters_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = [
        ((1, [1.0, 2.0], 0), (1, 4, 1, True)),
        ((2, [1e300, 2e300], 0), (2, 4, 1, False)),
        ((3, [1.0, 2.1], 0), (3, 4, 1, False)),
        ((3, [1.0, 2.1], 0), (3, 4, 1, False)),
        ((None, [1.0, 1.9], 0), (None, 4, 1, False)),
        ((4, [1.0, 2.0], 1), (4, 0, 4, True)),
        ((5, [1.0, 2.0], None), (5, 0, 5, True)),
        ((6, [1.0, 2.0], None), (6, 0, 6, True)),
        ((7, [1.0, 2.0, 0.0], 0), (7, 0, 7, True)),
        ((8, [2.0], 0), (8, 1, 8, True)),
        ((9, [5.0], 0), (9, 1, 8, False)),
        *[
            ((i, vector, 0), (i, 0, i, True))
            for i, vector in enumerate(invalid_vectors * 2, 20)
        ],
    ]
    rows, expected = zip(*cases)
    clusters_df = cluster_embeddings(create_df(spark, rows, VECTORS_SCHEMA))
    assert to_multiset(clusters_df.drop("audited_recall")) == to_multiset(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(create_df(spark, [], VECTORS_SCHEMA)).collect() == []


def test_beam_width_grows_until_target_recall_is_met():
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((2500, 96))).astype(
        np.float32
    )
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [2500, 208, 17]
    assert (
        tune_beam_width(graph, vectors, 0.98, RecallAudit(recall=0.9))[0]
        == INITIAL_BEAM_WIDTH
    )
    # Remove most edges so that a narrow beam misses the recall target.
    graph.layers[0][:, 7:] = -1
    beam_width, recall = tune_beam_width(graph, vectors, 0.98, RecallAudit(recall=0.99))
    assert INITIAL_BEAM_WIDTH < beam_width < len(vectors) and recall >= 0.99
