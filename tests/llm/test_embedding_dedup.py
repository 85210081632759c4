"""Test embedding components against an all-pairs comparison, and the HNSW recall audit."""

import numpy as np

from armsize.llm import queries
from armsize.llm.embedding_dedup import embedding_components
from armsize.llm.hnsw import HnswGraph
from armsize.llm.vectors import normalize_rows
from tests.compare import assert_rows
from tests.llm.brute_force import cosines, links_and_classes
from tests.llm.corpus import embeddings


def generate_vectors(rng, num_base_vectors, dimensions=32):
    """Generate random vectors, pairs and a cluster near the threshold, duplicates and a chain."""
    base_vectors = normalize_rows(rng.normal(size=(num_base_vectors, dimensions)))
    centers = base_vectors[[*range(60), *[60] * 150]]
    noise_scale = np.append(rng.uniform(0.1, 0.25, 60), rng.uniform(0.05, 0.17, 150))[
        :, None
    ]
    near_duplicates = centers + noise_scale * normalize_rows(
        rng.normal(size=centers.shape)
    )
    angles = 0.17 * np.arange(14)[:, None]
    chain = (
        np.cos(angles) * np.eye(dimensions)[0] + np.sin(angles) * np.eye(dimensions)[1]
    )
    return np.vstack(
        [base_vectors, 7 * near_duplicates, base_vectors[[61] * 40], chain]
    ).astype(np.float32)


def expected_rows(rows):
    ids, vectors, labels = zip(*rows)
    adjacency = (cosines(vectors) >= 0.98) & np.equal.outer(labels, labels)
    return [
        (*row, row[0] is not None and row[0] == row[2])
        for row in links_and_classes(ids, adjacency)
    ]


def test_cross_shard_components_match_brute_force_and_edge_case_rows_are_singletons(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = generate_vectors(rng, 700).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, vector, int(i % 7 == 0)) for i, vector in zip(ids, vectors)]
    rows += [rows[0], (None, vectors[1], rows[1][2])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None] * 32,
        [float("nan")] * 32,
        [float("inf"), *[1.0] * 31],
    ]
    edge_cases = (
        [(vector, 0) for vector in invalid_vectors * 2]
        + [(vectors[0], None)] * 2
        + [(vectors[0][:5], 0)]
    )
    edge_cases = [(5000 + i, *row) for i, row in enumerate(edge_cases)]
    actual = embedding_components(embeddings(spark, rows + edge_cases), shard_size=300)
    assert_rows(actual, expected_rows(rows) + [(i, 0, i, True) for i, *_ in edge_cases])


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(embeddings(spark, [])).collect() == []


def test_audit_widens_beam_until_recall_target_is_met():
    rng = np.random.default_rng(2)
    vectors = normalize_rows(generate_vectors(rng, 3000, dimensions=64))
    graph = HnswGraph.build(rng.permutation(vectors), degree=6)
    assert [len(layer) for layer in graph.layers] == [3264, 544, 90, 15, 2]
    queries = normalize_rows(
        vectors[:1000] + 0.02 * rng.normal(size=(1000, 64))
    ).astype(np.float32)
    ground_truth = queries @ graph.vectors.T >= 0.98

    def compute_recall(beam_width):
        return np.mean(
            (graph.within(queries, 0.98, beam_width) & ground_truth).any(axis=1)[
                ground_truth.any(axis=1)
            ]
        )

    beam_width = graph.audited_beam(queries, 0.98, min_recall=0.99)
    assert 16 < beam_width < len(vectors) / 4
    assert compute_recall(16) < 0.95 and compute_recall(beam_width) > 0.98


def test_audit_falls_back_to_exact_search_when_graph_has_no_edges():
    vectors = normalize_rows(np.random.default_rng(3).normal(size=(100, 16))).astype(
        np.float32
    )
    graph = HnswGraph(vectors, [np.full((100, 4), -1, np.int32)])
    beam_width = graph.audited_beam(vectors, 0.98, min_recall=0.99)
    assert (graph.within(vectors, 0.98, beam_width) == np.eye(100)).all()


def test_query_matches_brute_force(spark, usual):
    rows = queries.table(spark, usual, "embeddings").collect()
    assert_rows(queries.near_duplicate_embeddings(spark, usual), expected_rows(rows))
