"""Test the inverted multi-index against brute-force nearest-neighbour search."""

from collections import Counter

import numpy as np
import pytest

from armsize.llm import multi_index, queries
from armsize.llm.multi_index import Codebooks, MultiIndex, find_nearest_neighbours
from armsize.llm.vectors import normalize_rows
from tests.compare import assert_rows
from tests.llm.brute_force import cosines
from tests.llm.corpus import embeddings


def exact_neighbours(rows, k):
    ids = [row[0] for row in rows]
    scores = cosines([row[1] for row in rows])
    for i, query_id in enumerate(ids):
        if query_id % 50 == 0:
            neighbours = sorted(
                (-scores[i, j], vec_id)
                for j, vec_id in enumerate(ids)
                if vec_id != query_id
            )
            yield from (
                (query_id, rank, vec_id, -s)
                for rank, (s, vec_id) in enumerate(neighbours[:k], 1)
            )


def test_walk_visits_every_cell_once_in_ascending_distance_order():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(400, 7)))
    codebooks = Codebooks.fit(unit_vectors, 9)
    centroids = np.array(
        [np.append(a, b) for a in codebooks.first for b in codebooks.second]
    )
    visited_cells = list(codebooks.walk(unit_vectors[0]))
    assert (
        visited_cells
        == np.argsort(np.linalg.norm(centroids - unit_vectors[0], axis=1)).tolist()
    )
    assert visited_cells[0] == codebooks.cells_of(unit_vectors[:1])[0]


@pytest.fixture(scope="module")
def clustered(spark):
    """Index 19 clusters, with a third of the rows sharing one vector, plus invalid rows to skip."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(19, 12))
    vectors = centroids[np.arange(900) % 19] + 0.2 * rng.normal(size=(900, 12))
    vectors[::3] = vectors[0]
    rows = [(i, vector, None) for i, vector in enumerate(vectors.tolist())]
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        [None] * 12,
        [float("nan")] * 12,
        [float("inf")] * 12,
        [1.0],
    ]
    invalid_rows = [
        (1000 + 50 * i, vector, 1) for i, vector in enumerate(invalid_vectors)
    ] + [(None, rows[50][1], 1)]
    embeddings_df = embeddings(spark, [*rows, rows[3], *invalid_rows])
    index = MultiIndex.build(
        embeddings_df, 12, centroids=16, sample_rows=400, shard_rows=100
    )
    return [*rows, rows[3]], embeddings_df.where("vec_id % 50 = 0"), index


def test_exhaustive_search_across_shards_and_blocks_is_exact(clustered, monkeypatch):
    rows, queries_df, index = clustered
    monkeypatch.setattr(multi_index, "_QUERIES_PER_BLOCK", 8)
    result = index.search(queries_df.union(queries_df), 5, len(index))
    assert_rows(result.drop("cell"), exact_neighbours(rows, 5), tolerance=1e-12)
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 150
    )


def test_clustered_vectors_need_few_candidates_and_only_probed_cells_are_routed(
    clustered, monkeypatch
):
    _, queries_df, index = clustered
    num_candidates = index.candidates_for(5, recall=0.98)
    assert num_candidates < len(index) / 10
    assert index.recall(queries_df, 5, num_candidates) >= 0.9

    monkeypatch.setattr(multi_index, "_QUERIES_PER_BLOCK", 2)
    entries, routed_queries = (
        df.collect() for df in index.route(queries_df, num_candidates)
    )
    probed_cells = {
        (row.shard, row.block, cell) for row in routed_queries for cell in row.cells
    }
    assert {(row.shard, row.block, row.cell) for row in entries} <= probed_cells
    queries_per_shard = Counter(row.shard for row in routed_queries)
    assert all(2 * block < queries_per_shard[shard] for shard, block, _ in probed_cells)
    # Without pruning, every entry would be replicated to all nine two-query blocks.
    assert len(entries) < 2 * len(index)


def test_queries_only_match_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8 if i < 120 else 6).tolist(), 1) for i in range(220)]
    embeddings_df = embeddings(spark, rows)
    result = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 50 = 0"), k=5, recall=1
    )
    assert_rows(
        result, [*exact_neighbours(rows[:120], 5), *exact_neighbours(rows[120:], 5)]
    )


def test_small_and_empty_tables_return_fewer_than_k_neighbours(spark):
    embeddings_df = embeddings(spark, [(0, [1.0], 1), (1, [-2.0], 1), (2, [3.0], 1)])
    result = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 0"), k=5
    )
    assert_rows(result, [(0, 1, 2, 1.0), (0, 2, 1, -1.0)])
    assert (
        find_nearest_neighbours(embeddings(spark, []), embeddings_df, k=5).collect()
        == []
    )


def test_query_recall_is_at_least_90_percent(spark, large):
    expected = exact_neighbours(queries.table(spark, large, "embeddings").collect(), 5)
    expected = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    actual = queries.nearest_embeddings(spark, large).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], abs=1e-12)
        for row in hits
    )
