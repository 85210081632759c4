"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The two halves of each unit vector are quantised separately, and each centroid pair defines a cell
(Babenko and Lempitsky, CVPR 2012). A query uses a heap to probe cells in order of summed distance
until it has enough candidates, which are then reranked by exact cosine similarity.

Entries are ordered by cell and partitioned into evenly sized shards, so a large cell spans several.
A query is routed only to the shards containing its probed cells. Each shard's queries are split
into blocks, and a task receives one block plus only the entries in the cells that block probes.

Input rows have a ``vec_id`` and an ``embedding``; other columns are ignored. A row is dropped if
its id is null, or its vector is null, zero, or has a null or non-finite component. Cosine
similarity requires equal dimensions, so each dimensionality has its own index. Duplicate rows are
separate candidates, queries are deduplicated by id (keeping the minimum vector), and ties are
broken by the smaller id. An empty index returns no results.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, size

from armsize.functions.frames import union_all
from armsize.llm.arrays import group_indices, lengths_to_offsets, concat_ranges
from armsize.llm.documents import bounded_sample
from armsize.llm.vectors import (
    to_scaled_matrix,
    is_finite_nonzero,
    lengths,
    normalize_rows,
)
from armsize.operators.joins import MaterializedLookup
from armsize.storage import snapshot

_ENTRIES_PER_CELL = 16
_MOST_CENTROIDS = 512
_KMEANS_PASSES = 12
_QUERIES_PER_BLOCK = 4096
_QUERIES_PER_BATCH = 64
_ROUTE = pa.schema(
    {
        "shard": pa.int64(),
        "query_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "cells": pa.list_(pa.int32()),
    }
)
_FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int64(),
    }
)


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Centroid pair ``(i, j)`` is cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, centroids: int) -> Codebooks:
        return cls(
            *(
                _kmeans(half, centroids)
                for half in np.array_split(unit_vectors, 2, axis=1)
            )
        )

    def __len__(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self._distances(unit_vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def walk(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance to the two halves of ``unit_vector``."""
        (first_dists,), (second_dists,) = self._distances(unit_vector[None])
        rows = np.argsort(first_dists)
        columns = np.argsort(second_dists)
        first_dists = first_dists[rows].tolist()
        second_dists = second_dists[columns].tolist()
        rows = (rows * len(second_dists)).tolist()
        columns = columns.tolist()
        heap = [(first_dists[0] + second_dists[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] + columns[j]
            if j + 1 < len(second_dists):
                heapq.heappush(heap, (first_dists[i] + second_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first_dists):
                heapq.heappush(heap, (first_dists[i + 1] + second_dists[0], i + 1, 0))

    def _distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.array_split(unit_vectors, 2, axis=1)
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over vectors of one dimensionality.

    ``entries`` holds every indexed ``vec_id`` and ``vector`` with its ``cell`` and ``shard``.
    """

    entries: DataFrame
    dimensions: int
    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        dimensions: int,
        centroids: int | None = None,
        sample_rows: int = 16384,
        shard_rows: int = 8192,
    ) -> MultiIndex:
        """Index vectors of size ``dimensions``, fitting ``centroids`` per half on ``sample_rows``.

        The default centroid count targets about 16 entries per cell and is capped at 512. Tasks
        receive the centroids and one count per cell.
        """
        valid_rows = _filter_valid_embeddings(embeddings).where(
            size("vector") == dimensions
        )
        num_rows = valid_rows.count()
        sample = bounded_sample(
            valid_rows, sample_rows, ["vec_id", "vector"]
        ).toArrow()["vector"]
        unit_vectors = (
            normalize_rows(to_scaled_matrix(sample))
            if len(sample)
            else np.zeros((1, dimensions))
        )
        default_centroids = min(
            math.isqrt(num_rows // _ENTRIES_PER_CELL) + 2, _MOST_CENTROIDS
        )
        codebooks = Codebooks.fit(unit_vectors, centroids or default_centroids)

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = codebooks.cells_of(
                    normalize_rows(to_scaled_matrix(batch["vector"]))
                )
                yield batch.append_column("cell", pa.array(cells))

        quantised = valid_rows.mapInArrow(
            quantise, "vec_id long, vector array<double>, cell long"
        )
        quantised = snapshot(quantised, "index-entries")
        cell_offset = expr("sum(count) OVER (ORDER BY cell) - count")
        cell_lookup = MaterializedLookup.of(
            quantised.groupBy("cell").count().withColumn("start", cell_offset), "cells"
        )
        cell_sizes = np.zeros(len(codebooks), np.int64)
        cell_counts = cell_lookup.table.toArrow()
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        shard_size = (
            math.ceil(num_rows / math.ceil(num_rows / shard_rows)) if num_rows else 1
        )
        entries = cell_lookup.join_to(
            quantised, ["cell"], spread_by=["vec_id"]
        ).selectExpr(
            *quantised.columns,
            f"(start + pmod(xxhash64(vec_id), count)) div {shard_size} AS shard",
        )
        return cls(entries, dimensions, codebooks, cell_sizes, shard_size)

    def __len__(self) -> int:
        return int(self.cell_sizes.sum())

    def route(
        self, queries: DataFrame, num_candidates: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return entries and queries, replicated to each ``(shard, block)`` that needs them."""
        unique_queries = _deduplicate_queries(queries).where(
            size("vector") == self.dimensions
        )
        unique_queries = snapshot(unique_queries, "queries")
        num_tasks = max(math.ceil(unique_queries.count() / (4 * _QUERIES_PER_BATCH)), 1)
        router = _QueryRouter(
            self.codebooks, self.cell_sizes, self.shard_rows, num_candidates
        )
        routes = unique_queries.repartition(num_tasks, "vec_id").mapInArrow(
            router.route,
            "shard long, query_id long, vector array<double>, cells array<int>",
        )
        routes = snapshot(routes, "routes")
        num_blocks = expr(f"ceil(count(*) / {_QUERIES_PER_BLOCK}) AS blocks")
        block_counts = MaterializedLookup.of(
            routes.groupBy("shard").agg(num_blocks), "query-blocks"
        )
        routed_queries = block_counts.join_to(
            routes, ["shard"], spread_by=["query_id"]
        ).selectExpr(*routes.columns, "pmod(xxhash64(query_id), blocks) AS block")
        probed_cells = routed_queries.selectExpr(
            "shard", "block", "explode(cells) AS cell"
        ).distinct()
        entries = self.entries.join(probed_cells.hint("merge"), ["shard", "cell"])
        # Both sides derive from routes, so re-alias the columns to avoid ambiguity in the cogroup.
        return entries.toDF(*entries.columns), routed_queries.toDF(
            *routed_queries.columns
        )

    def search(self, queries: DataFrame, k: int, num_candidates: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours among at least ``num_candidates`` entries.

        Entries with the query's own id are excluded. Returns ``query_id``, ``rank`` (1-based),
        ``vec_id``, ``score`` (cosine similarity) and the neighbour's ``cell``. With ``len(index)``
        candidates this is a brute-force search.
        """
        entries, routed_queries = self.route(queries, max(num_candidates, k + 1))
        neighbours = (
            entries.groupBy("shard", "block")
            .cogroup(routed_queries.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, block: _rerank(shard, block, k),
                "query_id long, vec_id long, score double, cell long",
            )
        )
        rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return neighbours.selectExpr(
            "query_id", rank_sql, "vec_id", "score", "cell"
        ).where(f"rank <= {k:d}")

    def candidates_for(self, k: int, recall: float, sample_size: int = 256) -> int:
        """Estimate the number of candidates needed to reach the target ``recall`` at ``k``.

        Runs a brute-force search for up to ``sample_size`` entries, then follows each one's probe
        order to count the entries scanned before reaching each true neighbour.
        """
        embeddings = self.entries.selectExpr("vec_id", "vector AS embedding")
        sample = bounded_sample(
            embeddings, sample_size, ["vec_id", "embedding"]
        ).groupBy("vec_id")
        sample = snapshot(sample.agg(F.min("embedding").alias("embedding")), "audit")
        neighbours = self.search(sample, k, len(self)).groupBy(
            col("query_id").alias("vec_id")
        )
        ground_truth = (
            neighbours.agg(collect_list("cell").alias("cells"))
            .join(sample, "vec_id")
            .toArrow()
        )
        if not len(ground_truth):
            return len(self)
        candidate_counts = []
        unit_vectors = normalize_rows(to_scaled_matrix(ground_truth["embedding"]))
        for unit_vector, cells in zip(
            unit_vectors, ground_truth["cells"].to_pylist(), strict=True
        ):
            probe_order = np.fromiter(self.codebooks.walk(unit_vector), np.int64)
            candidate_counts.extend(
                lengths_to_offsets(self.cell_sizes[probe_order])[
                    np.argsort(probe_order)[cells]
                ]
                + 1
            )
        return int(np.quantile(candidate_counts, recall, method="higher"))

    def recall(self, queries: DataFrame, k: int, num_candidates: int) -> float:
        """Return recall at ``k`` against a brute-force search, or 1 if that has no results."""
        retrieved = (
            self.search(queries, k, num_candidates)
            .select("query_id", "vec_id")
            .distinct()
        )
        ground_truth = self.search(queries, k, len(self))
        joined = ground_truth.join(
            retrieved.withColumn("hit", lit(1)), retrieved.columns, "left"
        )
        return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, recall: float = 0.98
) -> DataFrame:
    """Index ``embeddings`` and search them with enough candidates for the target ``recall``."""
    unique_queries = snapshot(
        _deduplicate_queries(queries).toDF("vec_id", "embedding"), "all-queries"
    )
    query_dims = sorted(
        dim for (dim,) in unique_queries.select(size("embedding")).distinct().collect()
    )
    indexes = (
        MultiIndex.build(embeddings, dimensions) for dimensions in query_dims or [1]
    )
    results = (
        index.search(unique_queries, k, index.candidates_for(k, recall))
        for index in indexes
    )
    return union_all(results).drop("cell")


@dataclass(frozen=True)
class _QueryRouter:
    """Selects the cells to probe for each query and routes it to their shards, on executors."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int
    candidates: int

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_offsets = lengths_to_offsets(self.cell_sizes)
        cell_sizes = self.cell_sizes.tolist()
        first_shard = cell_offsets[:-1] // self.shard_rows
        shard_counts = (cell_offsets[1:] - 1) // self.shard_rows - first_shard + 1
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                ids, vectors = batch.slice(start, _QUERIES_PER_BATCH).columns
                routes = []
                for query_id, vector in zip(
                    ids.to_pylist(), to_scaled_matrix(vectors), strict=True
                ):
                    cells = self._choose_cells(
                        vector / np.linalg.norm(vector), cell_sizes
                    )
                    shards = concat_ranges(first_shard[cells], shard_counts[cells])
                    cells = np.repeat(cells, shard_counts[cells])
                    routes += [
                        (shards[idx[0]], query_id, vector, cells[idx])
                        for idx in group_indices(shards)
                    ]
                yield _to_record_batch(routes, _ROUTE)

    def _choose_cells(
        self, unit_vector: np.ndarray, cell_sizes: list[int]
    ) -> np.ndarray:
        cells, num_entries = [], 0
        for cell in self.codebooks.walk(unit_vector):
            if num_entries >= self.candidates:
                break
            if cell_sizes[cell]:
                cells.append(cell)
                num_entries += cell_sizes[cell]
        return np.array(cells, np.int32)


def _rerank(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` entries of ``shard`` in the probed cells of each query in ``block``."""
    if not len(shard) or not len(block):
        return _FOUND.empty_table()
    shard = shard.sort_by("cell")
    ids = shard["vec_id"].to_numpy()
    cells = shard["cell"].to_numpy()
    vectors = to_scaled_matrix(shard["vector"])
    queries = to_scaled_matrix(block["vector"])
    norms, results = lengths(vectors), []
    query_rows = zip(
        block["query_id"].to_pylist(),
        queries,
        lengths(queries),
        block["cells"],
        strict=True,
    )
    for query_id, query, query_norm, probed_cells in query_rows:
        start, stop = (
            np.searchsorted(cells, probed_cells.values, side)
            for side in ("left", "right")
        )
        rows = concat_ranges(start, stop - start)
        rows = rows[ids[rows] != query_id]
        # Unlike a BLAS product, einsum sums every row the same way, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(rows, 0), query) / (
            norms[rows] * query_norm
        )
        if len(rows) > k:
            top_k_mask = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[top_k_mask], scores[top_k_mask]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        results += [(query_id, ids[rows[i]], scores[i], cells[rows[i]]) for i in top_k]
    return pa.Table.from_batches([_to_record_batch(results, _FOUND)])


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.selectExpr(
        "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) vector"
    )
    return rows.where(col("vec_id").isNotNull() & is_finite_nonzero("vector"))


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_embeddings(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        lengths(points)[:, None] ** 2
        - 2 * points @ centroids.T
        + lengths(centroids) ** 2
    )


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids with a few iterations of Lloyd's algorithm.

    Unconverged centroids increase the number of candidates needed but do not reduce recall.
    """
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:count]
    for _ in range(_KMEANS_PASSES):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        for members in group_indices(labels):
            centroids[labels[members[0]]] = points[members].mean(axis=0)
    return centroids
