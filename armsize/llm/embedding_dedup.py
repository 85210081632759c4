"""Detect near-duplicate embeddings using one HNSW graph per shard.

1. Exact duplicates are collapsed into one node, so a vector may be repeated any number of times.
2. Each label's vectors are hash-partitioned into balanced, bounded-size shards, one graph each.
3. Every vector queries every shard of its label. A task loads two shards and searches in both
   directions, widening the beam until a recall check against brute force passes.
4. Candidates are verified by the cosine similarity of the original vectors, in double precision.
5. Tasks emit link counts and spanning trees, and the trees are merged into connected components.

A label with s shards takes s(s + 1)/2 tasks, so use the most granular labels the job allows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, pmod, size, when, xxhash64

from armsize.llm.arrays import lengths_to_offsets
from armsize.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    FINGERPRINT_COLUMNS,
    deduplicate_by_fingerprint,
    assign_tiles,
    summarize_links,
    assign_clusters,
)
from armsize.llm.hnsw import HnswGraph, layer_shapes
from armsize.llm.vectors import (
    to_scaled_matrix,
    is_finite_nonzero,
    lengths,
    paired_dot_products,
    normalize_rows,
)
from armsize.operators.joins import MaterializedLookup
from armsize.storage import snapshot

# Vectors are compared only if they match on these columns.
_BLOCKING_COLUMNS = ("label", "dimensions")
_QUERIES_PER_STEP = 512


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    min_recall: float = 0.99,
    shard_size: int = 8192,
    degree: int = 12,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) within each label by cosine similarity.

    Rows are linked at a similarity of at least ``threshold``. Returns each row's ``vec_id``,
    ``n_links`` (number of directly linked rows), ``component_id`` (minimum id in its connected
    component) and ``kept`` (whether its id is the component id).

    A row has no links if its label is null, or if its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions are not compared. Duplicate rows link to
    each other. A row without a ``vec_id`` can be linked but is never kept. Other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < min_recall <= 1) or shard_size < 1 or degree < 2:
        raise ValueError(
            "threshold and min_recall must be in (0, 1], and degree at least 2"
        )
    vectors = embeddings.selectExpr(
        "vec_id id", "label", "CAST(embedding AS array<double>) vector"
    )
    fingerprint_exprs = {
        name: when(col("comparable"), xxhash64(lit(name), "label", "vector"))
        for name in FINGERPRINT_COLUMNS
    }
    fingerprinted = (
        vectors.withColumn(
            "comparable", is_finite_nonzero("vector") & col("label").isNotNull()
        )
        .withColumns(fingerprint_exprs)
        .withColumn("dimensions", size("vector"))
    )
    nodes = deduplicate_by_fingerprint(fingerprinted, *_BLOCKING_COLUMNS, "vector")
    link_summaries = (
        assign_tiles(_build_shard_graphs(nodes, shard_size, degree))
        .groupBy(*_BLOCKING_COLUMNS, "left", "right")
        .applyInArrow(
            lambda tile: _find_tile_links(tile, degree, threshold, min_recall),
            LINK_SUMMARY_SCHEMA,
        )
    )
    return assign_clusters(fingerprinted, nodes, link_summaries).selectExpr(
        "id AS vec_id",
        "n_links",
        "class AS component_id",
        "coalesce(id = class, false) AS kept",
    )


def _build_shard_graphs(nodes: DataFrame, shard_size: int, degree: int) -> DataFrame:
    """Assign each node to a shard (``chunk``) and add its ``neighbours`` from every HNSW layer."""
    shard_counts = nodes.groupBy(*_BLOCKING_COLUMNS).agg(
        ceil(count("*") / shard_size).alias("chunks")
    )
    sharded_nodes = (
        MaterializedLookup.of(shard_counts, "shards")
        .join_to(nodes.drop("id"), _BLOCKING_COLUMNS, spread_by=["node"])
        .withColumn("chunk", pmod(FINGERPRINT_COLUMNS[1], "chunks"))
    )

    def build_graph(shard: pa.Table) -> pa.Table:
        shard = _sort_by_insertion_order(shard)
        graph = HnswGraph.build(
            normalize_rows(to_scaled_matrix(shard["vector"])).astype(np.float32), degree
        )
        neighbour_lists = [
            [layer[i] for layer in graph.layers if i < len(layer)]
            for i in range(len(shard))
        ]
        return shard.append_column(
            "neighbours", pa.array(map(np.concatenate, neighbour_lists))
        )

    schema = sharded_nodes.withColumn("neighbours", lit(None).cast("array<int>")).schema
    return snapshot(
        sharded_nodes.groupBy(*_BLOCKING_COLUMNS, "chunk").applyInArrow(
            build_graph, schema
        ),
        "graphs",
    )


class _Shard(NamedTuple):
    rows: pa.Table
    vectors: np.ndarray
    graph: HnswGraph

    @classmethod
    def of(cls, rows: pa.Table, degree: int) -> _Shard:
        rows = _sort_by_insertion_order(rows)
        vectors = to_scaled_matrix(rows["vector"])
        layers = []
        neighbours = pc.list_flatten(rows["neighbours"]).to_numpy()
        offsets = lengths_to_offsets(
            pc.list_value_length(rows["neighbours"]).to_numpy()
        )
        for num_nodes, max_neighbours in layer_shapes(len(rows), degree):
            layers.append(
                neighbours[offsets[:num_nodes, None] + np.arange(max_neighbours)]
            )
            offsets = offsets + max_neighbours
        return cls(
            rows, vectors, HnswGraph(normalize_rows(vectors).astype(np.float32), layers)
        )


def _sort_by_insertion_order(rows: pa.Table) -> pa.Table:
    """Sort by fingerprint to get the pseudorandom order HNSW needs, deterministically."""
    return rows.sort_by([(name, "ascending") for name in FINGERPRINT_COLUMNS])


def _find_tile_links(
    tile: pa.Table, degree: int, threshold: float, min_recall: float
) -> pa.Table:
    """Find and summarize the links within one shard or between two shards."""
    chunks = pc.unique(tile["chunk"]).sort()
    shards = [
        _Shard.of(tile.filter(pc.field("chunk") == chunk), degree) for chunk in chunks
    ]
    if tile["left"][0] == tile["right"][0]:
        adjacency = _search_shard(shards[0], shards[0], threshold, min_recall)
        for i in range(len(adjacency)):
            adjacency[:i, i] |= adjacency[i, :i]
            adjacency[i, : i + 1] = False
    elif len(shards) == 2:
        adjacency = _search_shard(*shards, threshold, min_recall)
        adjacency |= _search_shard(*reversed(shards), threshold, min_recall).T
    else:
        adjacency = np.zeros((0, 0), bool)
    rows = pa.concat_tables([shard.rows for shard in shards])
    return summarize_links(
        rows["node"].to_numpy(), rows["copies"].to_numpy(), adjacency
    )


def _search_shard(
    query_shard: _Shard, index_shard: _Shard, threshold: float, min_recall: float
) -> np.ndarray:
    """Search ``index_shard`` with ``query_shard`` vectors and return a mask of verified matches."""
    queries = query_shard.graph.vectors
    beam_width = index_shard.graph.audited_beam(queries, threshold, min_recall)
    matches = index_shard.graph.within(queries, threshold, beam_width)
    query_norms = lengths(query_shard.vectors)
    index_norms = lengths(index_shard.vectors)
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        a, b = np.nonzero(matches[start : start + _QUERIES_PER_STEP])
        a = a + start
        dot_products = paired_dot_products(
            query_shard.vectors, a, index_shard.vectors, b
        )
        matches[a, b] = dot_products / (query_norms[a] * index_norms[b]) >= threshold
    return matches
